WITH rows AS (SELECT * FROM {standardise_ips | banded}),
uses AS (
    SELECT 'ecole' AS dimension_name, [nom_etablissement, academie, departement, secteur] AS member, effectifs FROM rows
    UNION ALL
    SELECT 'ips', [(ips_indice + 0)::VARCHAR, categorie_ips], effectifs FROM rows
    UNION ALL
    SELECT 'geo', [code_insee, nom_commune, code_departement], effectifs FROM rows
    UNION ALL
    SELECT 'date', [rentree_scolaire], effectifs FROM rows
    UNION ALL
    SELECT 'all', [nom_etablissement, academie, departement, secteur, ips_indice::VARCHAR, code_insee, nom_commune,
                   code_departement, rentree_scolaire], effectifs
    FROM rows
)
SELECT dimension_name,
       CASE WHEN dimension_name <> 'all' THEN count(DISTINCT member) END AS dimension_rows,
       count(*) FILTER (list_count(member) = len(member)) AS matched_rows,
       count(*) FILTER (list_count(member) < len(member)) AS lost_rows,
       coalesce(sum(effectifs) FILTER (list_count(member) < len(member)), 0)::BIGINT AS lost_pupils
FROM unnest(['ecole', 'ips', 'geo', 'date', 'all']) AS names (dimension_name)
LEFT JOIN uses USING (dimension_name)
GROUP BY dimension_name
