WITH marked AS (
    SELECT *, [nom_etablissement, secteur, code_insee] IS DISTINCT FROM
              lag([nom_etablissement, secteur, code_insee]) OVER (PARTITION BY niveau, uai ORDER BY annee) AS starts
    FROM {dedup_school_years}
), numbered AS (
    SELECT *, (count_if(starts) OVER (PARTITION BY niveau, uai ORDER BY annee))::INTEGER AS version_no FROM marked
)
SELECT niveau, uai, version_no, nom_etablissement, secteur, code_insee, min(annee) AS valid_from,
       lead(min(annee)) OVER (PARTITION BY niveau, uai ORDER BY version_no) AS valid_to, count(*) AS years_seen
FROM numbered
GROUP BY niveau, uai, version_no, nom_etablissement, secteur, code_insee
