-- The rows, different rows and pupils of silver and each gold table, when `input` is silver with its levels.
WITH silver AS (SELECT * EXCLUDE (niveau) FROM input), counts AS (
    SELECT count(*) AS n, count(DISTINCT silver) AS different, sum(effectifs)::BIGINT AS total,
           count(DISTINCT academie) AS academies, count(DISTINCT ips_indice) AS indexes,
           count(DISTINCT rentree_scolaire) AS years,
           count(DISTINCT (nom_etablissement, academie, departement, secteur)) AS schools,
           count(DISTINCT (code_insee, nom_commune, code_departement)) AS places,
           count(DISTINCT (effectifs, academie, departement, nom_etablissement, ips_indice)) AS facts
    FROM silver
)
SELECT sizes.*
FROM counts, LATERAL (VALUES
    ('final_silver', n, different, total),
    ('gold_ips_by_academie', academies, academies, NULL),
    ('gold_effectifs_by_region', academies, academies, total),
    ('gold_enriched_schools', n, different, total),
    ('gold_dim_ecole', schools, schools, NULL),
    ('gold_dim_ips', indexes, indexes, NULL),
    ('gold_dim_geo', places, places, NULL),
    ('gold_dim_date', years, years, NULL),
    ('gold_fait_effectifs', n, facts, total)
) AS sizes(table_name, row_count, distinct_rows, pupils)
