SELECT nom_etablissement, academie, departement, dimension_rows, count(*) AS fact_rows,
       sum(effectifs)::BIGINT AS total_eleves, total_eleves * (dimension_rows - 1) AS overcounted_eleves
FROM {gold_fait_effectifs}
JOIN (SELECT * EXCLUDE (secteur), count(*) AS dimension_rows FROM {gold_dim_ecole} GROUP BY ALL)
    USING (nom_etablissement, academie, departement)
WHERE dimension_rows > 1
GROUP BY nom_etablissement, academie, departement, dimension_rows
