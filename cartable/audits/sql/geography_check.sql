SELECT i.code_departement, i.departement, i.academie, count(*) AS row_count,
       d.departement AS expected_departement, d.academie AS expected_academie,
       CASE WHEN d.code_departement IS NULL THEN 'unknown_code'
            WHEN i.departement IS DISTINCT FROM d.departement THEN 'wrong_departement'
            WHEN i.academie IS DISTINCT FROM d.academie THEN 'wrong_academie'
            ELSE 'ok'
       END AS status
FROM {raw_index} AS i
LEFT JOIN departements AS d ON d.code_departement = i.code_departement
GROUP BY ALL
