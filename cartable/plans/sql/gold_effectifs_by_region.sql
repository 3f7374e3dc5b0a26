SELECT academie, sum(effectifs)::BIGINT AS total_eleves, count(DISTINCT nom_etablissement) AS nombre_ecoles
FROM {silver_build}
GROUP BY academie
