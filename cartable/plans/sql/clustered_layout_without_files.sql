SELECT academie, departement, count(*) AS row_count, sum(effectifs)::BIGINT AS total_eleves,
       min(uai) AS min_uai, max(uai) AS max_uai
FROM {silver_build}
GROUP BY ALL
