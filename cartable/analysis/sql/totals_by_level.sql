SELECT academie, departement, niveau, count(*) AS row_count, sum(effectifs)::BIGINT AS total_eleves,
       avg(ips_indice) AS ips_moyenne
FROM {silver_with_level}
GROUP BY ALL
