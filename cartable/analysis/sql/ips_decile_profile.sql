SELECT niveau, annee, decile, count(*) AS schools, sum(effectifs)::BIGINT AS total_eleves,
       avg(effectifs) AS mean_size, min(ips_indice) AS ips_min, max(ips_indice) AS ips_max,
       sum(if(secteur ILIKE 'priv%', effectifs, 0)) / total_eleves AS private_share
FROM (
    SELECT *, (1 + 10 * (rank() OVER (peers ORDER BY ips_indice) - 1) // count(*) OVER peers)::INTEGER AS decile
    FROM {dedup_school_years}
    WINDOW peers AS (PARTITION BY niveau, annee)
)
GROUP BY niveau, annee, decile
