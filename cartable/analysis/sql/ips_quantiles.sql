SELECT academie, count(*) AS row_count,
       quantile_cont(ips_indice, 0.1) AS p10, quantile_cont(ips_indice, 0.25) AS p25,
       quantile_cont(ips_indice, 0.5) AS p50, quantile_cont(ips_indice, 0.75) AS p75,
       quantile_cont(ips_indice, 0.9) AS p90, stddev_samp(ips_indice) AS ips_stddev
FROM {silver_build}
GROUP BY academie
