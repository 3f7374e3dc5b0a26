SELECT academie, count(*) AS row_count,
       CASE WHEN count(DISTINCT ips_indice) > 1 THEN regr_slope(effectifs, ips_indice) END AS slope,
       avg(effectifs) - slope * avg(ips_indice) AS intercept,
       CASE WHEN slope IS NOT NULL AND count(DISTINCT effectifs) > 1 THEN corr(effectifs, ips_indice) END AS correlation
FROM {silver_build}
GROUP BY academie
