SELECT academie, avg(ips_indice) AS ips_moyenne, min(ips_indice) AS ips_min, max(ips_indice) AS ips_max,
       count(*) AS nombre_ecoles
FROM {silver_build}
GROUP BY academie
