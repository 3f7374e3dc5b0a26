SELECT *, count(*) AS copies
FROM {standardise_ips}
WHERE rentree_scolaire IS NOT NULL AND uai IS NOT NULL AND effectifs IS NOT NULL AND ips_indice IS NOT NULL
GROUP BY ALL
