WITH areas AS (
    SELECT list_name,
           list([zone_type, zone_name]) FILTER (list_rule = 'keep') AS kept,
           list([zone_type, zone_name]) FILTER (list_rule = 'drop') AS dropped
    FROM zone_lists
    GROUP BY list_name
), rows AS (
    SELECT *, [['academie', academie], ['departement', departement]] AS zones FROM {silver_build}
)
SELECT list_name, academie, departement, count(*) AS row_count, sum(effectifs)::BIGINT AS total_eleves,
       avg(ips_indice) AS ips_moyenne
FROM rows
JOIN areas ON (kept IS NULL OR list_has_any(kept, zones)) AND (dropped IS NULL OR NOT list_has_any(dropped, zones))
GROUP BY ALL
