SELECT niveau, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value <> '' AND list_contains(string_split(null_columns, ','), column_name)) AS unreadable_count,
       count(*) FILTER (null_columns = column_name) AS sole_cause_count
FROM (
    SELECT * EXCLUDE (effectifs, ips_indice) RENAME (effectifs_raw AS effectifs, ips_raw AS ips_indice)
    FROM {index_faults}
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (niveau, null_columns))))
GROUP BY niveau, column_name
