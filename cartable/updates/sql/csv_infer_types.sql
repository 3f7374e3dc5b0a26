WITH cells AS (
    SELECT file_name, column_name, value,
           regexp_full_match(value, '-?[0-9]{1,9}') AS is_int,
           regexp_full_match(value, '-?[0-9]+([.][0-9]+)?') AS is_number
    FROM {csv_delivery_load}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no, niveau))))
)
SELECT file_name, column_name,
       count(*) FILTER (is_int) AS int_values,
       count(*) FILTER (is_number AND NOT is_int) AS decimal_values,
       count(*) FILTER (NOT is_number) AS text_values,
       count(*) FILTER (is_int AND value LIKE '0_%') AS zero_led_values,
       CASE WHEN text_values > 0 OR count(value) = 0 THEN 'string' WHEN decimal_values > 0 THEN 'double' ELSE 'int' END
           AS inferred_type
FROM cells
GROUP BY file_name, column_name
