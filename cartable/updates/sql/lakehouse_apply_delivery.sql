SELECT table_name, earlier.row_count AS rows_before, later.row_count, later.distinct_rows, later.pupils
FROM {silver_with_level | table_sizes} AS earlier JOIN {silver_replace_years | table_sizes} AS later USING (table_name)
