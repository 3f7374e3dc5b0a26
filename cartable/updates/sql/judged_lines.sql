SELECT *,
       CASE WHEN NOT accepted THEN 'file_refused'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN fields = header THEN 'repeated_header'
       END AS reason
FROM {split_lines}
JOIN {file_headers} USING (file_name)
WHERE line_no <> 1 AND line_text <> ''
