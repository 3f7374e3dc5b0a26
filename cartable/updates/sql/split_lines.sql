-- Each delivered line with its unquoted fields, which are null when it is empty or badly quoted.
SELECT file_name, line_no, line_text,
       CASE WHEN line <> '' AND regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);)+')
            THEN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1)]
       END AS fields
FROM (
    SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS line
    FROM delivery_lines
)
