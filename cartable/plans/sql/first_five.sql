-- The first five rows of `input` by all its columns, as text.
SELECT (row_number() OVER ())::INTEGER AS row_no,
       concat_ws(';', UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))) AS row_text
FROM (SELECT * FROM input ORDER BY ALL NULLS LAST LIMIT 5)
