SELECT *
FROM (SELECT * EXCLUDE (emitted_at, op, is_valid) FROM {json_ingest} WHERE op = 'upsert')
WHERE COLUMNS(*) IS NOT NULL
