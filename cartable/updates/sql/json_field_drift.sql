WITH fields AS (
    SELECT m.topic, m.received_at, f.key AS field_name,
           CASE WHEN f.type = 'VARCHAR' THEN 'string'
                WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(f.type)
           END AS json_type
    FROM {feed_documents} AS m, json_each(m.document) AS f
    QUALIFY row_number() OVER (PARTITION BY m.message_id, f.key ORDER BY f.id DESC) = 1
), expected_fields AS (
    SELECT 'ips_ecole' AS topic, column_name AS field_name FROM (DESCRIBE ips_ecole)
    UNION ALL
    SELECT 'ips_college', column_name FROM (DESCRIBE ips_college)
)
SELECT topic, field_name, json_type, count(*) AS messages, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(expected_fields.topic) > 0 AS expected
FROM fields
LEFT JOIN expected_fields USING (topic, field_name)
GROUP BY topic, field_name, json_type
