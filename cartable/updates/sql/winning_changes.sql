SELECT *
FROM {json_ingest | dated | banded}
WHERE niveau IS NOT NULL
  AND emitted_at IS NOT NULL
  AND (op = 'delete' OR effectifs > 0 AND message_id IN (SELECT message_id FROM {complete_upserts}))
QUALIFY row_number() OVER (PARTITION BY niveau, uai, annee ORDER BY emitted_at DESC, message_id DESC) = 1
