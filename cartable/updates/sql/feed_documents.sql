-- Each message once, with its payload as `document` when that is one well-formed JSON object.
SELECT DISTINCT *,
       CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS document
FROM ips_feed
