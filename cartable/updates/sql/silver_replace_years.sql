WITH delivered AS (SELECT * FROM {delivered_index | matched})
SELECT * FROM delivered
UNION ALL
SELECT * FROM {silver_with_level} ANTI JOIN delivered USING (niveau, rentree_scolaire)
