SELECT 'gold_ips_by_academie' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
       NULL::BIGINT AS pupils
FROM {gold_ips_by_academie} AS t
UNION ALL
SELECT 'gold_effectifs_by_region', count(*), count(DISTINCT t), sum(total_eleves)::BIGINT
FROM {gold_effectifs_by_region} AS t
UNION ALL
SELECT 'gold_enriched_schools', count(*), count(DISTINCT t), sum(effectifs)::BIGINT FROM {gold_enriched_schools} AS t
UNION ALL
SELECT 'gold_dim_ecole', count(*), count(DISTINCT t), NULL FROM {gold_dim_ecole} AS t
UNION ALL
SELECT 'gold_dim_ips', count(*), count(DISTINCT t), NULL FROM {gold_dim_ips} AS t
UNION ALL
SELECT 'gold_dim_geo', count(*), count(DISTINCT t), NULL FROM {gold_dim_geo} AS t
UNION ALL
SELECT 'gold_dim_date', count(*), count(DISTINCT t), NULL FROM {gold_dim_date} AS t
UNION ALL
SELECT 'gold_fait_effectifs', count(*), count(DISTINCT t), sum(effectifs)::BIGINT FROM {gold_fait_effectifs} AS t
