WITH RECURSIVE texts AS MATERIALIZED {lower_case_words},
placed AS (SELECT row_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT row_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY row_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sets AS (SELECT row_id, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_id) GROUP BY ALL),
members AS (SELECT * FROM sets JOIN shingles USING (row_id)),
links AS (
    SELECT a.row_id AS one, b.row_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(row_id, doc_id) AS (
    SELECT row_id, doc_id FROM sets
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = row_id
), least_ids AS (SELECT row_id, min(doc_id) AS component_id FROM reached GROUP BY row_id)
SELECT doc_id, size AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN least_ids USING (row_id)
