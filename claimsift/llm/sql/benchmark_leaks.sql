WITH split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM split
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared, n_shared / n_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item
GROUP BY id, item_id, n_shingles HAVING 100 * n_shared >= 75 * n_shingles
