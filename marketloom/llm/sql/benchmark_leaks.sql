-- Every stretch of a document is looked up among the windows of the benchmark's items.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
numbered AS MATERIALIZED (FROM texts),
places AS (
    SELECT row_no, is_item, id, place, count(*) OVER (PARTITION BY row_no) AS n_words,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
               AS ahead
    FROM (SELECT row_no, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM numbered)
),
windows AS (
    SELECT id AS item_id, ahead AS stretch FROM places WHERE is_item AND len(ahead) = least(n_words, 10)
),
stretches AS (
    SELECT row_no, place, ahead[1:size] AS stretch
    FROM places JOIN (SELECT DISTINCT len(stretch) AS size FROM windows) ON size <= len(ahead)
    WHERE NOT is_item
),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row_no, item_id::TEXT AS item_id, unnest(range(place, place + len(stretch))) AS hit
          FROM stretches JOIN windows USING (stretch))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.row_no IS NOT NULL AS contaminated
FROM numbered LEFT JOIN hits USING (row_no)
WHERE NOT is_item
