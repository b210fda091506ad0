WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT side, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
),
placed AS (
    SELECT side, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
runs AS (
    SELECT side, id, n_words, place,
           list(word) OVER (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
),
windows AS (
    SELECT id AS item_id, run AS passage FROM runs WHERE side = 'item' AND len(run) = least(n_words, 13)
),
passages AS (
    SELECT id AS doc_id, place, run[:width] AS passage
    FROM runs JOIN (SELECT DISTINCT len(passage) AS width FROM windows) ON len(run) >= width
    WHERE side = 'document'
),
hit_words AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + len(passage))) AS hit_place
    FROM passages JOIN windows USING (passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit_place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = worded.id
WHERE side = 'document'
