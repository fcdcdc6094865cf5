-- Every run of a document's words is compared with every window of the same length.
WITH worded AS (
    SELECT side, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), texts AS MATERIALIZED (
    SELECT side, id, text_no, len(words) AS n_words, words FROM worded
), runs AS (
    SELECT side, id, text_no, n_words, place,
           list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT side, id, text_no, n_words, unnest(words) AS word, unnest(range(n_words)) AS place FROM texts)
), windows AS (
    SELECT DISTINCT id AS item_id, run FROM runs WHERE side = 'item' AND len(run) = least(n_words, 10)
), hits AS (
    SELECT text_no, item_id::VARCHAR AS item_id, unnest(range(place, place + len(run))) AS place
    FROM (SELECT text_no, place, run[:length] AS run
          FROM runs JOIN (SELECT DISTINCT len(run) AS length FROM windows) ON length <= len(run)
          WHERE side = 'document')
    JOIN windows USING (run)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE side = 'document'
GROUP BY text_no, id, n_words
