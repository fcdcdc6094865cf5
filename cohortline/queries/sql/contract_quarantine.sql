-- uses: feed_rows
SELECT table_name, verdict, count(*) AS n_rows
FROM (
    SELECT
        table_name,
        CASE WHEN broken NOTNULL THEN broken
             WHEN row_number() OVER (PARTITION BY table_name, content) > 1 THEN 'repeat'
             WHEN count(DISTINCT content) OVER (PARTITION BY table_name, key_value, broken) > 1 THEN 'key_conflict'
             ELSE 'accepted' END AS verdict
    FROM feed_rows)
GROUP BY ALL
