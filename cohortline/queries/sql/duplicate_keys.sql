-- uses: feed_rows
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT content) AS n_versions, n_versions > 1 AS conflicting
FROM feed_rows
GROUP BY table_name, key_value
HAVING n_rows > 1
