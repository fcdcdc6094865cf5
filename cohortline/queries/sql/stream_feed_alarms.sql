-- uses: registry_tests
WITH RECURSIVE days AS MATERIALIZED (
    SELECT source, received_date, count(*) AS n_records, count(*) FILTER (avail_violation) AS n_impossible,
           row_number() OVER (PARTITION BY source ORDER BY received_date) AS step
    FROM registry_tests
    WHERE avail_violation NOTNULL
    GROUP BY source, received_date
),
walk (source, step, score) AS (
    SELECT DISTINCT source, 0::BIGINT, 0::DOUBLE FROM days
    UNION ALL
    SELECT d.source, d.step,
           greatest(0, if(score >= ln(1000), 0, score)
                       + n_impossible * ln(3) + (n_records - n_impossible) * ln(97 / 99))
    FROM walk w JOIN days d ON d.source IS NOT DISTINCT FROM w.source AND d.step = w.step + 1
)
SELECT d.* EXCLUDE (step), score, score >= ln(1000) AS alarm
FROM days d JOIN walk w ON d.source IS NOT DISTINCT FROM w.source AND d.step = w.step
