-- Tests every row anew at every refresh.
-- uses: registry_tests
WITH refreshes AS (
    SELECT (next_quarter - INTERVAL 1 DAY)::DATE AS refresh_date,
           (lag(next_quarter) OVER (ORDER BY next_quarter) - INTERVAL 1 DAY)::DATE AS previous_date
    FROM generate_series(DATE '2006-04-01', DATE '2025-01-01', INTERVAL 3 MONTH) quarters(next_quarter)
),
tested AS (
    SELECT
        refresh_date,
        member_id,
        avail_violation,
        member_id NOTNULL AND (supported_since <= refresh_date) IS NOT TRUE AS discordant,
        (avail_violation OR discordant) IS TRUE AS flagged,
        received_date <= previous_date AND (avail_violation OR (supported_since <= previous_date) IS NOT TRUE)
            AS was_flagged
    FROM refreshes
    LEFT JOIN registry_tests ON received_date <= refresh_date
)
SELECT
    refresh_date,
    count(member_id) AS n_records,
    count(*) FILTER (avail_violation) AS n_availability,
    count(*) FILTER (discordant) AS n_cross_source,
    count(*) FILTER (flagged) AS n_flagged,
    count(DISTINCT member_id) FILTER (flagged) AS n_members_flagged,
    count(*) FILTER (was_flagged AND NOT flagged) AS n_cleared
FROM tested
GROUP BY refresh_date
