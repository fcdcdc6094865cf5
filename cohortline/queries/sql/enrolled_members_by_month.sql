-- Marks each covered day of a member's month as one bit.
-- uses: covering_spans
WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', enroll_start), least(enroll_end, DATE '2023-12-31'),
                                     INTERVAL 1 MONTH))::DATE AS month_start
    FROM covering_spans
),
covered AS (
    SELECT month_start, plan_type, member_id,
           bit_or((2::BIGINT << day(least(enroll_end, last_day(month_start))))
                  - (1::BIGINT << day(greatest(enroll_start, month_start)))) AS days
    FROM months
    WHERE month_start >= DATE '2006-01-01'
    GROUP BY ALL
)
SELECT month_start, plan_type, count(*) AS n_members, sum(bit_count(days))::BIGINT AS member_days
FROM covered
GROUP BY ALL
