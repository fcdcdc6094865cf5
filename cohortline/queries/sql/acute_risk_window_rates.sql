-- Lists every single risk day.
-- uses: cohort_build
WITH observed AS (
    SELECT member_id, index_date, event_date, least(event_date, followup_end) AS last_day
    FROM cohort_build c, LATERAL (
        SELECT min(claim_date) AS event_date FROM medical_claims m
        WHERE m.member_id = c.member_id AND dx_code = 'R68.7'
          AND claim_date BETWEEN c.index_date + 1 AND c.followup_end)
),
risk_days AS (
    SELECT DISTINCT ndc, window_days, member_id, day, event_date
    FROM (
        SELECT *, fill_date + unnest(generate_series(1, window_days))::INT AS day
        FROM (SELECT *, unnest([14, 28]) AS window_days FROM pharmacy_claims JOIN observed USING (member_id)))
    WHERE ndc NOTNULL AND day > index_date AND day <= last_day
),
totals AS (
    SELECT
        ndc,
        window_days,
        count(DISTINCT member_id) AS n_members,
        count(*) AS risk_days,
        count(*) FILTER (day = event_date) AS risk_events,
        (SELECT sum(last_day - index_date)::BIGINT FROM observed) - count(*) AS other_days,
        (SELECT count(o.event_date) FROM observed o) - count(*) FILTER (day = event_date) AS other_events
    FROM risk_days
    GROUP BY ndc, window_days
)
SELECT *, (risk_events / risk_days) / (nullif(other_events, 0) / other_days) AS rate_ratio FROM totals
