-- Lists every single risk day, and finds each ratio by bisection.
-- uses: cohort_build
WITH RECURSIVE events AS (
    SELECT DISTINCT member_id, claim_date AS day
    FROM medical_claims JOIN cohort_build USING (member_id)
    WHERE dx_code = 'R68.7' AND claim_date > index_date AND claim_date <= followup_end
),
observed AS (
    SELECT member_id, index_date, followup_end, count(*) AS n_events
    FROM events JOIN cohort_build USING (member_id)
    GROUP BY ALL
),
days_at_risk AS (
    SELECT DISTINCT ndc, window_days, member_id, followup_end - index_date AS n_days, n_events, day
    FROM (
        SELECT *, fill_date + unnest(generate_series(1, window_days))::INT AS day
        FROM (SELECT *, unnest([14, 28]) AS window_days FROM pharmacy_claims JOIN observed USING (member_id)))
    WHERE ndc NOTNULL AND day > index_date AND day <= followup_end
),
cases AS MATERIALIZED (
    SELECT ndc, window_days, n_events, count(*) AS a, n_days - count(*) AS b, count(events.day) AS at_risk
    FROM days_at_risk LEFT JOIN events USING (member_id, day)
    GROUP BY ndc, window_days, member_id, n_days, n_events
    HAVING b > 0
),
search (ndc, window_days, step, beta) AS (
    SELECT DISTINCT ndc, window_days, 0, 0::DOUBLE FROM cases
    UNION ALL
    SELECT ndc, window_days, step + 1, beta + sign(sum(at_risk - n_events * a / (a + b * exp(-beta)))) * 2 ** (4 - step)
    FROM search JOIN cases USING (ndc, window_days)
    WHERE step < 50
    GROUP BY ndc, window_days, step, beta
),
fitted AS (
    SELECT
        ndc, window_days, count(*) AS n_cases, sum(a)::BIGINT AS risk_days, sum(b)::BIGINT AS control_days,
        sum(at_risk)::BIGINT AS risk_events, sum(n_events - at_risk)::BIGINT AS control_events,
        if(risk_events > 0 AND control_events > 0, exp(beta), NULL) AS rate_ratio,
        1.959963984540054 / sqrt(sum(n_events * exp(beta) * a * b / (exp(beta) * a + b) ** 2)) AS margin
    FROM search JOIN cases USING (ndc, window_days)
    WHERE step = 50
    GROUP BY ndc, window_days, beta
)
SELECT * EXCLUDE (margin), rate_ratio / exp(margin) AS rr_lci, rate_ratio * exp(margin) AS rr_uci FROM fitted
