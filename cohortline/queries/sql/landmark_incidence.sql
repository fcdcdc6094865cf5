-- uses: outcome_analysis_set
WITH remaining AS (
    SELECT landmark_days, ((exposure_onset_date - index_date <= landmark_days) IS TRUE)::INT AS exposed, event,
           time_days - landmark_days AS days
    FROM (SELECT *, unnest([180, 365, 730]) AS landmark_days FROM outcome_analysis_set)
    WHERE time_days > landmark_days
),
event_days AS (
    SELECT landmark_days, exposed, days, count(*) AS d FROM remaining WHERE event = 1 AND days <= 1096 GROUP BY ALL
),
survival AS (
    SELECT landmark_days, exposed, product(1 - d / n) AS s
    FROM (
        SELECT e.landmark_days, e.exposed, e.days, e.d, count(*) AS n
        FROM event_days e JOIN remaining r USING (landmark_days, exposed)
        WHERE r.days >= e.days
        GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    landmark_days, exposed, count(*) AS n_members, sum(event)::BIGINT AS events, sum(days)::BIGINT AS person_days,
    100 * (1 - ifnull(any_value(s), 1)) AS risk_3y_pct
FROM remaining
LEFT JOIN survival USING (landmark_days, exposed)
GROUP BY landmark_days, exposed
