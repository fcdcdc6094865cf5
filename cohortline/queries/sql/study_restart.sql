-- What unbroken runs with lags of 14 and 28 days leave.
-- uses: intervals_by_lag
SELECT
    run_name, exposed, count(DISTINCT member_id) AS n_members, sum(event)::BIGINT AS events,
    sum(stop_day - start_day)::BIGINT AS person_days, stages_run
FROM (VALUES ('resumed', 14, 'outcome'), ('lag_28', 28, 'exposure,outcome')) runs(run_name, lag_days, stages_run)
JOIN intervals_by_lag USING (lag_days)
GROUP BY ALL
