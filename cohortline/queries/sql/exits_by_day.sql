-- Per status and exit day, the members at risk and how they leave.
-- uses: outcome_analysis_set, cohort_build
SELECT
    exposure_status,
    time_days,
    (sum(count(*)) OVER (PARTITION BY exposure_status ORDER BY time_days DESC))::BIGINT AS n_at_risk,
    count(*) FILTER (event = 1) AS n_events,
    count(*) FILTER (event = 0) AS n_censored,
    count(*) FILTER (event = 0 AND death_date = exit_date) AS n_deaths
FROM outcome_analysis_set
JOIN cohort_build USING (member_id)
GROUP BY exposure_status, time_days
