-- uses: outcome_analysis_set
SELECT
    exposure_status,
    count(member_id) AS n_members,
    count(*) FILTER (event = 1) AS n_events,
    round(40 * sum(time_days) / 1461) / 10 AS person_years
FROM outcome_analysis_set
GROUP BY ALL
