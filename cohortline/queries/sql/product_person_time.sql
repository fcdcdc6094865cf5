-- uses: scenario_intervals
SELECT
    scenario, product, count(DISTINCT member_id) AS n_members, sum(event)::BIGINT AS events,
    sum(stop_day - start_day)::BIGINT AS person_days
FROM scenario_intervals
GROUP BY ALL
