-- The person-time intervals of each scenario, with their products.
-- uses: outcome_analysis_set, scenario_evidence
WITH first_doses AS (
    SELECT DISTINCT ON (scenario, member_id) scenario, member_id, exposure_date, product AS first_product
    FROM scenario_evidence
    WHERE exposure_date NOTNULL
    ORDER BY exposure_date, list_position(['registry', 'claims', 'pharmacy'], src), product NULLS LAST
),
onsets AS (
    SELECT *, if(exposure_date <= index_date, 0, exposure_date + 14 - index_date)::INT AS onset
    FROM (SELECT *, unnest(['as_recorded', 'exclude_flagged', 'reclassified']) AS scenario FROM outcome_analysis_set)
    LEFT JOIN first_doses USING (scenario, member_id)
)
SELECT * EXCLUDE (event), onset AS start_day, time_days AS stop_day, event, 1 AS exposed,
       ifnull(first_product, 'unknown') AS product
FROM onsets WHERE onset < time_days
UNION ALL
SELECT * EXCLUDE (event), 0, onset, 0, 0, 'none' FROM onsets WHERE onset BETWEEN 1 AND time_days - 1
UNION ALL
SELECT * EXCLUDE (event), 0, time_days, event, 0, 'none' FROM onsets WHERE (onset < time_days) IS NOT TRUE
