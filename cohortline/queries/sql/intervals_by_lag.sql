-- The person-time intervals under each onset lag.
-- uses: outcome_analysis_set, followup_windows
WITH lagged AS (
    SELECT a.*, f.exposure_start_date - a.index_date AS dose_day, unnest([0, 14, 28, 180, 365]) AS lag_days
    FROM outcome_analysis_set a JOIN followup_windows f USING (member_id)
),
onsets AS (SELECT *, if(dose_day <= 0, 0, dose_day + lag_days)::INT AS onset FROM lagged)
SELECT * EXCLUDE (event), onset AS start_day, time_days AS stop_day, event, 1 AS exposed
FROM onsets WHERE onset < time_days
UNION ALL
SELECT * EXCLUDE (event), 0, onset, 0, 0 FROM onsets WHERE onset BETWEEN 1 AND time_days - 1
UNION ALL
SELECT * EXCLUDE (event), 0, time_days, event, 0 FROM onsets WHERE (onset < time_days) IS NOT TRUE
