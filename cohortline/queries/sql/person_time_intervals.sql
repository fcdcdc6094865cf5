-- uses: intervals_by_lag
SELECT member_id, age_at_index, region, baseline_screen_n, start_day, stop_day, event, exposed
FROM intervals_by_lag
WHERE lag_days = 14
