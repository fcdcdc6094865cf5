-- uses: intervals_by_lag
SELECT
    *,
    (events_exposed / nullif(days_exposed, 0)) / (nullif(events_unexposed, 0) / days_unexposed) AS rate_ratio
FROM (
    SELECT
        lag_days,
        count(*) FILTER (exposed = 1 AND event = 1) AS events_exposed,
        ifnull(sum(exposed * (stop_day - start_day)), 0)::BIGINT AS days_exposed,
        count(*) FILTER (exposed = 0 AND event = 1) AS events_unexposed,
        ifnull(sum((1 - exposed) * (stop_day - start_day)), 0)::BIGINT AS days_unexposed
    FROM unnest([0, 14, 28, 180, 365]) lags(lag_days)
    LEFT JOIN intervals_by_lag USING (lag_days)
    GROUP BY lag_days
)
