-- uses: exits_by_day
SELECT
    exposure_status, time_days, time_days / 365.25::DOUBLE AS time_years, n_at_risk, n_events, n_censored,
    100 * (1 - product(1 - n_events / n_at_risk) OVER (PARTITION BY exposure_status ORDER BY time_days))
        AS cum_inc_pct
FROM exits_by_day
