-- uses: exits_by_day
WITH survival AS (
    SELECT
        *,
        ifnull(product(1 - (n_events + n_deaths) / n_at_risk) OVER (
            PARTITION BY exposure_status ORDER BY time_days ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 1) AS s
    FROM exits_by_day
)
SELECT
    exposure_status, time_days, n_at_risk, n_events AS n_outcomes, n_deaths,
    100 * sum(s * n_events / n_at_risk) OVER so_far AS outcome_inc_pct,
    100 * sum(s * n_deaths / n_at_risk) OVER so_far AS death_inc_pct
FROM survival
WINDOW so_far AS (PARTITION BY exposure_status ORDER BY time_days)
