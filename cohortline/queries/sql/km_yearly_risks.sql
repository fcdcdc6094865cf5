-- uses: km_cumulative_incidence
WITH marks AS (
    SELECT
        exposure_status,
        year::INT AS year,
        max(k.n_at_risk) FILTER (time_days >= 1461 * year // 4) AS n_at_risk,
        ifnull(sum(k.n_events) FILTER (time_years <= year), 0)::BIGINT AS n_events,
        ifnull(max(cum_inc_pct) FILTER (time_years <= year), 0) AS risk_pct,
        1.959963984540054 * sqrt(ifnull(
            sum(k.n_events / (k.n_at_risk * (k.n_at_risk - k.n_events))) FILTER (time_years <= year), 0)) AS margin
    FROM (SELECT *, unnest(range(1, 20)) AS year FROM km_cumulative_incidence) k
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (margin),
    if(risk_pct < 100, greatest(100 - (100 - risk_pct) * exp(margin), 0), NULL) AS risk_lci,
    if(risk_pct < 100, 100 - (100 - risk_pct) * exp(-margin), NULL) AS risk_uci
FROM marks
WHERE n_at_risk NOTNULL
