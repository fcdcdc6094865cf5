-- uses: dated_services
SELECT
    table_name,
    service_year,
    len(lags) AS n_rows,
    lags[1] AS min_lag,
    lags[-1] AS max_lag,
    lags[(50 * len(lags) + 99) // 100] AS p50_lag,
    lags[(90 * len(lags) + 99) // 100] AS p90_lag,
    lags[(99 * len(lags) + 99) // 100] AS p99_lag
FROM (
    SELECT table_name, year(service_date)::INT AS service_year,
           list_sort(list((received_date - service_date)::INT)) AS lags
    FROM dated_services
    GROUP BY ALL)
