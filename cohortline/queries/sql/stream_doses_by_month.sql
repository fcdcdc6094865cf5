-- uses: vaccine_codes
SELECT
    date_trunc('month', dose_date)::DATE AS month_start, source, product, count(*) AS n_doses,
    count(*) FILTER (received_date > dose_date + 90) AS n_late
FROM vaccine_registry
JOIN vaccine_codes USING (cvx_code)
WHERE dose_date NOTNULL
GROUP BY ALL
