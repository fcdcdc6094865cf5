-- uses: vaccine_codes
SELECT year(dose_date)::INT AS dose_year, product, count(*) AS n
FROM vaccine_registry
JOIN vaccine_codes USING (cvx_code)
WHERE dose_date NOTNULL
GROUP BY ALL
