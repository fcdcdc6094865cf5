-- uses: exposure_evidence
WITH compared AS (
    SELECT
        b.member_id, b.exposure_date, b.product,
        min(abs(r.exposure_date - b.exposure_date)) AS any_distance,
        min(abs(r.exposure_date - b.exposure_date)) FILTER (r.product = b.product) AS same_distance
    FROM (SELECT DISTINCT member_id, exposure_date, product FROM exposure_evidence WHERE src <> 'registry') b
    LEFT JOIN (FROM exposure_evidence WHERE src = 'registry') r USING (member_id)
    WHERE b.exposure_date NOTNULL
    GROUP BY ALL
)
SELECT
    year(exposure_date)::INT AS dose_year,
    product,
    count(*) AS n_billed,
    count(*) FILTER (any_distance = 0) AS n_same_day,
    count(*) FILTER (any_distance <= 7) AS n_within_week,
    count(*) FILTER (same_distance <= 7) AS n_same_product,
    100 * n_within_week / n_billed AS capture_pct
FROM compared
GROUP BY 1, 2
