-- uses: exposure_evidence, vaccine_codes
WITH on_market AS (
    SELECT
        member_id, first_dose_date, count(cvx_code)::INT AS n_on_market,
        first(cvx_code ORDER BY available_from DESC, cvx_code) AS calendar_cvx
    FROM (SELECT member_id, min(exposure_date) AS first_dose_date FROM exposure_evidence GROUP BY ALL)
    LEFT JOIN product_availability
        ON first_dose_date BETWEEN available_from AND ifnull(available_to, DATE '9999-12-31')
    WHERE first_dose_date NOTNULL
    GROUP BY ALL
)
SELECT
    m.*,
    v.product AS calendar_product,
    EXISTS (FROM exposure_evidence e
            WHERE e.member_id = m.member_id AND e.exposure_date = m.first_dose_date AND e.product = v.product) AS agrees
FROM on_market m
LEFT JOIN vaccine_codes v ON v.cvx_code = m.calendar_cvx
