-- uses: outcome_analysis_set, exposure_evidence, vaccine_codes
WITH vaccinated AS (
    SELECT
        first(product ORDER BY exposure_date, list_position(['registry', 'claims', 'pharmacy'], src), product NULLS LAST)
            AS recorded,
        first(product ORDER BY exposure_date, product) FILTER (src = 'claims') AS claimed,
        min(exposure_date) FILTER (src = 'claims') - min(exposure_date) AS days_to_claim,
        bool_or(src = 'registry') AS registered,
        bool_or(src <> 'registry') AS billed
    FROM exposure_evidence SEMI JOIN outcome_analysis_set USING (member_id)
    WHERE exposure_date NOTNULL
    GROUP BY member_id
),
cells AS (
    SELECT r.product AS recorded_product, t.product AS true_product,
           (SELECT count(*) FROM vaccinated WHERE recorded = r.product AND claimed = t.product AND days_to_claim <= 7)
               AS n_validated
    FROM vaccine_codes r, vaccine_codes t
)
SELECT cells.*, n_validated / nullif(sum(n_validated) OVER (PARTITION BY recorded_product), 0) AS share, captures.*,
       n_registry_only * n_billing_only / nullif(n_both * (n_registry_only + n_billing_only + n_both), 0) AS missed_ratio
FROM cells, (
    SELECT count(*) FILTER (NOT billed) AS n_registry_only, count(*) FILTER (NOT registered) AS n_billing_only,
           count(*) FILTER (registered AND billed) AS n_both
    FROM vaccinated) captures
