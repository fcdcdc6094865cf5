-- uses: vaccine_codes
SELECT member_id, exposure_date, src, cvx, cpt, product
FROM (
    SELECT member_id, product, dose_date AS exposure_date, 'registry' AS src, r.cvx_code AS cvx
    FROM vaccine_registry r LEFT JOIN vaccine_codes USING (cvx_code)
    UNION ALL BY NAME
    SELECT member_id, product, claim_date AS exposure_date, 'claims' AS src, proc_code AS cpt
    FROM medical_claims JOIN vaccine_codes USING (proc_code)
    UNION ALL BY NAME
    SELECT member_id, product, fill_date AS exposure_date, 'pharmacy' AS src
    FROM pharmacy_claims JOIN vaccine_codes USING (ndc)
)
