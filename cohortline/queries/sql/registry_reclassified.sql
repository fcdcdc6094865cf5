-- uses: registry_reconciliation, vaccine_codes
WITH compared AS (
    SELECT
        registry_id, member_id, dose_date, reg_product, flagged,
        (SELECT first(product ORDER BY abs(claim_date - r.dose_date), claim_date, proc_code)
         FROM medical_claims c JOIN vaccine_codes USING (proc_code)
         WHERE c.member_id = r.member_id AND claim_date - r.dose_date NOTNULL) AS claims_product
    FROM registry_reconciliation r
)
SELECT
    *,
    if(flagged AND claims_product NOTNULL, claims_product, reg_product) AS final_product,
    final_product IS DISTINCT FROM reg_product AS reclassified
FROM compared
