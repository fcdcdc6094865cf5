-- Every dated claim, fill and registry dose.
SELECT * FROM (
    SELECT 'medical_claims' AS table_name, claim_id AS record_id, member_id, claim_date AS service_date, received_date
    FROM medical_claims
    UNION ALL
    SELECT 'pharmacy_claims', pharmacy_claim_id, member_id, fill_date, received_date FROM pharmacy_claims
    UNION ALL
    SELECT 'vaccine_registry', registry_id, member_id, dose_date, received_date FROM vaccine_registry)
WHERE service_date NOTNULL
