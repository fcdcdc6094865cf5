-- Every row of the five feeds: its key, its content without the arrival date, and the first rule it breaks.
WITH known AS (SELECT member_id FROM member_demographics)
SELECT 'enrollment' AS table_name, enroll_id AS key_value, to_json(e)::VARCHAR AS content,
    CASE WHEN enroll_start IS NULL OR enroll_end IS NULL OR plan_type IS NULL THEN 'not_null'
         WHEN member_id NOT IN (FROM known) THEN 'foreign_key'
         WHEN plan_type NOT IN ('Commercial', 'Medicaid', 'Medicare Advantage') THEN 'domain'
         WHEN enroll_end < enroll_start THEN 'date_order' END AS broken
FROM enrollment e
UNION ALL
SELECT 'medical_claims', claim_id, to_json(c),
    CASE WHEN claim_date IS NULL THEN 'not_null'
         WHEN member_id NOT IN (FROM known) THEN 'foreign_key'
         WHEN provider_id NOTNULL AND provider_id NOT IN (SELECT provider_id FROM provider) THEN 'foreign_key' END
FROM (SELECT * EXCLUDE (received_date) FROM medical_claims) c
UNION ALL
SELECT 'pharmacy_claims', pharmacy_claim_id, to_json(p),
    CASE WHEN fill_date IS NULL OR ndc IS NULL OR days_supply IS NULL THEN 'not_null'
         WHEN member_id NOT IN (FROM known) THEN 'foreign_key'
         WHEN days_supply < 0 THEN 'range' END
FROM (SELECT * EXCLUDE (received_date) FROM pharmacy_claims) p
UNION ALL
SELECT 'vaccine_registry', registry_id, to_json(r),
    CASE WHEN dose_date IS NULL OR cvx_code IS NULL OR dose_number IS NULL OR source IS NULL THEN 'not_null'
         WHEN member_id NOT IN (FROM known) THEN 'foreign_key'
         WHEN dose_number < 1 THEN 'range' END
FROM (SELECT * EXCLUDE (received_date) FROM vaccine_registry) r
UNION ALL
SELECT 'mortality', member_id, to_json(d),
    CASE WHEN death_date IS NULL OR source IS NULL THEN 'not_null'
         WHEN member_id NOT IN (FROM known) THEN 'foreign_key'
         WHEN source NOT IN ('NDI', 'SSA_DMF') THEN 'domain' END
FROM mortality d
