SELECT line_no, printf('MC%08d', line_no) AS new_id, * EXCLUDE (line_no)
FROM (
    SELECT *, row_number() OVER (ORDER BY member_id, service_date NULLS LAST, family, source_id, code NULLS LAST)
        AS line_no
    FROM (
        SELECT member_id, claim_date AS service_date, 'medical' AS family, claim_id AS source_id, proc_code AS code
        FROM medical_claims
        UNION ALL
        SELECT member_id, fill_date, 'pharmacy', pharmacy_claim_id, ndc FROM pharmacy_claims))
