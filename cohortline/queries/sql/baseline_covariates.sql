-- uses: cohort_build
SELECT
    c.member_id,
    care.*,
    (SELECT count(DISTINCT ndc) FROM pharmacy_claims p
     WHERE p.member_id = c.member_id AND days_supply > 0 AND fill_date BETWEEN c.baseline_start AND c.index_date)
        AS n_drugs,
    (c.index_date - (
        SELECT max(claim_date) FROM medical_claims m
        WHERE m.member_id = c.member_id AND proc_code IN ('88175', '87624') AND claim_date <= c.index_date))::INT
        AS days_since_screen,
    (SELECT first(plan_type ORDER BY enroll_start DESC, plan_type) FROM enrollment e
     WHERE e.member_id = c.member_id AND plan_type NOTNULL AND c.index_date BETWEEN enroll_start AND enroll_end)
        AS plan_type
FROM cohort_build c, LATERAL (
    SELECT
        count(DISTINCT claim_date) AS n_visit_days,
        count(DISTINCT dx_code) AS n_diagnoses,
        count(DISTINCT claim_date) FILTER (proc_code IN ('88175', '87624')) AS n_screen_days
    FROM medical_claims m
    WHERE m.member_id = c.member_id AND claim_date BETWEEN c.baseline_start AND c.index_date
) care
