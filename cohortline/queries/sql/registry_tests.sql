-- Every registry row with its market check and the day on which a supporting claim first arrived.
-- uses: vaccine_codes
SELECT
    r.*,
    v.product AS reg_product,
    r.dose_date NOT BETWEEN a.available_from AND ifnull(a.available_to, r.dose_date) AS avail_violation,
    (SELECT min(c.received_date) FROM medical_claims c WHERE c.member_id = r.member_id AND c.proc_code = v.proc_code)
        AS supported_since
FROM vaccine_registry r
LEFT JOIN vaccine_codes v ON v.cvx_code = r.cvx_code
LEFT JOIN product_availability a ON a.cvx_code = r.cvx_code
