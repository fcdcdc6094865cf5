-- uses: coverage_envelopes
SELECT
    member_id, vaccine_from, vaccine_to, vaccine_to - vaccine_from > 30 AS vaccine_eligible,
    risk_from, risk_to, (sex = 'F' AND risk_from < risk_to) IS TRUE AS at_risk
FROM (
    SELECT
        *,
        greatest(make_date(birth_year + 11, 1, 1), (SELECT min(available_from) FROM product_availability))
            AS vaccine_from,
        make_date(least(birth_year + 26, 2023), 12, 31) AS vaccine_to,
        CASE WHEN first_covered NOTNULL THEN greatest(first_covered, make_date(birth_year + 21, 1, 1)) END AS risk_from,
        CASE WHEN last_covered NOTNULL THEN least(
            last_covered, DATE '2023-12-31', (SELECT min(death_date) FROM mortality d WHERE d.member_id = m.member_id))
        END AS risk_to
    FROM member_demographics m
    LEFT JOIN coverage_envelopes USING (member_id)
    WHERE birth_year BETWEEN 1900 AND 2025)
