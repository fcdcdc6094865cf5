-- uses: exposure_evidence
SELECT
    member_id,
    sex,
    region,
    2023 - birth_year AS attained_age,
    (SELECT ifnull(sum(enroll_end - enroll_start), 0)::BIGINT FROM enrollment e WHERE e.member_id = m.member_id)
        AS days_covered,
    member_id IN (SELECT member_id FROM vaccine_registry) AS in_registry,
    member_id IN (SELECT member_id FROM exposure_evidence WHERE src <> 'registry') AS in_claims
FROM member_demographics m
