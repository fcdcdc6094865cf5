-- Under each allowed gap and baseline length, the members who get an index date and what precedes it.
-- uses: periods_by_gap, outcome_claims
WITH periods AS (SELECT *, unnest([180, 365, 730]) AS baseline_days FROM periods_by_gap),
entries AS (
    SELECT DISTINCT ON (gap_days, baseline_days, member_id) *, cov_start + baseline_days AS index_date
    FROM periods
    WHERE cov_start + baseline_days BETWEEN DATE '2006-01-01' AND least(cov_end, DATE '2023-12-31')
    ORDER BY cov_start
)
SELECT
    e.*,
    m.* EXCLUDE (member_id),
    (year(e.index_date) - m.birth_year)::INT AS age_at_index,
    (SELECT min(d.death_date) FROM mortality d WHERE d.member_id = e.member_id) AS death_date,
    EXISTS (FROM outcome_claims c WHERE c.member_id = e.member_id AND c.claim_date <= e.index_date) AS was_ill,
    EXISTS (FROM mortality d WHERE d.member_id = e.member_id AND d.death_date <= e.index_date) AS had_died
FROM entries e
JOIN member_demographics m ON m.member_id = e.member_id
