-- uses: entries_by_rule
SELECT
    m.member_id,
    e.index_date,
    e.age_at_index,
    (m.sex = 'F') IS TRUE AS is_female,
    e.index_date IS NOT NULL AS has_baseline,
    (e.age_at_index >= 18) IS TRUE AS is_adult,
    e.was_ill IS FALSE AS no_prior_outcome,
    e.had_died IS FALSE AS alive_at_index
FROM member_demographics m
LEFT JOIN entries_by_rule e ON e.member_id = m.member_id AND e.gap_days = 45 AND e.baseline_days = 365
