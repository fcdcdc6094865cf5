-- uses: entries_by_rule
SELECT
    member_id, index_date, cov_start AS baseline_start, index_date AS baseline_end, cov_end AS enrollment_end,
    birth_year, age_at_index, sex, region, death_date,
    least(cov_end, DATE '2023-12-31', death_date) AS followup_end
FROM entries_by_rule
WHERE gap_days = 45 AND baseline_days = 365 AND sex = 'F' AND age_at_index >= 18 AND NOT (was_ill OR had_died)
