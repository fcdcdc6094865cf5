-- uses: entries_by_rule, cohort_build
WITH grid AS (SELECT gap_days, unnest([180, 365, 730]) AS baseline_days FROM unnest([1, 30, 45, 90]) g(gap_days)),
entries AS (
    SELECT *, sex = 'F' AND age_at_index >= 18 AND NOT (was_ill OR had_died) AS kept FROM entries_by_rule
)
SELECT
    gap_days,
    baseline_days,
    count(member_id) AS n_with_baseline,
    count(*) FILTER (kept) AS n_cohort,
    sum(if(kept, least(cov_end, DATE '2023-12-31', death_date) - index_date, 0))::BIGINT AS followup_days,
    count(*) FILTER (kept AND member_id IN (SELECT member_id FROM cohort_build)) AS n_shared
FROM grid
LEFT JOIN entries USING (gap_days, baseline_days)
GROUP BY gap_days, baseline_days
