-- uses: cohort_build, followup_windows, outcome_claims
WITH followed AS (
    SELECT
        *,
        (SELECT min(claim_date) FROM outcome_claims c
         WHERE c.member_id = f.member_id AND claim_date BETWEEN f.index_date + 1 AND f.followup_end) AS outcome_date,
        (SELECT count(*) FROM medical_claims c
         WHERE c.member_id = f.member_id AND claim_date <= f.index_date AND proc_code IN ('88175', '87624'))
            AS baseline_screen_n
    FROM followup_windows f
    WHERE followup_end > index_date
)
SELECT
    member_id, index_date, exposure_status, exposure_onset_date, age_at_index, region, baseline_screen_n,
    if(outcome_date IS NULL, 0, 1) AS event,
    least(outcome_date, followup_end) AS exit_date,
    (least(outcome_date, followup_end) - index_date)::INT AS time_days
FROM followed
JOIN cohort_build USING (member_id, index_date, followup_end)
