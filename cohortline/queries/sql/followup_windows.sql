-- uses: cohort_build, exposure_index
SELECT
    member_id, index_date, followup_end, exposure_status, exposure_start_date, exposure_timing,
    if(exposure_timing = 'prevalent', index_date, exposure_start_date + 14) AS exposure_onset_date
FROM cohort_build
JOIN exposure_index USING (member_id, index_date)
