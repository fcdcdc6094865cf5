-- uses: cohort_build, exposure_index, followup_windows, outcome_analysis_set
SELECT member_id, c.index_date, c.followup_end, e.exposure_status, e.exposure_start_date, f.exposure_onset_date,
       a.event, a.time_days
FROM cohort_build c
JOIN exposure_index e USING (member_id)
JOIN followup_windows f USING (member_id)
LEFT JOIN outcome_analysis_set a USING (member_id)
