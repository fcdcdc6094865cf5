-- uses: outcome_analysis_set, qc_flagged_records, scenario_evidence, followup_windows
SELECT
    member_id, exposure_status, event, time_days, n_flagged_records, n_flagged_records > 0 AS quarantined,
    unflagged_start_date, unflagged_start_date IS DISTINCT FROM exposure_start_date AS exposure_affected
FROM (
    SELECT
        *,
        (SELECT count(*) FROM qc_flagged_records q WHERE q.member_id = a.member_id) AS n_flagged_records,
        (SELECT min(exposure_date) FROM scenario_evidence e
         WHERE e.member_id = a.member_id AND scenario = 'exclude_flagged') AS unflagged_start_date
    FROM outcome_analysis_set a)
JOIN followup_windows USING (member_id, exposure_status)
