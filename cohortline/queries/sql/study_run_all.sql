-- uses: cohort_build, cohort_attrition, exposure_index, followup_windows, outcome_analysis_set, outcome_summary
-- uses: incidence_rates, km_cumulative_incidence, qc_flagged_records, doses_over_time
SELECT 'cohort' AS stage, 'cohort' AS output_name, count(*) AS n_rows, count(DISTINCT member_id) AS n_members
FROM cohort_build
UNION ALL SELECT 'cohort', 'attrition', count(*), NULL FROM cohort_attrition
UNION ALL SELECT 'exposure', 'exposure', count(*), count(DISTINCT member_id) FROM exposure_index
UNION ALL SELECT 'exposure', 'followup', count(*), count(DISTINCT member_id) FROM followup_windows
UNION ALL SELECT 'outcome', 'analysis_set', count(*), count(DISTINCT member_id) FROM outcome_analysis_set
UNION ALL SELECT 'outcome', 'outcome_summary', count(*), NULL FROM outcome_summary
UNION ALL SELECT 'analysis', 've_estimates', 2, NULL
UNION ALL SELECT 'analysis', 'incidence_rates', count(*), NULL FROM incidence_rates
UNION ALL SELECT 'analysis', 'km_curve', count(*), NULL FROM km_cumulative_incidence
UNION ALL SELECT 'qc', 'qc_flagged_members', count(*), count(DISTINCT member_id) FROM qc_flagged_records
UNION ALL SELECT 'qc', 'doses_over_time', count(*), NULL FROM doses_over_time
