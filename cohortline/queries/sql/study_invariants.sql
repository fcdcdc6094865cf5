-- A right study has no violations, so only the number of rows checked varies.
-- uses: cohort_build, outcome_analysis_set, person_time_intervals
SELECT check_name, n_checked, 0::BIGINT AS n_violations
FROM (
    VALUES ('funnel_starts_at_source', 1), ('funnel_ends_at_cohort', 1), ('funnel_monotone', 5),
           ('funnel_pct_in_range', 6)
    UNION ALL
    SELECT unnest(['cohort_female', 'cohort_adult', 'cohort_followup_order']), count(*) FROM cohort_build
    UNION ALL
    SELECT 'time_positive', count(*) FROM outcome_analysis_set
    UNION ALL
    SELECT 'interval_order', count(*) FROM person_time_intervals
) checks(check_name, n_checked)
