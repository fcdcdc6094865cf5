-- uses: cohort_build, outcome_analysis_set, vaccine_codes
WITH members AS (
    SELECT member_id, baseline_start, index_date, event, ifnull(exposure_onset_date = index_date, false) AS exposed
    FROM outcome_analysis_set JOIN cohort_build USING (member_id, index_date)
),
records AS (
    SELECT member_id, claim_date AS day, 'dx_code' AS code_type, dx_code AS code
    FROM medical_claims ANTI JOIN vaccine_codes USING (proc_code)
    UNION ALL
    SELECT member_id, claim_date, 'proc_code', proc_code FROM medical_claims ANTI JOIN vaccine_codes USING (proc_code)
    UNION ALL
    SELECT member_id, fill_date, 'ndc', ndc FROM pharmacy_claims ANTI JOIN vaccine_codes USING (ndc)
),
counts AS (
    SELECT code_type, code, count(DISTINCT member_id) AS n_members,
           count(DISTINCT member_id) FILTER (exposed) AS n_exposed,
           count(DISTINCT member_id) FILTER (event = 1) AS n_events
    FROM records JOIN members USING (member_id)
    WHERE code NOTNULL AND day BETWEEN baseline_start AND index_date
    GROUP BY ALL
),
ratios AS (
    SELECT counts.*, n_exposed / nullif(all_exposed, 0) AS share_exposed,
           (n_members - n_exposed) / nullif(everyone - all_exposed, 0) AS share_unexposed,
           n_events * (everyone - n_members) / nullif(n_members * (all_events - n_events), 0) AS risk_ratio
    FROM counts, (
        SELECT count(*) AS everyone, count(*) FILTER (exposed) AS all_exposed, count(*) FILTER (event = 1) AS all_events
        FROM members)
)
SELECT *, (1 + share_exposed * (risk_ratio - 1)) / nullif(1 + share_unexposed * (risk_ratio - 1), 0) AS bias_factor
FROM ratios
