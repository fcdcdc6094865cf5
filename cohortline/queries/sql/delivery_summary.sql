-- uses: source_tables_load, exposure_evidence, outcome_claims, qc_flagged_records
SELECT table_name, measure, n, 100 * n / n_rows AS pct
FROM (
    SELECT table_name, 'rows' AS measure, n_rows AS n FROM source_tables_load
    UNION ALL
    SELECT 'member_demographics', 'with_dose', count(*)
    FROM member_demographics SEMI JOIN exposure_evidence USING (member_id)
    UNION ALL
    SELECT 'member_demographics', 'with_outcome', count(*)
    FROM member_demographics SEMI JOIN (FROM outcome_claims WHERE claim_date NOTNULL) USING (member_id)
    UNION ALL
    SELECT 'vaccine_registry', 'flagged', count(*) FROM qc_flagged_records)
JOIN source_tables_load USING (table_name)
