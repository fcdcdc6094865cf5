-- uses: registry_reconciliation, registry_corrections_merge, vaccine_codes
WITH versions AS (
    SELECT source, false AS corrected, avail_violation AS impossible, cross_discordant AS discordant
    FROM registry_reconciliation
    UNION ALL
    SELECT
        source, true, dose_date < available_from OR dose_date > available_to,
        NOT EXISTS (FROM medical_claims c WHERE c.member_id = r.member_id AND c.proc_code = v.proc_code)
    FROM registry_corrections_merge r
    LEFT JOIN vaccine_codes v USING (cvx_code)
    LEFT JOIN product_availability USING (cvx_code)
)
SELECT
    source,
    count(*) FILTER (NOT corrected) AS n_records_before,
    count(*) FILTER (NOT corrected AND (impossible OR discordant)) AS n_flagged_before,
    count(*) FILTER (corrected) AS n_records_after,
    count(*) FILTER (corrected AND (impossible OR discordant)) AS n_flagged_after,
    count(*) FILTER (corrected AND impossible) AS n_impossible_after,
    if(100 * n_impossible_after > n_records_after, 'hold', 'release') AS decision
FROM versions
GROUP BY source
