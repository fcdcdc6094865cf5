-- uses: exposure_evidence
SELECT
    member_id,
    min(exposure_date) AS first_dose_date,
    first(src ORDER BY exposure_date, list_position(['registry', 'claims', 'pharmacy'], src))
        FILTER (exposure_date NOTNULL) AS first_source,
    count(*) FILTER (src = 'registry') AS n_registry,
    count(*) FILTER (src = 'claims') AS n_claims,
    count(*) FILTER (src = 'pharmacy') AS n_pharmacy
FROM exposure_evidence
GROUP BY member_id
