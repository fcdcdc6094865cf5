-- uses: cohort_build, exposure_evidence
SELECT
    member_id,
    index_date,
    if(count(exposure_date) > 0, 'vaccinated', 'unvaccinated') AS exposure_status,
    min(exposure_date) AS exposure_start_date,
    CASE bool_or(exposure_date <= index_date) WHEN true THEN 'prevalent' WHEN false THEN 'incident' END
        AS exposure_timing,
    count(*) FILTER (src = 'registry') > 0 AS exposed_registry,
    count(*) FILTER (src = 'claims') > 0 AS exposed_claims,
    count(*) FILTER (src = 'pharmacy') > 0 AS exposed_pharmacy,
    count(*) FILTER (src = 'registry') AS n_registry_doses,
    first(cvx ORDER BY exposure_date, cvx) FILTER (exposure_date NOTNULL AND cvx NOTNULL) AS registry_first_cvx,
    first(cpt ORDER BY exposure_date, cpt) FILTER (exposure_date NOTNULL AND cpt NOTNULL) AS claims_first_cpt
FROM cohort_build
LEFT JOIN exposure_evidence USING (member_id)
GROUP BY member_id, index_date
