-- uses: registry_reconciliation, registry_reclassified
SELECT
    source, reg_product, claims_product, count(*) AS n_records, count(DISTINCT member_id) AS n_members,
    min(dose_date) AS first_dose_date, max(dose_date) AS last_dose_date
FROM registry_reconciliation
JOIN (SELECT DISTINCT member_id, dose_date, claims_product FROM registry_reclassified) USING (member_id, dose_date)
WHERE avail_violation
GROUP BY ALL
