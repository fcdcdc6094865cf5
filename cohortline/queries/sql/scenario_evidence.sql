-- The dose evidence as recorded, without flagged registry rows, and with them reclassified.
-- uses: exposure_evidence, registry_reclassified
SELECT 'as_recorded' AS scenario, member_id, exposure_date, src, product FROM exposure_evidence
UNION ALL
SELECT unnest(['exclude_flagged', 'reclassified']), member_id, exposure_date, src, product
FROM exposure_evidence WHERE src <> 'registry'
UNION ALL
SELECT 'exclude_flagged', member_id, dose_date, 'registry', reg_product FROM registry_reclassified WHERE NOT flagged
UNION ALL
SELECT 'reclassified', member_id, dose_date, 'registry', final_product FROM registry_reclassified
