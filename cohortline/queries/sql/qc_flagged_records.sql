-- uses: registry_reconciliation
SELECT registry_id, member_id, dose_date, cvx_code, reg_product, source, reason
FROM registry_reconciliation
WHERE flagged
