SELECT DISTINCT ON (registry_id)
    registry_id, correction_id, change_type = 'delete' AS deleted, member_id, dose_date, cvx_code, dose_number, source
FROM registry_corrections
WHERE change_type IN ('upsert', 'delete')
ORDER BY issued_at DESC, correction_id DESC
