-- uses: stream_registry_corrections
SELECT * EXCLUDE (received_date) FROM vaccine_registry ANTI JOIN stream_registry_corrections USING (registry_id)
UNION ALL BY NAME
SELECT * EXCLUDE (deleted) FROM stream_registry_corrections WHERE NOT deleted
