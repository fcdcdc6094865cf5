-- uses: claim_extract_ingest
WITH winners AS (
    SELECT DISTINCT ON (claim_id) * EXCLUDE (line_id, file_name, status)
    FROM claim_extract_ingest
    WHERE status = 'ok'
    ORDER BY line_id DESC
)
SELECT * EXCLUDE (received_date), 'kept' AS origin FROM medical_claims ANTI JOIN winners USING (claim_id)
UNION ALL
SELECT *, if(claim_id IN (SELECT claim_id FROM medical_claims), 'updated', 'inserted') FROM winners
