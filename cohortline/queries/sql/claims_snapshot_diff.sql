-- uses: claims_upsert
SELECT claim_id, member_id, claim_date, dx_code, proc_code, place_of_service, provider_id,
       count(*) FILTER (version = 1) AS n_before, count(*) FILTER (version = 2) AS n_after
FROM (
    SELECT *, 1 AS version FROM medical_claims
    UNION ALL BY NAME
    SELECT *, 2 AS version FROM claims_upsert)
GROUP BY ALL
HAVING n_before <> n_after
