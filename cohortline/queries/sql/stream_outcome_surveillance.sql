-- uses: outcome_analysis_set, outcome_claims
SELECT
    member_id, exit_date AS event_date, min(dx_code) AS dx_code, min(received_date) AS first_received,
    if(exit_date > exposure_onset_date, 1, 0) AS exposed
FROM outcome_analysis_set
JOIN outcome_claims USING (member_id)
WHERE event = 1 AND claim_date = exit_date
GROUP BY ALL
