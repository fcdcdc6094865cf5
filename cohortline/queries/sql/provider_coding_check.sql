-- uses: vaccine_codes
WITH totals AS (
    SELECT
        provider_id, specialty, count(*) AS n_claims, count(DISTINCT member_id) AS n_members,
        count(*) FILTER (claim_date < available_from OR claim_date > available_to) AS n_outside
    FROM medical_claims
    JOIN vaccine_codes USING (proc_code)
    LEFT JOIN product_availability USING (cvx_code)
    LEFT JOIN provider USING (provider_id)
    WHERE claim_date NOTNULL AND provider_id NOTNULL
    GROUP BY ALL
)
SELECT *, n_outside / n_claims AS outside_share, sum(n_outside) OVER peers / sum(n_claims) OVER peers AS peer_share
FROM totals
WINDOW peers AS (PARTITION BY specialty ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
