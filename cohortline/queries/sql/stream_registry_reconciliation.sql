-- uses: exposure_evidence
SELECT
    member_id, product, count(*) FILTER (src = 'registry') AS n_records, count(cpt) AS n_claims,
    n_claims = 0 AS cross_discordant
FROM exposure_evidence
WHERE product NOTNULL
GROUP BY member_id, product
HAVING n_records > 0
