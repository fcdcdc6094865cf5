-- uses: registry_corrections_merge
SELECT registry_id, member_id, dose_date, cvx_code, dose_number, source,
       count(*) FILTER (version = 1) AS n_before, count(*) FILTER (version = 2) AS n_after
FROM (
    SELECT *, 1 AS version FROM vaccine_registry
    UNION ALL BY NAME
    SELECT *, 2 AS version FROM registry_corrections_merge)
GROUP BY ALL
HAVING n_before <> n_after
