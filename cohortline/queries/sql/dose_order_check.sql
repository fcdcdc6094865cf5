WITH ranked AS (
    SELECT
        *,
        (dense_rank() OVER by_date)::INT AS dose_ordinal,
        (dose_date - max(dose_date) OVER (by_date GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING))::INT
            AS days_since_previous
    FROM vaccine_registry
    WHERE dose_date NOTNULL
    WINDOW by_date AS (PARTITION BY member_id ORDER BY dose_date)
)
SELECT
    member_id, dose_date, dose_ordinal, days_since_previous, count(*) AS n_records,
    bool_or(dose_number IS DISTINCT FROM dose_ordinal) AS number_mismatch
FROM ranked
GROUP BY ALL
