WITH plans AS (
    SELECT
        member_id,
        if(bool_or(dose_number >= 3), [0, 60, 180], [0, 180]) AS offsets,
        list_sort(list(DISTINCT dose_date)) AS dates
    FROM vaccine_registry
    WHERE dose_date NOTNULL
    GROUP BY member_id
)
SELECT
    member_id,
    dose_number,
    len(offsets)::INT AS planned_doses,
    dates[1] + offsets[dose_number] AS due_date,
    dates[dose_number] AS given_date,
    (given_date - due_date)::INT AS days_late
FROM (SELECT *, unnest([1, 2, 3]) AS dose_number FROM plans)
WHERE due_date <= DATE '2023-12-31'
