-- uses: source_cells, orphan_references
WITH allowed(table_name, column_name, choices) AS (
    VALUES
        ('member_demographics', 'sex', ['F', 'M']),
        ('member_demographics', 'region', ['Northeast', 'Midwest', 'South', 'West']),
        ('enrollment', 'plan_type', ['Commercial', 'Medicaid', 'Medicare Advantage']),
        ('mortality', 'source', ['NDI', 'SSA_DMF'])
),
bounds(column_name, low, high) AS (
    VALUES ('birth_year', 1900, 2025), ('days_supply', 0, NULL), ('dose_number', 1, NULL)
)
SELECT table_name, 'primary_key' AS rule, column_name, count(*) AS n_rows,
       count(*) - count(DISTINCT value) AS n_violations
FROM source_cells WHERE is_key GROUP BY ALL
UNION ALL
SELECT table_name, 'not_null', column_name, count(*), count(*) - count(value)
FROM source_cells
WHERE NOT is_key
  AND column_name NOT IN ('received_date', 'available_to', 'dx_code', 'proc_code', 'place_of_service', 'provider_id')
GROUP BY ALL
UNION ALL
SELECT table_name, 'foreign_key', column_name, count(*), count(missing_id)
FROM source_cells
LEFT JOIN (SELECT *, missing_id AS value FROM orphan_references) USING (table_name, column_name, value)
WHERE column_name IN ('member_id', 'provider_id') AND table_name NOT IN ('member_demographics', 'provider')
GROUP BY ALL
UNION ALL
SELECT table_name, 'domain', column_name, count(*), count(*) FILTER (NOT list_contains(choices, value))
FROM source_cells JOIN allowed USING (table_name, column_name) GROUP BY ALL
UNION ALL
SELECT table_name, 'range', column_name, count(*), count(*) FILTER (TRY_CAST(value AS INT) NOT BETWEEN low AND high)
FROM source_cells JOIN bounds USING (column_name) GROUP BY ALL
UNION ALL
SELECT 'enrollment', 'date_order', 'enroll_end', count(*), count(*) FILTER (enroll_end < enroll_start) FROM enrollment
