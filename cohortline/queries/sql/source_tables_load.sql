-- uses: source_cells
SELECT
    table_name,
    count(*) FILTER (is_key) AS n_rows,
    count(DISTINCT value) FILTER (is_key) AS n_keys,
    count(*) - count(value) AS n_null_cells,
    least(n_rows, 50) AS n_preview_rows
FROM source_cells
GROUP BY table_name
