-- uses: source_cells
SELECT table_name, column_name, value AS missing_id, count(*) AS n_rows
FROM source_cells
WHERE value NOTNULL AND CASE column_name
    WHEN 'member_id' THEN value NOT IN (SELECT member_id FROM member_demographics)
    WHEN 'provider_id' THEN value NOT IN (SELECT provider_id FROM provider) END
GROUP BY ALL
