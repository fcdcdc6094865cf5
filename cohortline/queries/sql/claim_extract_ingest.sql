WITH split AS (
    SELECT
        *,
        regexp_full_match(raw_line, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*)){6}') AS well_formed,
        [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM claim_extract_lines
),
judged AS (
    SELECT
        *,
        CASE
            WHEN ifnull(raw_line, '') = '' THEN 'blank'
            WHEN NOT well_formed THEN 'malformed'
            WHEN fields[1] = 'claim_id' THEN 'header'
            WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_id'
            WHEN regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND year(TRY_CAST(fields[3] AS DATE)) >= 1900 THEN 'ok'
            ELSE 'bad_date'
        END AS status
    FROM split
)
SELECT
    line_id, file_name, status, f[1] AS claim_id, f[2] AS member_id, f[3]::DATE AS claim_date, f[4] AS dx_code,
    f[5] AS proc_code, f[6] AS place_of_service, f[7] AS provider_id
FROM (SELECT *, if(status = 'ok', fields, NULL) AS f FROM judged)
