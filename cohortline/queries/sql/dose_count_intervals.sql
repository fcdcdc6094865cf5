-- Follow-up by the number of doses in effect, up to three, from counting them on every single day.
-- uses: outcome_analysis_set, exposure_evidence
WITH dose_days AS (SELECT DISTINCT member_id, exposure_date FROM exposure_evidence WHERE exposure_date NOTNULL),
onsets AS (
    SELECT member_id, if(exposure_date <= index_date, 0, exposure_date + 14 - index_date) AS onset
    FROM dose_days d
    JOIN outcome_analysis_set USING (member_id)
    WHERE NOT EXISTS (
        FROM dose_days e WHERE e.member_id = d.member_id AND d.exposure_date - e.exposure_date BETWEEN 1 AND 7)
),
days AS (
    SELECT member_id, day, least(count(*) FILTER (onset < day), 3) AS doses
    FROM (SELECT member_id, unnest(generate_series(1, time_days)) AS day FROM outcome_analysis_set)
    LEFT JOIN onsets USING (member_id)
    GROUP BY ALL
)
SELECT * REPLACE (if(stop_day = time_days, event, 0) AS event)
FROM (SELECT member_id, doses, min(day) - 1 AS start_day, max(day) AS stop_day FROM days GROUP BY ALL)
JOIN outcome_analysis_set USING (member_id)
