-- Follows every member for every diagnosis.
-- uses: followup_windows
WITH first_claims AS (SELECT member_id, dx_code, min(claim_date) AS first_claim FROM medical_claims GROUP BY ALL),
followed AS (
    SELECT *, least(first_claim, followup_end) AS last_day, first_claim <= followup_end AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT dx_code) FROM medical_claims)) AS dx_code FROM followup_windows)
    LEFT JOIN first_claims USING (member_id, dx_code)
    WHERE followup_end > index_date AND (first_claim <= index_date) IS NOT TRUE
),
totals AS (
    SELECT
        dx_code,
        count(*) AS n_members,
        count(*) FILTER (hit AND last_day > exposure_onset_date) AS events_exposed,
        sum(greatest(last_day - exposure_onset_date, 0))::BIGINT AS days_exposed,
        count(*) FILTER (hit) - events_exposed AS events_unexposed,
        sum(last_day - index_date)::BIGINT - days_exposed AS days_unexposed
    FROM followed
    GROUP BY dx_code
    HAVING bool_or(hit)
)
SELECT *, (events_exposed / nullif(days_exposed, 0)) / (nullif(events_unexposed, 0) / days_unexposed) AS rate_ratio
FROM totals
