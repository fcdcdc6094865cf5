-- Counts every single day of follow-up.
-- uses: person_time_intervals, cohort_build
WITH days AS (
    SELECT member_id, exposed, event, stop_day, index_date, birth_year,
           unnest(generate_series(start_day + 1, stop_day))::INT AS day
    FROM person_time_intervals JOIN cohort_build USING (member_id)
),
placed AS (SELECT *, year(index_date + day)::INT AS calendar_year, event = 1 AND day = stop_day AS hit FROM days)
SELECT
    calendar_year,
    CASE WHEN calendar_year - birth_year <= 26 THEN '18_26'
         WHEN calendar_year - birth_year <= 45 THEN '27_45'
         ELSE '46_plus' END AS age_band,
    exposed,
    count(DISTINCT member_id) AS n_members,
    count(*) AS person_days,
    count(*) FILTER (hit) AS events,
    365250 * count(*) FILTER (hit) / count(*) AS rate_per_1000py
FROM placed
GROUP BY 1, 2, 3
