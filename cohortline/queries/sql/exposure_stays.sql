-- Each interval of person-time with the way in which it ends.
-- uses: person_time_intervals, cohort_build
SELECT i.*,
       CASE WHEN stop_day < max(stop_day) OVER (PARTITION BY member_id) THEN 'exposed'
            WHEN event = 1 THEN 'outcome'
            WHEN death_date = index_date + stop_day THEN 'death'
            ELSE 'censored' END AS ending
FROM person_time_intervals i
JOIN cohort_build USING (member_id)
