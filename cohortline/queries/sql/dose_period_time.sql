-- Lists every observed day of every case, and looks at all doses from each.
-- uses: cohort_build, exposure_evidence
WITH events AS (
    SELECT DISTINCT member_id, claim_date AS day
    FROM medical_claims JOIN cohort_build USING (member_id)
    WHERE dx_code = 'R68.7' AND claim_date > index_date AND claim_date <= followup_end
),
observed AS (
    SELECT member_id, index_date + unnest(generate_series(1, followup_end - index_date))::INT AS day
    FROM cohort_build
    WHERE member_id IN (SELECT member_id FROM events)
),
placed AS (
    SELECT member_id, day,
           CASE WHEN bool_or(day = exposure_date) THEN 'dose_day'
                WHEN bool_or(day - exposure_date BETWEEN 1 AND 7) THEN 'days_1_to_7'
                WHEN bool_or(day - exposure_date BETWEEN 8 AND 14) THEN 'days_8_to_14'
                WHEN bool_or(day - exposure_date BETWEEN 15 AND 28) THEN 'days_15_to_28'
                WHEN bool_or(day - exposure_date BETWEEN -14 AND -1) THEN 'before_dose'
                ELSE 'baseline' END AS period
    FROM observed LEFT JOIN exposure_evidence USING (member_id)
    GROUP BY member_id, day
)
SELECT member_id, period, year(day)::INT AS year, quarter(day)::INT AS quarter,
       count(*) AS days, count(events.day) AS events
FROM placed LEFT JOIN events USING (member_id, day)
GROUP BY ALL
