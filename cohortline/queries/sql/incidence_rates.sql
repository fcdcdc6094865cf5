-- uses: person_time_intervals
SELECT
    ['unexposed PT', 'exposed (vaccinated) PT'][exposed + 1] AS exposure_group,
    sum(event)::BIGINT AS events,
    sum(stop_day - start_day) / 365.25::DOUBLE AS person_years,
    365250 * sum(event) / sum(stop_day - start_day) AS rate_per_1000py
FROM person_time_intervals
GROUP BY exposed
