-- uses: dated_services, coverage_envelopes
SELECT
    member_id,
    death_date,
    n_death_dates,
    (death_date BETWEEN first_covered AND last_covered) IS TRUE AS within_coverage,
    count(*) FILTER (service_date > death_date AND table_name = 'medical_claims') AS n_claims_after,
    count(*) FILTER (service_date > death_date AND table_name = 'pharmacy_claims') AS n_fills_after,
    count(*) FILTER (service_date > death_date AND table_name = 'vaccine_registry') AS n_doses_after
FROM (
    SELECT member_id, min(death_date) AS death_date, count(DISTINCT death_date) AS n_death_dates
    FROM mortality
    GROUP BY ALL)
LEFT JOIN coverage_envelopes USING (member_id)
LEFT JOIN dated_services USING (member_id)
WHERE death_date NOTNULL
GROUP BY ALL
