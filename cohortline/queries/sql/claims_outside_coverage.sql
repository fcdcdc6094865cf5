-- uses: dated_services, covering_spans
SELECT
    table_name, record_id, member_id, service_date,
    CASE WHEN distance IS NULL THEN 'no_coverage'
         WHEN precedes_all THEN 'before_first'
         WHEN follows_all THEN 'after_last'
         ELSE 'in_gap' END AS placement,
    distance::INT AS days_from_coverage
FROM dated_services s, LATERAL (
    SELECT
        min(greatest(enroll_start - s.service_date, s.service_date - enroll_end)) AS distance,
        bool_and(s.service_date < enroll_start) AS precedes_all,
        bool_and(s.service_date > enroll_end) AS follows_all
    FROM covering_spans e
    WHERE e.member_id = s.member_id)
WHERE table_name <> 'vaccine_registry' AND (distance <= 0) IS NOT TRUE
