-- Each member's first and last covered day.
-- uses: covering_spans
SELECT member_id, min(enroll_start) AS first_covered, max(enroll_end) AS last_covered FROM covering_spans GROUP BY ALL
