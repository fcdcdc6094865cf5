-- Continuous periods under each allowed gap. A period begins at a start that no earlier span reaches.
-- uses: covering_spans
WITH spans AS (SELECT *, unnest([1, 30, 45, 90]) AS gap_days FROM covering_spans),
openings AS (
    SELECT DISTINCT gap_days, member_id, enroll_start AS cov_start
    FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM covering_spans e
        WHERE e.member_id = s.member_id
          AND e.enroll_start < s.enroll_start
          AND s.enroll_start - e.enroll_end <= s.gap_days)
)
SELECT o.gap_days, o.member_id, o.cov_start, max(s.enroll_end) AS cov_end, count(*) AS n_spans
FROM spans s
ASOF JOIN openings o ON s.gap_days = o.gap_days AND s.member_id = o.member_id AND s.enroll_start >= o.cov_start
GROUP BY ALL
