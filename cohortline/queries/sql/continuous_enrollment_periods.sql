-- uses: periods_by_gap
SELECT member_id, (rank() OVER (PARTITION BY member_id ORDER BY cov_start))::INT AS period_id, cov_start, cov_end
FROM periods_by_gap
WHERE gap_days = 45
