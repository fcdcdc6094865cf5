-- uses: periods_by_gap
SELECT member_id, cov_start, cov_end, n_spans FROM periods_by_gap WHERE gap_days = 45
