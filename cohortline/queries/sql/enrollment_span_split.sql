-- uses: coverage_envelopes
SELECT
    member_id,
    unnest([1, 2]) AS piece,
    unnest([first_covered, first_covered + back]) AS span_start,
    unnest([first_covered + away, last_covered]) AS span_end,
    back - away AS gap_days,
    back - away <= 45 AS bridged
FROM (
    SELECT *, ((4 * (last_covered - first_covered) + 5) // 10)::INT AS away,
              ((6 * (last_covered - first_covered) + 5) // 10)::INT AS back
    FROM coverage_envelopes)
