-- The enrollment spans that cover at least one day.
SELECT * FROM enrollment WHERE enroll_start <= enroll_end
