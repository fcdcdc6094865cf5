-- uses: followup_windows
SELECT exposure_status, ifnull(exposure_timing, 'n/a') AS exposure_timing, count(*) AS n
FROM followup_windows
GROUP BY ALL
