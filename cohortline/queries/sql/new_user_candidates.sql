-- Every newly protected member with the list of all members who could be their comparator.
-- uses: outcome_analysis_set
WITH members AS (SELECT a.*, m.birth_year FROM outcome_analysis_set a JOIN member_demographics m USING (member_id))
SELECT
    u.member_id,
    u.exposure_onset_date AS match_date,
    count(c.member_id) AS n_candidates,
    list(c.member_id) AS candidates
FROM members u
LEFT JOIN members c
    ON c.birth_year = u.birth_year
    AND c.region IS NOT DISTINCT FROM u.region
    AND c.index_date <= u.exposure_onset_date
    AND c.exit_date > u.exposure_onset_date
    AND ifnull(c.exposure_onset_date, DATE '9999-12-31') > u.exposure_onset_date
WHERE u.exposure_onset_date > u.index_date AND u.exposure_onset_date < u.exit_date
GROUP BY ALL
