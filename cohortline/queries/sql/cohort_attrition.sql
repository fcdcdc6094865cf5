-- uses: eligibility_flags
WITH steps(step, criterion) AS (
    VALUES
        (1, 'Source population (all members)'),
        (2, 'Female (cervical-outcome population)'),
        (3, '+ Continuous enrollment >= 365d, index in study window'),
        (4, '+ Adult (>= 18 years) at index'),
        (5, '+ No prior CIN2+/cervical cancer (washout)'),
        (6, '+ Alive at index (final cohort)')
),
reached AS (
    SELECT list_position([is_female, has_baseline, is_adult, no_prior_outcome, alive_at_index, false], false)
        AS last_step
    FROM eligibility_flags
),
counted AS (SELECT *, (SELECT count(*) FROM reached WHERE last_step >= step) AS n_remaining FROM steps)
SELECT
    *,
    lag(n_remaining) OVER (ORDER BY step) - n_remaining AS n_excluded,
    round(1000 * n_remaining / greatest(max(n_remaining) OVER (), 1)) / 10 AS pct_of_source
FROM counted
