-- uses: outcome_analysis_set
WITH names AS (
    SELECT unnest(['age_at_index', 'baseline_screen_n', 'region_northeast', 'region_midwest', 'region_south',
                   'region_west']) AS covariate, unnest(range(6)) AS place
),
measured AS (
    SELECT
        (exposure_onset_date = index_date) IS TRUE AS exposed,
        unnest(range(6)) AS place,
        unnest([age_at_index, baseline_screen_n, if(region = 'Northeast', 1, 0), if(region = 'Midwest', 1, 0),
                if(region = 'South', 1, 0), if(region = 'West', 1, 0)]) AS x
    FROM outcome_analysis_set
)
SELECT
    covariate,
    count(*) FILTER (exposed) AS n_exposed,
    count(*) FILTER (NOT exposed) AS n_unexposed,
    avg(x) FILTER (exposed) AS mean_exposed,
    avg(x) FILTER (NOT exposed) AS mean_unexposed,
    (mean_exposed - mean_unexposed)
        / nullif(sqrt((var_samp(x) FILTER (exposed) + var_samp(x) FILTER (NOT exposed)) / 2), 0) AS std_difference
FROM names
LEFT JOIN measured USING (place)
GROUP BY covariate
