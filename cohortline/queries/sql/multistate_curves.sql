-- Walks through the days one at a time.
-- uses: exposure_stays
WITH RECURSIVE days AS MATERIALIZED (
    SELECT
        row_number() OVER (ORDER BY time_days) AS step,
        time_days,
        count(*) FILTER (exposed = 0) AS n_unexposed,
        count(*) FILTER (exposed = 1) AS n_exposed,
        ifnull(avg((stop_day = time_days AND ending = 'exposed')::INT) FILTER (exposed = 0), 0) AS u_exposed,
        ifnull(avg((stop_day = time_days AND ending = 'outcome')::INT) FILTER (exposed = 0), 0) AS u_outcome,
        ifnull(avg((stop_day = time_days AND ending = 'death')::INT) FILTER (exposed = 0), 0) AS u_death,
        ifnull(avg((stop_day = time_days AND ending = 'outcome')::INT) FILTER (exposed = 1), 0) AS e_outcome,
        ifnull(avg((stop_day = time_days AND ending = 'death')::INT) FILTER (exposed = 1), 0) AS e_death
    FROM (SELECT DISTINCT stop_day AS time_days FROM exposure_stays)
    JOIN exposure_stays ON start_day < time_days AND time_days <= stop_day
    GROUP BY time_days
),
walk (step, p_unexposed, p_exposed, p_outcome, p_death, risk_unexposed, risk_exposed) AS (
    SELECT 0::BIGINT, avg(1 - exposed), avg(exposed), 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM exposure_stays WHERE start_day = 0
    UNION ALL
    SELECT
        days.step,
        p_unexposed * (1 - u_exposed - u_outcome - u_death),
        p_exposed * (1 - e_outcome - e_death) + p_unexposed * u_exposed,
        p_outcome + p_unexposed * u_outcome + p_exposed * e_outcome,
        p_death + p_unexposed * u_death + p_exposed * e_death,
        1 - (1 - risk_unexposed) * (1 - u_outcome),
        1 - (1 - risk_exposed) * (1 - e_outcome)
    FROM walk JOIN days ON days.step = walk.step + 1
)
SELECT time_days, n_unexposed, n_exposed, walk.* EXCLUDE (step) FROM days JOIN walk USING (step)
