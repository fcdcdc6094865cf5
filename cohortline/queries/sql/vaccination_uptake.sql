-- uses: continuous_enrollment_periods, exposure_evidence
WITH population AS (
    SELECT calendar_year::INT AS calendar_year, make_date(calendar_year, 12, 31) AS year_end, m.*
    FROM member_demographics m JOIN continuous_enrollment_periods USING (member_id), range(2006, 2024) y(calendar_year)
    WHERE year_end BETWEEN cov_start AND cov_end
),
dosed AS (
    SELECT calendar_year, sex, birth_year, min(exposure_date) AS first_dose, bool_or(src = 'registry') AS in_registry
    FROM population p
    ANTI JOIN mortality d ON d.member_id = p.member_id AND death_date <= year_end
    LEFT JOIN exposure_evidence e ON e.member_id = p.member_id AND exposure_date <= year_end
    GROUP BY calendar_year, sex, birth_year, p.member_id
)
SELECT
    calendar_year, sex, birth_year, count(*) AS n_members, count(first_dose) AS n_vaccinated,
    count(*) FILTER (year(first_dose) = calendar_year) AS n_started, count(*) FILTER (in_registry) AS n_in_registry,
    100 * n_vaccinated / n_members AS uptake_pct
FROM dosed
GROUP BY calendar_year, sex, birth_year
