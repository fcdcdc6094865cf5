-- uses: feasibility_member_flags, exposure_evidence
WITH registered AS (SELECT DISTINCT member_id FROM vaccine_registry),
billed AS (SELECT DISTINCT member_id FROM exposure_evidence WHERE src <> 'registry'),
members AS (
    SELECT *, sex = 'F' AND attained_age >= 18 AND days_covered >= 365 AS eligible FROM feasibility_member_flags
),
sections(first_seq, section, counts) AS (
    SELECT 1, 'source_population', MAP {'all_members': count(*)} FROM members
    UNION ALL
    SELECT 2, 'data_source_coverage', MAP {
        'with_medical_claim': (SELECT count(DISTINCT member_id) FROM medical_claims),
        'with_pharmacy_claim': (SELECT count(DISTINCT member_id) FROM pharmacy_claims),
        'with_registry_record': (SELECT count(*) FROM registered),
        'with_mortality_record': (SELECT count(DISTINCT member_id) FROM mortality)}
    UNION ALL
    SELECT 10, 'cross_source_vaccine', MAP {
        'hpv_any_source': count(*),
        'hpv_registry_only': count(*) FILTER (b.member_id IS NULL),
        'hpv_claims_only': count(*) FILTER (r.member_id IS NULL),
        'hpv_both_sources': count(*) FILTER (r.member_id = b.member_id),
        'hpv_no_evidence': (SELECT count(*) FROM members) - count(*)}
    FROM registered r FULL JOIN billed b ON r.member_id = b.member_id
    UNION ALL
    SELECT 20, 'demographic_coverage', MAP {
        'sex_female': count(*) FILTER (sex = 'F'),
        'sex_male': count(*) FILTER (sex = 'M'),
        'age_lt_18': count(*) FILTER (attained_age < 18),
        'age_18_26': count(*) FILTER (attained_age BETWEEN 18 AND 26),
        'age_27_45': count(*) FILTER (attained_age BETWEEN 27 AND 45),
        'age_46_plus': count(*) FILTER (attained_age >= 46),
        'region_northeast': count(*) FILTER (region = 'Northeast'),
        'region_midwest': count(*) FILTER (region = 'Midwest'),
        'region_south': count(*) FILTER (region = 'South'),
        'region_west': count(*) FILTER (region = 'West')}
    FROM members
    UNION ALL
    SELECT 30, 'cohort_attrition', MAP {
        'step0_all_members': count(*),
        'step1_female': count(*) FILTER (sex = 'F'),
        'step2_female_adult': count(*) FILTER (sex = 'F' AND attained_age >= 18),
        'step3_continuous_enroll_365d': count(*) FILTER (eligible),
        'step4_eligible_vaccinated': count(*) FILTER (eligible AND (in_registry OR in_claims)),
        'step4_eligible_unvaccinated': count(*) FILTER (eligible AND NOT in_registry AND NOT in_claims)}
    FROM members
)
SELECT *, round(1000 * n_members / nullif((SELECT count(*) FROM members), 0)) / 10 AS pct_of_total
FROM (
    SELECT (first_seq + unnest(range(cardinality(counts)::INT)))::INT AS seq, section,
           unnest(map_keys(counts)) AS metric, unnest(map_values(counts)) AS n_members
    FROM sections)
