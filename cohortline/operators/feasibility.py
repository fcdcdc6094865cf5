"""Approximate counts on the raw tables for assessing study feasibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.config import REGIONS, StudyConfig
from cohortline.functions.bands import AGE_BANDS, age_band
from cohortline.functions.codes import is_vaccine
from cohortline.functions.measures import percent_one_decimal
from cohortline.functions.reshape import aggregate_rows, union_by_name
from cohortline.operators.cohort import get_death_dates
from cohortline.operators.enrollment import compute_coverage_envelopes
from cohortline.sources.rules import PLAUSIBLE_BIRTH_YEARS
from cohortline.sources.tables import SourceTables

VACCINATION_AGES = (11, 26)
FIRST_AGE_AT_RISK = 21
SHORTEST_VACCINATION_WINDOW_DAYS = 30

_MEMBER_COUNT_SQL = "count_if(known)"


def _profile_members(
    sources: SourceTables, config: StudyConfig, join_type: str
) -> DataFrame:
    """Join demographics to a per-member summary of the other tables, using a single shuffle by member."""
    activity = union_by_name(
        [
            sources["enrollment"].selectExpr(
                "member_id", "datediff(enroll_end, enroll_start) AS days"
            ),
            sources["medical_claims"]
            .withColumn("billed", is_vaccine("proc_code", config.products))
            .selectExpr("member_id", "billed", "true AS has_claim"),
            sources["pharmacy_claims"]
            .withColumn("billed", is_vaccine("ndc", config.products))
            .selectExpr("member_id", "billed", "true AS has_fill"),
            sources["vaccine_registry"].selectExpr("member_id", "true AS registered"),
            sources["mortality"].selectExpr("member_id", "true AS has_death"),
        ]
    )
    flags = ("billed", "registered", "has_claim", "has_fill", "has_death")
    per_member = activity.groupBy("member_id").agg(
        F.expr("sum(days) AS days"),
        *(F.expr(f"bool_or({flag}) AS {flag}") for flag in flags),
    )
    return (
        sources["member_demographics"]
        .selectExpr("*", "true AS known")
        .join(per_member, "member_id", join_type)
        .selectExpr(
            "*",
            f"try_subtract({config.study_end.year}, birth_year) AS attained_age",
            "coalesce(days, 0) AS days_covered",
            "coalesce(registered, false) AS in_registry",
            "coalesce(billed, false) AS in_claims",
        )
    )


def build_member_flags(sources: SourceTables, config: StudyConfig) -> DataFrame:
    """Return each member's age in the final study year, covered days, and per-source vaccination flags.

    `days_covered` is a plain sum of span lengths: overlaps are double-counted and reversed spans count as negative.
    """
    vaccine_sources = sources.replacing(
        medical_claims=sources["medical_claims"].filter(
            is_vaccine("proc_code", config.products)
        ),
        pharmacy_claims=sources["pharmacy_claims"].filter(
            is_vaccine("ndc", config.products)
        ),
    )
    return _profile_members(vaccine_sources, config, "left").select(
        "member_id",
        "sex",
        "region",
        "attained_age",
        "days_covered",
        "in_registry",
        "in_claims",
    )


def _build_report_sections(
    config: StudyConfig,
) -> list[tuple[int, str, dict[str, str]]]:
    """Return the report sections as (first sequence number, section name, aggregate SQL by metric) tuples."""
    is_female = "sex = 'F'"
    is_adult_female = f"{is_female} AND attained_age >= {config.min_age}"
    is_eligible = f"{is_adult_female} AND days_covered >= {config.baseline_days}"
    is_vaccinated = "(in_registry OR in_claims)"

    def build_count_exprs(**conditions: str) -> dict[str, str]:
        return {
            metric: f"count_if({condition})" for metric, condition in conditions.items()
        }

    coverage = build_count_exprs(
        with_medical_claim="has_claim",
        with_pharmacy_claim="has_fill",
        with_registry_record="in_registry",
        with_mortality_record="has_death",
    )
    agreement = build_count_exprs(
        hpv_any_source=is_vaccinated,
        hpv_registry_only="in_registry AND NOT in_claims",
        hpv_claims_only="in_claims AND NOT in_registry",
        hpv_both_sources="in_registry AND in_claims",
    ) | {"hpv_no_evidence": f"{_MEMBER_COUNT_SQL} - count_if({is_vaccinated})"}
    demographics = build_count_exprs(
        sex_female=is_female,
        sex_male="sex = 'M'",
        **{f"age_{band}": f"age_band = '{band}'" for band in AGE_BANDS},
        **{f"region_{region.lower()}": f"region = '{region}'" for region in REGIONS},
    )
    funnel = build_count_exprs(
        step0_all_members="known",
        step1_female=is_female,
        step2_female_adult=is_adult_female,
        **{f"step3_continuous_enroll_{config.baseline_days}d": is_eligible},
        step4_eligible_vaccinated=f"{is_eligible} AND {is_vaccinated}",
        step4_eligible_unvaccinated=f"{is_eligible} AND NOT {is_vaccinated}",
    )
    return [
        (1, "source_population", build_count_exprs(all_members="known")),
        (2, "data_source_coverage", coverage),
        (10, "cross_source_vaccine", agreement),
        (20, "demographic_coverage", demographics),
        (30, "cohort_attrition", funnel),
    ]


def build_feasibility_report(sources: SourceTables, config: StudyConfig) -> DataFrame:
    """Report population, source coverage, cross-source agreement, demographics and an approximate attrition funnel.

    All metrics come from a single aggregation. Coverage and agreement also count IDs missing from the demographics.
    """
    members = _profile_members(sources, config, "full").withColumn(
        "age_band", age_band(F.col("attained_age"))
    )
    metrics = (
        {
            "seq": str(seq),
            "section": f"'{section}'",
            "metric": f"'{metric}'",
            "n_members": count_sql,
            "total": _MEMBER_COUNT_SQL,
        }
        for first_seq, section, aggregates in _build_report_sections(config)
        for seq, (metric, count_sql) in enumerate(aggregates.items(), start=first_seq)
    )
    pct_of_total = percent_one_decimal("n_members", "total")
    return (
        aggregate_rows(members, metrics)
        .withColumn("pct_of_total", pct_of_total)
        .drop("total")
    )


def compute_age_windows(sources: SourceTables, config: StudyConfig) -> DataFrame:
    """Return each member's vaccination eligibility window and observed at-risk window.

    The vaccination window spans the vaccination ages, clipped to the first product launch and the study end.
    The at-risk window spans coverage from the first age at risk, clipped to the death date and the study end.
    Windows that end before they start are returned unchanged.
    """
    min_age, max_age = VACCINATION_AGES
    study_end = f"DATE '{config.study_end}'"
    launch_date = sources["product_availability"].agg(F.min("available_from")).scalar()
    return (
        sources["member_demographics"]
        .filter(F.col("birth_year").between(*PLAUSIBLE_BIRTH_YEARS))
        .join(compute_coverage_envelopes(sources["enrollment"]), "member_id", "left")
        .join(get_death_dates(sources["mortality"]), "member_id", "left")
        .withColumn("launch", launch_date)
        .selectExpr(
            "member_id",
            "sex",
            f"greatest(make_date(birth_year + {min_age}, 1, 1), launch) AS vaccine_from",
            f"least(make_date(birth_year + {max_age}, 12, 31), {study_end}) AS vaccine_to",
            f"""if(first_covered IS NULL, NULL,
                   greatest(first_covered, make_date(birth_year + {FIRST_AGE_AT_RISK}, 1, 1))) AS risk_from""",
            f"if(last_covered IS NULL, NULL, least(last_covered, death_date, {study_end})) AS risk_to",
        )
        .selectExpr(
            "member_id",
            "vaccine_from",
            "vaccine_to",
            f"datediff(vaccine_to, vaccine_from) > {SHORTEST_VACCINATION_WINDOW_DAYS} AS vaccine_eligible",
            "risk_from",
            "risk_to",
            "coalesce(sex = 'F' AND risk_from < risk_to, false) AS at_risk",
        )
    )
