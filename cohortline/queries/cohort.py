"""Queries on enrollment, eligibility and cohort composition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.operators import covariates, enrollment
from cohortline.operators.cohort import CRITERIA, sweep_enrollment_rules
from cohortline.operators.matching import match_new_users
from cohortline.plans.study import Study
from cohortline.sources.scratch import materialize
from cohortline.sources.tables import SourceTables


def continuous_enrollment_periods(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge each member's enrollment spans into numbered continuous periods, bridging short gaps."""
    return enrollment.build_continuous_periods(
        SourceTables(spark, data_dir)["enrollment"], config.gap_days
    ).drop("n_spans")


def enrollment_span_split(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Remove the middle fifth of each member's coverage to test which interruptions the gap rule tolerates."""
    return enrollment.split_envelopes(
        SourceTables(spark, data_dir)["enrollment"], config.gap_days
    )


def enrolled_members_by_month(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the study window's denominators: enrolled members and covered days per month and plan type."""
    spans = SourceTables(spark, data_dir)["enrollment"]
    return enrollment.compute_monthly_denominators(
        spans, config.study_start, config.study_end
    )


def eligibility_flags(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each member's index date and a flag for each of the five eligibility criteria."""
    eligibility = Study.over(spark, data_dir, config).eligibility()
    return eligibility.select("member_id", "index_date", "age_at_index", *CRITERIA)


def cohort_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    gaps: Sequence[int] = (1, 30, 45, 90),
    baselines: Sequence[int] = (180, 365, 730),
) -> DataFrame:
    """Compute cohort size and follow-up for each combination of allowed gap and required baseline length."""
    study = Study.over(spark, data_dir, config)
    return sweep_enrollment_rules(
        study.members(), study.sources["enrollment"], config, gaps, baselines
    )


def baseline_covariates(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarise each cohort member's visits, diagnoses, screening, drugs and plan type before the index date."""
    study = Study.over(spark, data_dir, config)
    history_dfs = (
        study.sources[name]
        for name in ("medical_claims", "pharmacy_claims", "enrollment")
    )
    cohort = materialize(
        study.cohort().select("member_id", "baseline_start", "index_date"), "cohort"
    )
    return covariates.summarise_baseline_history(cohort, *history_dfs, config)


def confounder_code_screen(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the potential bias from omitting each baseline diagnosis, procedure and drug code from a model."""
    study = Study.over(spark, data_dir, config)
    required_columns = (
        "member_id",
        "baseline_start",
        "index_date",
        "exposure_onset_date",
        "event",
    )
    members = materialize(
        study.followed_members().select(*required_columns), "analysis-set"
    )
    claims_dfs = (study.sources[name] for name in ("medical_claims", "pharmacy_claims"))
    return covariates.screen_confounder_codes(members, *claims_dfs, config.products)


def covariate_balance(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each confounder's standardized difference between members vaccinated by cohort entry and all others."""
    return covariates.compute_standardized_differences(
        Study.over(spark, data_dir, config).analysis_set()
    )


def matched_new_user_cohort(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    seed: int = 1,
) -> DataFrame:
    """Match each newly protected member on birth year and region to a comparator unexposed on the onset date."""
    return match_new_users(
        Study.over(spark, data_dir, config).followed_members(),
        ["birth_year", "region"],
        seed,
    )
