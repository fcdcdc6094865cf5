"""Dose and exposure queries over the registry, medical claims and pharmacy claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.operators import doses
from cohortline.operators.enrollment import build_continuous_periods
from cohortline.operators.exposure import count_by_exposure
from cohortline.operators.uptake import compute_uptake_by_year
from cohortline.plans.study import Study
from cohortline.sources.tables import SourceTables


def exposure_evidence(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all dose records from the registry, medical claims and pharmacy fills in a common schema."""
    return Study.over(spark, data_dir, config).evidence()


def exposure_summary(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count cohort members vaccinated before entry, after entry, or never."""
    return count_by_exposure(Study.over(spark, data_dir, config).followup())


def doses_over_time(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count registry doses by year and product."""
    return doses.count_doses_by_year(
        SourceTables(spark, data_dir)["vaccine_registry"], config.products
    )


def vaccination_uptake(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute uptake among all insured members by year, sex and birth year, from all sources and from the registry alone."""
    study = Study.over(spark, data_dir, config)
    periods = build_continuous_periods(study.sources["enrollment"], config.gap_days)
    years = range(config.study_start.year, config.study_end.year + 1)
    return compute_uptake_by_year(
        study.members_with_deaths(),
        periods,
        study.evidence(),
        years,
        by=["sex", "birth_year"],
    )


def dose_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each member's dose dates and flag mismatches with the recorded dose number."""
    return doses.check_dose_numbers(SourceTables(spark, data_dir)["vaccine_registry"])


def dose_schedule(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the due date, administration date and delay for each member's doses."""
    return doses.build_dose_schedule(
        SourceTables(spark, data_dir)["vaccine_registry"], config.study_end
    )


def product_by_calendar(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Infer each member's product from their first dose date and check it against their records."""
    study = Study.over(spark, data_dir, config)
    return doses.infer_products_from_calendar(
        study.evidence(), study.sources["product_availability"], config.products
    )
