"""Pre-study feasibility queries that profile the volume and completeness of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.functions.reshape import prepend_labels, union_by_name
from cohortline.operators import feasibility, profiling
from cohortline.operators.exposure import aggregate_first_doses
from cohortline.operators.reconciliation import select_flagged_records
from cohortline.plans.study import Study
from cohortline.sources.schemas import SOURCE_SCHEMAS
from cohortline.sources.tables import SourceTables


def delivery_summary(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count a delivery's rows per table, members with a dose or an outcome, and flagged registry rows."""
    sources = SourceTables(spark, data_dir)
    study = Study(sources, config).narrowed()
    members = sources["member_demographics"]
    subsets = {
        ("member_demographics", "with_dose"): members.join(
            aggregate_first_doses(study.evidence()), "member_id", "left_semi"
        ),
        ("member_demographics", "with_outcome"): study.members().filter(
            "first_outcome_date IS NOT NULL"
        ),
        ("vaccine_registry", "flagged"): select_flagged_records(
            study.reconciled_registry()
        ),
    }
    return profiling.compute_summary_counts(
        {(table, "rows"): sources[table] for table in SOURCE_SCHEMAS} | subsets
    )


def feasibility_counts(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count members by source, demographics and approximate funnel step; register the `feasibility_counts` temp view."""
    report = feasibility.build_feasibility_report(SourceTables(spark, data_dir), config)
    report.createOrReplaceTempView("feasibility_counts")
    return report


def feasibility_member_flags(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each member's attained age, approximate days of coverage and vaccination flags by source."""
    return feasibility.build_member_flags(SourceTables(spark, data_dir), config)


def member_age_windows(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each member's vaccination window (age-eligible with a product on the market) and at-risk window."""
    return feasibility.compute_age_windows(SourceTables(spark, data_dir), config)


def approx_members_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and approximate distinct member counts per diagnosis, by year and overall."""
    return profiling.estimate_members_by_diagnosis(
        SourceTables(spark, data_dir)["medical_claims"]
    )


def approx_source_overlap(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate distinct member counts and their overlap for each pair of sources, per study year."""
    tables = {
        "medical": "medical_claims",
        "pharmacy": "pharmacy_claims",
        "registry": "vaccine_registry",
    }
    years = range(config.study_start.year, config.study_end.year + 1)
    return profiling.estimate_source_overlap(
        SourceTables(spark, data_dir).services(), tables, years
    )


def approx_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reporting lag in days by feed and service year, to assess whether recent years are complete."""
    return profiling.summarise_reporting_lag(SourceTables(spark, data_dir).services())


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: row count, null count, maximum string length and approximate distinct count."""
    sources = SourceTables(spark, data_dir)
    return union_by_name(
        prepend_labels(profiling.profile_columns(sources[table]), table_name=table)
        for table in SOURCE_SCHEMAS
    )
