"""Quality control queries for the immunization registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.models.change_points import detect_segments
from cohortline.models.miscoding import (
    DEFAULT_BATCH_RULE,
    BatchDetectionRule,
    classify_batch_records,
    find_miscoded_batches,
)
from cohortline.operators import doses, linkage, registry_quality
from cohortline.operators.faults import DEFAULT_MISCODING, MiscodingSpec
from cohortline.operators.reconciliation import select_flagged_records
from cohortline.operators.scenarios import with_quality_flags
from cohortline.plans import audits
from cohortline.plans.deliveries import build_corrected_registry
from cohortline.plans.study import Study
from cohortline.sources.schemas import ARRIVAL_COLUMN
from cohortline.sources.scratch import materialize
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables


def registry_reconciliation(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile each registry row against its product's availability dates and the member's claims."""
    return (
        Study.over(spark, data_dir, config).reconciled_registry().drop(ARRIVAL_COLUMN)
    )


def qc_flagged_records(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the flagged registry rows to CSV for the vendor and return them as read back from the file."""
    flagged = select_flagged_records(
        Study.over(spark, data_dir, config).reconciled_registry()
    )
    return StudyStore(spark, study_dir).write("qc_flagged_members", flagged)


def registry_reclassified(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each registry row with its recorded product and, if flagged, the product inferred from claims."""
    return (
        Study.over(spark, data_dir, config)
        .narrowed()
        .reclassified_registry()
        .select(
            "registry_id",
            "member_id",
            "dose_date",
            "reg_product",
            "flagged",
            "claims_product",
            "final_product",
            "reclassified",
        )
    )


def feed_miscoding_patterns(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarise when each feed miscoded a product as an off-market one, to identify batches to report to the vendor."""
    return registry_quality.summarise_miscoding_patterns(
        Study.over(spark, data_dir, config).reclassified_registry()
    )


def feed_change_points(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Segment each feed's dose dates at change points in its flagged rate, to locate miscoded batch boundaries."""
    reconciled = Study.over(spark, data_dir, config).reconciled_registry()
    return detect_segments(reconciled, by=["source"], day="dose_date", flag="flagged")


def dose_linkage(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Link registry doses to vaccine claims one-to-one, retaining discordant pairs and unmatched records."""
    return linkage.link_doses(Study.over(spark, data_dir, config).evidence())


def linked_product_agreement(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute how often the registry has a matching product, a different product or no record for each claimed product."""
    return linkage.compute_product_agreement(dose_linkage(spark, data_dir, config))


def miscoded_batches(
    spark: SparkSession,
    data_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    rule: BatchDetectionRule = DEFAULT_BATCH_RULE,
) -> DataFrame:
    """Find date ranges in which a feed's recorded product conflicts with linked claims, with the uncertainty of the dates."""
    return find_miscoded_batches(
        Study.over(spark, data_dir, config).linked_registry(), rule
    )


def miscoded_batch_records(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    rule: BatchDetectionRule = DEFAULT_BATCH_RULE,
) -> DataFrame:
    """Write the miscoded batches and, for vendor review, each of their rows with a finding and a proposed product."""
    store = StudyStore(spark, study_dir)
    linked = materialize(
        Study.over(spark, data_dir, config).linked_registry(), "linked-registry"
    )
    batches = store.write("miscoded_batches", find_miscoded_batches(linked, rule))
    return store.write(
        "miscoded_batch_records", classify_batch_records(linked, batches)
    )


def registry_capture_rate(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the share of billed doses with a registry record within a week, by year and product."""
    return doses.compute_capture_rates(
        Study.over(spark, data_dir, config).evidence(), config.products
    )


def analysis_set_qc_flags(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the analysis set with quality flags, retaining members whose records fail the checks."""
    study = Study.over(spark, data_dir, config).narrowed()
    members = study.analysis_set().select(
        "member_id", "exposure_status", "event", "time_days"
    )
    members_with_flags = with_quality_flags(
        members, study.checked_evidence(study.reconciled_registry())
    )
    return StudyStore(spark, study_dir).write(
        "analysis_set_qc_flags", members_with_flags
    )


def provider_coding_check(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each provider's rate of billing off-market products with that of peers in the same specialty."""
    sources = SourceTables(spark, data_dir)
    lookups = sources.lookup("provider"), sources.lookup("product_availability")
    return doses.summarise_off_market_billing(
        sources["medical_claims"], *lookups, config.products
    )


def feed_release_gate(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    max_impossible_pct: float = 1,
) -> DataFrame:
    """Write a per-feed decision on whether product-level results can be released after the vendor's corrections."""
    sources = SourceTables(spark, data_dir)
    store = StudyStore(spark, study_dir)
    decisions = registry_quality.evaluate_release_gate(
        sources["vaccine_registry"],
        build_corrected_registry(sources),
        sources["medical_claims"],
        sources.lookup("product_availability"),
        config.products,
        max_impossible_pct,
    )
    return store.write("feed_release_gate", decisions)


def qc_refresh_history(
    spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Replay the quality check as of each quarter end, up to the year after the study ends."""
    sources = SourceTables(spark, data_dir)
    return registry_quality.replay_quarterly_refreshes(
        sources["vaccine_registry"],
        sources["medical_claims"],
        sources.lookup("product_availability"),
        config.products,
        first_year=config.study_start.year,
        last_year=config.study_end.year + 1,
    )


def registry_fault_injection(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    miscoding: MiscodingSpec = DEFAULT_MISCODING,
) -> DataFrame:
    """Write a copy of the registry with injected miscoding, along with the ground truth of what was changed."""
    tampered_registry = audits.store_tampered_registry(
        SourceTables(spark, data_dir), StudyStore(spark, study_dir), miscoding
    )
    return tampered_registry.select(
        "registry_id",
        "member_id",
        "dose_date",
        "source",
        "original_cvx",
        "cvx_code",
        "tampered",
    )


def detector_check(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    miscoding: MiscodingSpec = DEFAULT_MISCODING,
) -> DataFrame:
    """Check whether reconciliation, without access to the ground truth, flags all tampered records with no false positives."""
    metrics = audits.evaluate_fault_detection(
        Study.over(spark, data_dir, config), StudyStore(spark, study_dir), miscoding
    )
    return metrics.select(
        "n_planted",
        "n_caught",
        "n_missed",
        "n_false_alarms",
        "n_feeds",
        "n_flagged_before",
        "n_flagged_after",
        "n_both_tests",
        "n_members_caught",
    )
