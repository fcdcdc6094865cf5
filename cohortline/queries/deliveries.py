"""Incremental ingestion of new and restated claims and of registry corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.operators.claim_families import union_and_number_claims
from cohortline.operators.digests import diff_with_candidate_keys
from cohortline.operators.merges import diff_row_counts
from cohortline.plans import deliveries
from cohortline.plans.release import correct_study
from cohortline.plans.runner import StudyRun
from cohortline.sources import files
from cohortline.sources.schemas import CLAIM_COLUMNS, REGISTRY_COLUMNS
from cohortline.sources.scratch import materialize
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables


def claim_extract_ingest(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Parse the CSV claims extract, writing valid lines and quarantining invalid ones."""
    lines = SourceTables(spark, data_dir)["claim_extract_lines"]
    return deliveries.ingest_claim_extract(lines, StudyStore(spark, study_dir))


def claims_upsert(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Upsert the CSV extract into the stored claims and return all claims with their origin."""
    sources = SourceTables(spark, data_dir)
    return deliveries.merge_claims(
        sources, deliveries.delivered_lines(sources), StudyStore(spark, study_dir)
    )


def claims_union_renumber(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Union medical and pharmacy claim lines, assign consecutive IDs by member and date, and write the result."""
    sources = SourceTables(spark, data_dir)
    claim_lines = union_and_number_claims(
        sources["medical_claims"], sources["pharmacy_claims"]
    )
    return StudyStore(spark, study_dir).write("all_claims", claim_lines)


def registry_corrections_merge(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Merge the vendor's inserts, updates and deletes into the stored registry and return the result."""
    sources = SourceTables(spark, data_dir)
    return deliveries.merge_registry(
        sources, sources["registry_corrections"], StudyStore(spark, study_dir)
    )


def registry_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows added or removed by the corrections, ignoring row order."""
    sources = SourceTables(spark, data_dir)
    before = sources["vaccine_registry"].select(REGISTRY_COLUMNS)
    return diff_row_counts(before, deliveries.build_corrected_registry(sources))


def claims_snapshot_diff(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Upsert the claims, then use digests to find the rows that differ from the source table."""
    before = SourceTables(spark, data_dir)["medical_claims"].select(CLAIM_COLUMNS)
    after = claims_upsert(spark, data_dir, study_dir)
    upserted_ids = materialize(
        after.filter("origin <> 'kept'").select("claim_id"), "delivered-ids"
    )
    return diff_with_candidate_keys(before, after, upserted_ids)


def analysis_set_refresh(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Refresh the stored analysis set from the claims and registry deliveries; return added, removed and changed members."""
    changes = deliveries.refresh_analysis_set(
        StudyRun.over(spark, data_dir, study_dir, config)
    )
    return changes.select(
        "member_id",
        "change_kind",
        "exposure_status",
        "exposure_onset_date",
        "baseline_screen_n",
        "event",
        "time_days",
    )


def study_after_corrections(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig | None = None,
    max_impossible_pct: float = 1,
) -> DataFrame:
    """Apply both deliveries to a completed study; return the estimates before and after, with release decisions.

    The study's stored configuration is used unless `config` is given. If `study_dir` does not contain a study yet,
    the study is run first; otherwise `data_dir` only needs to contain the claims and registry deliveries.
    """
    run = StudyRun.over(spark, data_dir, study_dir)
    run = StudyRun.over(
        spark, data_dir, run.store.folder, config or run.as_stored().study.config
    )
    incoming_sources = run.study.sources
    if files.exists(spark, incoming_sources.path("member_demographics")):
        run.load(resume=True)
    return correct_study(run.on_loaded_sources(), incoming_sources, max_impossible_pct)
