"""Data contract and cross-table consistency checks for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators import consistency, data_contracts
from cohortline.plans.audits import validate_and_store_feeds
from cohortline.sources.schemas import ARRIVAL_COLUMN
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables


def data_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each declared key and rule. Raise an error if a column is missing or has the wrong type."""
    sources = SourceTables(spark, data_dir)
    sources.require_declared_schemas()
    return data_contracts.build_violation_report(sources)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each feed, distinguishing re-sent records from conflicting ones."""
    return data_contracts.find_duplicate_keys(SourceTables(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member and provider IDs that are referenced by feeds but missing from the master tables."""
    return data_contracts.find_orphan_ids(SourceTables(spark, data_dir))


def contract_quarantine(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Write each feed's accepted and quarantined rows, and return row counts by validation result."""
    return validate_and_store_feeds(
        SourceTables(spark, data_dir), StudyStore(spark, study_dir)
    )


def claims_outside_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims and fills dated outside the member's coverage, with their distance from it."""
    sources = SourceTables(spark, data_dir)
    claims = sources.services(["medical_claims", "pharmacy_claims"]).drop(
        ARRIVAL_COLUMN
    )
    return consistency.find_services_outside_coverage(claims, sources["enrollment"])


def mortality_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each death record against the member's other death records, coverage and later services."""
    sources = SourceTables(spark, data_dir)
    return consistency.check_death_consistency(
        sources["mortality"], sources["enrollment"], sources.services()
    )
