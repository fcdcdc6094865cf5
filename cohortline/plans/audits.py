"""Data quality jobs that write to a study folder: feed validation with quarantine, and fault injection testing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import prepend_labels, union_by_name
from cohortline.operators.faults import (
    RECORD_COLUMNS,
    MiscodingSpec,
    inject_miscoding,
    score_detection,
)
from cohortline.operators.quarantine import (
    ACCEPTED,
    find_ids_for_validation,
    with_validation_verdict,
)
from cohortline.operators.reconciliation import select_flagged_records
from cohortline.plans.study import Study
from cohortline.session import run_concurrently
from cohortline.sources.rules import FEEDS
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables


def validate_and_store_feeds(sources: SourceTables, store: StudyStore) -> DataFrame:
    """Validate each feed, write it as `screened_NAME`, and return the written row counts per table and verdict.

    The `disposition=accepted` and `disposition=quarantined` partitions are written in a single pass, so they
    always come from the same run.
    """
    validation_ids = find_ids_for_validation(sources)

    def validate_and_store_feed(feed: str) -> DataFrame:
        disposition_expr = (
            f"if(verdict = '{ACCEPTED}', '{ACCEPTED}', 'quarantined') AS disposition"
        )
        validated = with_validation_verdict(
            sources[feed], feed, validation_ids
        ).selectExpr("*", disposition_expr)
        stored = store.write(f"screened_{feed}", validated, partition_by="disposition")
        return prepend_labels(stored.select("verdict"), table_name=feed)

    verdicts = union_by_name(
        run_concurrently(
            store.spark, *(partial(validate_and_store_feed, feed) for feed in FEEDS)
        )
    )
    return verdicts.groupBy("table_name", "verdict").agg(F.expr("count(*) AS n_rows"))


def store_tampered_registry(
    sources: SourceTables, store: StudyStore, miscoding: MiscodingSpec
) -> DataFrame:
    """Write a registry with an injected fault and, separately, the ground truth. Return all rows with their labels.

    `tampered_registry` has only the original registry columns. `fault_truth` describes the injected fault, and
    `fault_truth_records` lists the affected records and members.
    """
    registry = sources["vaccine_registry"]
    fault = inject_miscoding(registry, sources["product_availability"], miscoding)
    tampered_records = fault.rows.filter("tampered").select(
        *RECORD_COLUMNS, "original_cvx"
    )
    run_concurrently(
        store.spark,
        lambda: store.write("tampered_registry", fault.rows.select(registry.columns)),
        lambda: store.write("fault_truth_records", tampered_records),
        lambda: store.write_summaries(fault_truth=fault.description()),
    )
    return fault.rows


def evaluate_fault_detection(
    study: Study, store: StudyStore, miscoding: MiscodingSpec
) -> DataFrame:
    """Inject a fault, reconcile the unlabeled copy, and store a score of its flags against the ground truth."""
    store_tampered_registry(study.sources, store, miscoding)
    tampered_study = study.replacing(vaccine_registry=store.read("tampered_registry"))
    flagged_before, flagged_after = (
        select_flagged_records(version.reconciled_registry())
        for version in (study, tampered_study)
    )
    return store.write(
        "detection_score",
        score_detection(
            store.read("fault_truth_records"), flagged_before, flagged_after
        ),
    )
