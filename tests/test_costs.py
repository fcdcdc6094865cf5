"""I/O cost tests: scan counts for the largest table, and read and write amplification for small batches."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from cohortline import StudyRun
from cohortline.plans.deliveries import apply_delivery
from cohortline.plans.maintained import MergeOnReadTable
from cohortline.queries import catalog
from cohortline.streaming.sinks import AppendTable, KeyedTable
from tests.support import (
    arrow_table,
    day,
    get_query_plan,
    session_settings,
    write_parts,
    write_tables,
)

N_STORED = 60_000


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("outcome_analysis_set", 1),
        ("competing_risk_regression", 1),
        ("cox_model_diagnostics", 1),
        ("dose_linkage", 1),
        ("product_person_time", 1),
        ("ve_excluding_flagged", 1),
        ("misclassification_bias_analysis", 1),
        ("exposure_error_rates", 1),
        ("data_contract_report", 1),
        ("delivery_summary", 2),
        ("contract_quarantine", 3),
        # One scan each for the copy, its preview, and the extract shared by all stages.
        ("study_run_all", 3),
        ("miscoded_batch_records", 1),
        ("ve_after_batch_repair", 1),
        ("competing_risk_profile", 1),
    ],
)
def test_claims_scan_count_is_within_limit(spark, awkward_dir, plans, name, most):
    catalog()[name](spark, awkward_dir).collect()
    assert 1 <= "".join(plans).count("medical_claims.parquet]") <= most


def test_incremental_delivery_reads_claims_with_one_lookup_and_two_scans(
    spark, awkward_dir, store, plans
):
    run = StudyRun.over(spark, awkward_dir, store.folder)
    sources = run.study.sources
    apply_delivery(
        run,
        sources.replacing(
            claim_extract_lines=sources["claim_extract_lines"].filter("line_id < 250")
        ),
    )
    plans.clear()
    apply_delivery(run, sources)
    assert (
        len(
            re.findall(
                r"medical_claims(?:\.parquet|/version-\d+/rows)\]", "".join(plans)
            )
        )
        == 3
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the query plan for each call to the patched DataFrame actions and writer methods."""
    plans = []

    def patch_action(cls: type, action: str) -> None:
        original = getattr(cls, action)

        def wrapper(instance, *args, **kwargs):
            plans.append(
                get_query_plan(instance._df if cls is DataFrameWriter else instance)
            )
            return original(instance, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("collect", "count", "isEmpty", "toArrow"):
        patch_action(type(spark.range(0)), action)
    for action in ("parquet", "csv", "text"):
        patch_action(DataFrameWriter, action)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


def parquet_size_bytes(directory: str) -> int:
    return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))


def rows_scanned(result) -> int:
    """Execute the query and return the total rows output by its scan nodes, before downstream filters."""
    with session_settings(result.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = result.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaves.apply(n)
        for n in range(leaves.size())
        if leaves.apply(n).nodeName().startswith("Scan")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def make_feed_table(table: str, row_numbers: range) -> pa.Table:
    def make_record(n: int) -> dict:
        ids = dict.fromkeys(["member_id", "claim_id", "registry_id"], f"id {n}")
        dates = dict.fromkeys(
            ["claim_date", "enroll_start", "enroll_end"], day("2006-01-01", n % 6000)
        )
        return {
            **ids,
            **dates,
            "change_type": "upsert",
            "raw_line": f"id {n},M1,2020-01-01,,,,",
        }

    return arrow_table(table, map(make_record, row_numbers))


@pytest.mark.parametrize(
    ("name", "large", "arriving", "kind"),
    [
        ("claims_upsert", "medical_claims", "claim_extract_lines", MergeOnReadTable),
        (
            "registry_corrections_merge",
            "vaccine_registry",
            "registry_corrections",
            MergeOnReadTable,
        ),
        ("stream_claims_dedup", "medical_claims", "medical_claims", AppendTable),
        ("stream_enrollment_periods", "enrollment", "enrollment", KeyedTable),
        (
            "stream_registry_corrections",
            "registry_corrections",
            "registry_corrections",
            KeyedTable,
        ),
    ],
)
def test_small_batch_has_low_read_and_write_amplification(
    spark, tmp_path, store, monkeypatch, name, large, arriving, kind
):
    data_dir = write_tables(tmp_path / "data")
    write_parts(
        Path(data_dir, f"{arriving}.parquet"), make_feed_table(arriving, range(1))
    )
    write_parts(
        Path(data_dir, f"{large}.parquet"), make_feed_table(large, range(N_STORED))
    )
    with session_settings(spark, {"parquet.block.row.count.limit": "300"}):
        catalog()[name](spark, data_dir, store.folder)
    initial_bytes = parquet_size_bytes(store.folder)
    lookup_dfs = []
    original_read = kind.read

    def spy_read(table, **options):
        df = original_read(table, **options)
        lookup_dfs.extend([df] if options else [])
        return df

    monkeypatch.setattr(kind, "read", spy_read)
    pq.write_table(
        make_feed_table(arriving, range(N_STORED - 14, N_STORED + 1)),
        f"{data_dir}/{arriving}.parquet/late.parquet",
    )
    assert catalog()[name](spark, data_dir, store.folder).count() == N_STORED + 1
    assert parquet_size_bytes(store.folder) < 1.05 * initial_bytes
    assert len(lookup_dfs) == (name != "registry_corrections_merge")
    assert sum(map(rows_scanned, lookup_dfs)) < 0.1 * N_STORED
