"""Check that streaming jobs match the batch result regardless of arrival order, batch size, restarts and crashes."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.errors import StudyError
from cohortline.functions.reshape import create_small_dataframe
from cohortline.queries import catalog
from cohortline.streaming import landing, monitors
from cohortline.streaming.feeds import Feeds
from cohortline.streaming.sinks import AppendTable, KeyedTable
from tests.support import assert_same_rows, expected, sorted_rows, run_sql

N_DELIVERIES = 3
STREAMED_TABLES = (
    "enrollment",
    "medical_claims",
    "pharmacy_claims",
    "vaccine_registry",
    "registry_corrections",
)


def deliver(data_dir: str, landing_dir: Path, delivery_index: int) -> None:
    """Write a random third of each streamed table to the landing directory."""
    for name in STREAMED_TABLES:
        rows = pq.read_table(f"{data_dir}/{name}.parquet")
        folder = landing_dir / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        order = np.random.default_rng(0).permutation(rows.num_rows)
        pq.write_table(
            rows.take(order[delivery_index::N_DELIVERIES]),
            folder / f"piece-{delivery_index}.parquet",
        )
    pq.write_table(
        pq.read_table(f"{data_dir}/product_availability.parquet"),
        landing_dir / "product_availability.parquet",
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in catalog()
        if name.startswith("stream_") and name != "stream_outcome_surveillance"
    ],
)
def test_job_restarted_after_each_delivery_matches_batch_result(
    spark, awkward_dir, tmp_path, store, name
):
    for delivery_index in range(N_DELIVERIES):
        deliver(awkward_dir, tmp_path / "inbox", delivery_index)
        result = catalog()[name](spark, str(tmp_path / "inbox"), store.folder)
    assert_same_rows(result, expected(awkward_dir, name))


@pytest.fixture
def feeds(spark, awkward_dir, tmp_path) -> Feeds:
    for delivery_index in range(N_DELIVERIES):
        deliver(awkward_dir, tmp_path / "inbox", delivery_index)
    return Feeds(spark, str(tmp_path / "inbox"), files_per_batch=1)


def test_late_arriving_claim_updates_first_outcome(spark, awkward_dir, feeds, store):
    followup = spark.createDataFrame(expected(awkward_dir, "followup_windows"))
    result = landing.first_outcomes(
        feeds, followup, DEFAULT_CONFIG.outcome_codes, store.folder
    ).catch_up()
    assert_same_rows(result, expected(awkward_dir, "stream_outcome_surveillance"))


def test_corrections_with_unknown_change_type_are_quarantined(
    awkward_dir, feeds, store
):
    landing.current_corrections(feeds, store.folder).catch_up()
    unknown_type_sql = "FROM registry_corrections WHERE change_type IS NULL OR change_type NOT IN ('upsert', 'delete')"
    quarantined = landing.get_corrections_quarantine(feeds, store.folder).read()
    assert sorted_rows(quarantined) == sorted_rows(
        run_sql(awkward_dir, unknown_type_sql)
    )


@pytest.mark.parametrize(
    ("name", "sink", "method", "job"),
    [
        ("stream_claims_dedup", AppendTable, "append", landing.distinct_claims),
        (
            "stream_enrollment_periods",
            KeyedTable,
            "upsert",
            lambda feeds, folder: landing.enrollment_periods(feeds, 45, folder),
        ),
        (
            "stream_first_exposure",
            KeyedTable,
            "upsert",
            lambda feeds, folder: monitors.first_exposures(
                feeds, DEFAULT_CONFIG.products, folder
            ),
        ),
    ],
    ids=["append", "merge", "state"],
)
def test_batch_replay_after_crash_is_idempotent(
    awkward_dir, feeds, store, monkeypatch, name, sink, method, job
):
    original_write = getattr(sink, method)

    def write_then_crash(table, batch_df, batch_id):
        original_write(table, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped between the write and the checkpoint")

    with monkeypatch.context() as patch:
        patch.setattr(sink, method, write_then_crash)
        with pytest.raises(StreamingQueryException):
            job(feeds, store.folder).catch_up()
    assert_same_rows(job(feeds, store.folder).catch_up(), expected(awkward_dir, name))


def test_keyed_table_handles_compaction_null_keys_and_partial_write(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], batches_per_merge=2
    )
    batches = [
        {"a": [1, 2], None: [3]},
        {"a": [4]},
        {None: [5, 6], "b": [7]},
        {},
        {"b": [8]},
    ]
    state, history = {}, []
    for batch_id, batch in enumerate(batches):
        records = [
            {"key": key, "value": value}
            for key, values in batch.items()
            for value in values
        ]
        table.upsert(create_small_dataframe(spark, records, table.schema), batch_id)
        state |= batch
        history.append(
            {(key, value) for key, values in state.items() for value in values}
        )
        assert sorted(sorted_rows(table.read()), key=str) == sorted(
            history[-1], key=str
        )
    assert set(sorted_rows(table.read(before=2))) == history[1]
    (tmp_path / "batch=4" / "_SUCCESS").unlink()
    assert set(sorted_rows(table.read())) == history[3]


def test_append_table_compacts_without_rewriting_first_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long", ["id"], batches_per_merge=2)
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted_rows(table.read()) == sorted_rows(spark.range(7))
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=0",
        "batch=4",
        "batch=6",
    }


@pytest.mark.parametrize(
    "name", ["stream_outcome_surveillance", "stream_enrollment_periods"]
)
def test_restart_rejects_changed_config_or_data_dir(
    spark, awkward_dir, empty_dir, store, name
):
    for _ in range(2):
        assert_same_rows(
            catalog()[name](spark, awkward_dir, store.folder),
            expected(awkward_dir, name),
        )
    with pytest.raises(StudyError, match="gap_days"):
        catalog()[name](spark, awkward_dir, store.folder, StudyConfig(gap_days=1))
    with pytest.raises(StudyError, match="data_dir"):
        catalog()[name](spark, empty_dir, store.folder)


def test_running_job_picks_up_new_files(spark, awkward_dir, tmp_path, store):
    deliver(awkward_dir, tmp_path / "inbox", 0)
    job = monitors.monthly_doses(
        Feeds(spark, str(tmp_path / "inbox")), DEFAULT_CONFIG.products, store.folder
    )
    query = job.start()
    try:
        for delivery_index in range(1, N_DELIVERIES):
            deliver(awkward_dir, tmp_path / "staging", delivery_index)
            relative_path = f"vaccine_registry.parquet/piece-{delivery_index}.parquet"
            (tmp_path / "inbox" / relative_path).hardlink_to(
                tmp_path / "staging" / relative_path
            )
            query.processAllAvailable()
        # The previous call can return based on a file listing that started just before the last file arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), expected(awkward_dir, "stream_doses_by_month"))


def test_starting_job_leaves_session_config_unchanged(spark, feeds, store):
    before = spark.conf.getAll
    monitors.monthly_doses(feeds, DEFAULT_CONFIG.products, store.folder).catch_up()
    assert spark.conf.getAll == before
