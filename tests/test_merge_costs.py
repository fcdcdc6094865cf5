"""Tests that a merge does not copy or shuffle unchanged rows and is computed only once per study."""

import re
from pathlib import Path

from cohortline import StudyRun
from cohortline.operators.merges import with_upsert_action
from cohortline.plans import maintained
from cohortline.plans.deliveries import with_merged_sources, with_deliveries
from cohortline.queries.deliveries import registry_corrections_merge
from tests.support import (
    assert_same_rows,
    expected,
    get_query_plan,
    sorted_rows,
    session_settings,
)

MERGES = {
    "medical_claims": "claims_upsert",
    "vaccine_registry": "registry_corrections_merge",
}


def max_shuffle_rows(df) -> int:
    """Execute the DataFrame and return the number of records written by its largest shuffle."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()

    def max_records_written(node) -> int:
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return max(
            [
                records_written,
                *(
                    max_records_written(node.children().apply(n))
                    for n in range(node.children().size())
                ),
            ]
        )

    return max_records_written(replanned_df._jdf.queryExecution().executedPlan())


def assert_merged(run: StudyRun, data_dir: str) -> None:
    for table, merge_query in MERGES.items():
        source_df = run.study.sources[table]
        assert_same_rows(
            source_df, expected(data_dir, merge_query).select(source_df.columns)
        )


def test_upsert_classification_shuffles_few_existing_claims(spark, as_at_scale):
    existing_df = spark.range(20_000).selectExpr("string(id DIV 2) AS claim_id")
    classified_df = with_upsert_action(
        spark.range(9950, 10_020).selectExpr("string(id) AS claim_id"), existing_df, {}
    )
    assert sorted_rows(classified_df.groupBy("origin").count()) == [
        ("inserted", 20),
        ("updated", 50),
    ]
    assert max_shuffle_rows(classified_df) < 200


def test_merge_on_read_shuffles_few_rows(spark, store, monkeypatch):
    monkeypatch.setattr(maintained, "MAX_BROADCAST_CHANGES_BYTES", 0)
    table = maintained.MergeOnReadTable(store.versioned("numbers"), "id", ["version"])
    table.start_from(
        spark.range(20_000).selectExpr("nullif(id DIV 2, 1) AS id", "0 AS version"),
        "first",
    )
    table.replace(
        spark.range(0, 5000, 100).selectExpr("id", "1 AS version", "id = 0 AS removed")
    )
    assert sorted_rows(table.read().groupBy("version").count()) == [
        (0, 19_900),
        (1, 49),
    ]
    assert max_shuffle_rows(table.read()) < 200


def test_loaded_sources_are_not_recopied_and_changes_survive_reload(
    spark, awkward_dir, empty_dir, store
):
    run = StudyRun.over(spark, awkward_dir, store.folder)
    assert_merged(with_deliveries(run.load(), run.study.sources), awkward_dir)
    assert not [
        path
        for table in MERGES
        for path in Path(store.versioned(table).folder).glob("version-*/rows")
    ]

    empty_run = StudyRun.over(spark, empty_dir, store.folder).load()
    assert all(
        with_merged_sources(empty_run).study.sources[table].isEmpty()
        for table in MERGES
    )
    assert_merged(with_merged_sources(run), awkward_dir)
    merged_df = registry_corrections_merge(spark, awkward_dir, store.folder)
    assert_same_rows(merged_df, expected(awkward_dir, "registry_corrections_merge"))


def test_stages_reuse_single_registry_merge(spark, awkward_dir, store):
    run = StudyRun.over(spark, awkward_dir, store.folder)
    merged_study = with_deliveries(run, run.study.sources).study
    shared_sources = merged_study.narrowed().sources
    assert "Join" not in get_query_plan(shared_sources["vaccine_registry"])
    assert_same_rows(
        shared_sources["vaccine_registry"], merged_study.sources["vaccine_registry"]
    )
    assert shared_sources.fingerprint(
        "vaccine_registry"
    ) == merged_study.sources.fingerprint("vaccine_registry")
