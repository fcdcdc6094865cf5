"""Tests for a study's catalog tables: naming, storage layout, overwrites and re-registration in a later session."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cohortline import (
    NamedStore,
    SourceTables,
    Study,
    StudyConfig,
    StudyRun,
    StudyStore,
)
from cohortline.cli import main
from cohortline.errors import StudyError
from cohortline.plans.steps import MEMBER_STAGES
from cohortline.queries.plain_sql import load_sql
from cohortline.queries.study import MEMBER_TRACE_SQL, study_named_tables
from tests.members import dose, resolve_date, outcome, eligible_member, write_members
from tests.support import (
    assert_same_rows,
    expected,
    get_query_plan,
    sorted_rows,
    run_sql,
    session_settings,
)

TABLE_QUERIES = {
    "cohort": "cohort_build",
    "attrition": "cohort_attrition",
    "exposure": "exposure_index",
    "followup": "followup_windows",
    "analysis_set": "outcome_analysis_set",
}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def folder(spark, awkward_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("named") / "the team's studies")
    stage_args = [option for stage in MEMBER_STAGES for option in ("--stage", stage)]
    assert (
        main(
            [
                "run",
                "--data",
                awkward_dir,
                "--study",
                folder,
                "--namespace",
                "Shared",
                "--no-load",
                *stage_args,
            ]
        )
        == 0
    )
    return folder


def test_catalog_tables_match_reference_queries(spark, awkward_dir, folder):
    for name, query in TABLE_QUERIES.items():
        assert_same_rows(
            spark.sql(f"SELECT * FROM shared.{name}"), expected(awkward_dir, query)
        )


@pytest.mark.parametrize("forgotten", [False, True])
def test_bucketed_member_tables_join_and_aggregate_without_shuffle(
    spark, awkward_dir, folder, forgotten
):
    store = NamedStore(spark, folder, "shared", buckets=3)
    if forgotten:
        spark.sql("DROP NAMESPACE shared CASCADE")
        assert store.attach() == sorted([*TABLE_QUERIES, "eligibility"])
    with session_settings(spark, NO_BROADCASTS):
        trace_df = store.sql(MEMBER_TRACE_SQL.replace("`{namespace}`.", ""))
        plan = get_query_plan(trace_df.groupBy("member_id").count())
        assert (
            len(re.findall(r"\) SortMergeJoin", plan)) == 3 and "Exchange" not in plan
        )
        assert_same_rows(trace_df, expected(awkward_dir, "study_named_tables"))
    assert len(store.read("cohort").inputFiles()) == store.buckets == 8
    assert spark.catalog.currentDatabase() == "default"


def test_later_session_can_resume_and_query_study(spark, awkward_dir, folder, tmp_path):
    spark.sql("DROP NAMESPACE shared CASCADE")
    run = StudyRun(Study.over(spark, awkward_dir), NamedStore(spark, folder, "shared"))
    assert run.run(MEMBER_STAGES, resume=True) == [] and run.run(["outcome"]) == [
        "outcome"
    ]
    statement = "SELECT n_remaining - (SELECT count(*) FROM cohort) AS surplus FROM attrition WHERE step = 6"
    assert (
        main(
            [
                "sql",
                statement,
                "--study",
                folder,
                "--namespace",
                "shared",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert sorted_rows(pq.read_table(tmp_path / "out")) == [(0,)]
    assert main(["sql", statement, "--study", folder, "--namespace", "unknown"]) == 1


def test_attached_sources_are_queryable_and_read_only(
    spark, awkward_dir, empty_dir, folder
):
    store = NamedStore(spark, folder, "shared")
    for data_dir in (empty_dir, awkward_dir):
        store.attach_sources(SourceTables(spark, data_dir))
    statement = "SELECT region, count(*) AS n FROM cohort JOIN medical_claims USING (member_id) GROUP BY region"
    expected_rows = run_sql(
        awkward_dir, f"WITH cohort AS ({load_sql('cohort_build')}) {statement}"
    )
    assert_same_rows(store.sql(statement), expected_rows)
    with pytest.raises(AnalysisException):
        store.sql("INSERT INTO mortality SELECT * FROM mortality")


def test_rerun_overwrites_only_tables_in_its_namespace(
    spark, awkward_dir, folder, tmp_path
):
    data_dir = write_members(
        tmp_path, A=[*eligible_member(), dose(100), outcome(300)], B=eligible_member(0)
    )
    study_named_tables(spark, data_dir, namespace="other")
    trace_df = study_named_tables(
        spark, data_dir, folder, StudyConfig(onset_lag_days=28), "other"
    )
    assert sorted_rows(trace_df) == [
        (
            "A",
            resolve_date(0),
            resolve_date(1000),
            "vaccinated",
            resolve_date(100),
            resolve_date(128),
            1,
            300,
        ),
        ("B", resolve_date(0), resolve_date(0), "unvaccinated", None, None, None, None),
    ]
    assert_same_rows(
        spark.table("shared.followup"), expected(awkward_dir, "followup_windows")
    )


def test_rejects_overwriting_non_study_table_and_invalid_namespace(spark, tmp_path):
    spark.sql("CREATE NAMESPACE analysts")
    spark.range(3).write.saveAsTable("analysts.cohort")
    with pytest.raises(StudyError, match="not a study's table"):
        NamedStore(spark, str(tmp_path), "analysts").write("cohort", spark.range(1))
    assert spark.table("analysts.cohort").count() == 3
    with pytest.raises(StudyError, match="namespace"):
        NamedStore(spark, str(tmp_path), "../elsewhere")


def test_unbucketed_files_are_not_recognized_as_table(spark, tmp_path):
    store = NamedStore(spark, str(tmp_path), "mixed")
    df = spark.range(3).toDF("member_id")
    store.write("cohort", df)
    StudyStore(spark, store.folder).write("cohort", df)
    assert not store.has("cohort") and store.attach() == []


def test_attach_recovers_table_partitions(spark, tmp_path):
    store = NamedStore(spark, str(tmp_path), "parted")
    df = spark.range(4).selectExpr("id member_id", "id % 2 half")
    store.write("halves", df, partition_by="half")
    assert store.attach() == ["halves"] and sorted_rows(
        spark.table("parted.halves")
    ) == sorted_rows(df)
