"""Check that task counts scale with row counts, and that rows unaffected by a delivery are not shuffled."""

import uuid
from contextlib import contextmanager

from cohortline import Study
from cohortline.models.conditional_poisson import fit_conditional_poisson
from cohortline.models.cox import DailyCountAggregates
from cohortline.operators.digests import diff_with_candidate_keys
from cohortline.operators.merges import diff_row_counts, split_by_candidate_keys
from cohortline.operators.risk_periods import DOSE_PERIODS, aggregate_time_by_period
from cohortline.plans import deliveries, maintained
from cohortline.session import ROWS_PER_TASK_SETTING
from tests.members import (
    with_values,
    claim,
    dose,
    resolve_date,
    outcome,
    with_received_date,
    eligible_member,
    write_members,
)
from tests.support import get_query_plan, sorted_rows, session_settings


@contextmanager
def stage_widths(spark, rows_per_task: int):
    """Run a block with the given rows per task, yielding a list that is filled with each stage's task count on exit."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, {ROWS_PER_TASK_SETTING: str(rows_per_task)}):
            yield task_counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts += [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]


def test_cases_are_repartitioned_before_splitting_into_quarters(spark):
    events = spark.range(300).selectExpr(
        "id AS member_id",
        "DATE '2010-01-01' AS index_date",
        "DATE '2019-12-31' AS exit_date",
        "exit_date claim_date",
    )
    with stage_widths(spark, rows_per_task=400):
        cells = aggregate_time_by_period(
            events,
            events.selectExpr("member_id", "date(NULL) AS exposure_date"),
            DOSE_PERIODS,
        )
    partition_sizes = [
        n
        for _, n in cells.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 300 * 40 and max(partition_sizes) <= 1000


def test_case_series_task_count_scales_with_cells(spark):
    cells = spark.range(600).selectExpr(
        "id DIV 2 AS member_id", "1 AS days", "1 + id % 2 AS events", "id % 2 AS x"
    )
    with stage_widths(spark, rows_per_task=20) as task_counts:
        fit = fit_conditional_poisson(cells, {"x": "x"})
    assert max(task_counts) >= 30 and round(fit.coefficients[0], 4) == 0.6931


def test_parameter_sweep_task_count_scales_with_spans_times_gaps(spark, result):
    with stage_widths(spark, rows_per_task=4) as task_counts:
        rows = result(
            "cohort_parameter_sweep",
            **{f"M{n}": eligible_member(1000) for n in range(30)},
        )
    assert max(task_counts) >= 30 and (45, 365, 30, 30, 30_000, 30) in rows


def test_data_cut_task_count_scales_with_members_times_years(spark, tmp_path):
    late_records = [
        with_received_date(dose(40), "2012-05-01"),
        with_received_date(dose(10), "2014-05-01"),
        with_received_date(outcome(-5), "2015-01-01"),
    ]
    study = Study.over(
        spark,
        write_members(
            tmp_path,
            A=[*eligible_member(), *late_records],
            **{f"M{n}": eligible_member() for n in range(4)},
        ),
    )
    with stage_widths(spark, rows_per_task=1) as task_counts:
        cohorts = study.cohorts_at_year_ends(range(2010, 2016))
        rows = sorted_rows(
            cohorts.selectExpr(
                "member_id", "year(cut_date) AS year", "exposure_start_date"
            )
        )
    assert rows[:4] == [
        ("A", 2011, None),
        ("A", 2012, resolve_date(40)),
        ("A", 2013, resolve_date(40)),
        ("A", 2014, resolve_date(10)),
    ]
    assert len(rows) == 4 + 4 * 5 and max(task_counts) >= 30


def test_cox_aggregation_task_count_scales_with_intervals(spark):
    intervals = spark.range(600).selectExpr(
        "'all' model", "0 start_day", "int(1 + id % 50) stop_day", "1 event", "id"
    )
    with stage_widths(spark, rows_per_task=20) as task_counts:
        aggregates = DailyCountAggregates(
            intervals, {"x": "id % 7"}, ["all"], n_intervals=600
        )
    assert (
        max(task_counts) >= 30
        and aggregates.unweighted[0].moments[1, 1:, 0, 0].tolist() == [12] * 50
    )


def test_candidate_keys_keep_digests_sparse_without_missing_differences(spark):
    before = spark.range(20_000).selectExpr("nullif(id, 7) AS id", "0 AS value")
    after = before.selectExpr("id", "if(id % 25 = 0 OR id = 1, 1, 0) AS value").filter(
        "id IS NOT NULL"
    )
    candidate_keys = spark.range(0, 20_000, 25)
    assert 800 <= split_by_candidate_keys(before, candidate_keys)[0].count() < 850
    assert sorted_rows(
        diff_with_candidate_keys(before, after, candidate_keys)
    ) == sorted_rows(diff_row_counts(before, after))


def test_large_change_set_is_joined_only_to_candidate_rows(spark, store, monkeypatch):
    monkeypatch.setattr(maintained, "MAX_BROADCAST_CHANGES_BYTES", 0)
    join_input_counts = track_salted_join_rows(maintained, monkeypatch)
    table = maintained.MergeOnReadTable(store.versioned("numbers"), "id", ["version"])
    table.start_from(
        spark.range(4000).selectExpr("nullif(id DIV 2, 1) AS id", "0 AS version"),
        "first",
    )
    table.replace(
        spark.range(0, 2000, 100).selectExpr("id", "1 AS version", "id = 0 AS removed")
    )
    assert sorted_rows(table.read().groupBy("version").count()) == [(0, 3960), (1, 19)]
    assert 40 <= join_input_counts[0] < 50


def track_salted_join_rows(module, monkeypatch) -> list[int]:
    """Patch the module's ``salted_join`` and return a list that records the left-side row count of each call."""
    row_counts, original_join = [], module.salted_join

    def salted_join_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(module, "salted_join", salted_join_spy)
    return row_counts


def test_key_counting_task_count_scales_with_rows(spark, result, as_at_scale):
    claims = [
        with_values(claim(1), claim_id=key)
        for key in [*map(str, range(80)), "0", None, *["hot"] * 38]
    ]
    with stage_widths(spark, rows_per_task=3) as task_counts:
        rows = result("source_tables_load", M=claims)
    assert (
        max(task_counts) >= 40 and ("medical_claims", 120, 81, 4 * 120 + 1, 50) in rows
    )


def test_member_outcome_join_is_not_broadcast(spark, tmp_path):
    claims = [claim(n, proc=f"code {n}") for n in range(500)]
    study = Study.over(
        spark,
        write_members(
            tmp_path, A=[*eligible_member(), outcome(5), *claims], B=eligible_member()
        ),
    )
    with_outcome = (
        study.members().filter("first_outcome_date IS NOT NULL").select("member_id")
    )
    assert sorted_rows(with_outcome) == [("A",)] and "Broadcast" not in get_query_plan(
        with_outcome
    )


def test_delivery_finds_affected_members_without_joining_all_records(
    spark, tmp_path, table, monkeypatch
):
    join_input_counts = track_salted_join_rows(deliveries, monkeypatch)
    study = Study.over(
        spark,
        write_members(tmp_path, **{f"M{n}": [outcome(1), dose(1)] for n in range(200)}),
    )
    claim_lines = table("medical_claims", {"claim_id": "K5", "member_id": "other"})
    corrections = table(
        "registry_corrections", {"registry_id": "K9", "member_id": "new"}
    )
    assert sorted_rows(
        deliveries._find_affected_members(study, claim_lines, corrections)
    ) == [("M5",), ("M9",), ("new",)]
    assert join_input_counts == [1, 1]
