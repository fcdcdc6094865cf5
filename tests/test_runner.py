"""Tests for running and resuming a stored study, failure handling, and written outputs."""

import json
import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cohortline import StudyConfig, StudyRun, StudyStore
from cohortline.cli import main
from cohortline.errors import InvariantError, MissingOutputError
from cohortline.plans import steps
from cohortline.plans.steps import STAGES, STEPS, STEP_BY_OUTPUT, dashboard
from cohortline.queries import study as queries
from cohortline.sources.scratch import materialize
from tests.awkward import make_edge_case_tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    index_by_key,
    day,
    expected,
    sorted_rows,
    write_parts,
    write_tables,
)

FIRST_STAGES = ["cohort", "exposure", "outcome"]


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory) -> Path:
    study_dir = tmp_path_factory.mktemp("finished")
    assert (
        main(["run", "--data", awkward_dir, "--study", str(study_dir), "--no-load"])
        == 0
    )
    return study_dir


@pytest.fixture
def run(spark, awkward_dir, finished, tmp_path) -> StudyRun:
    """Return a copy of the completed study that the test can safely modify."""
    return StudyRun.over(
        spark, awkward_dir, shutil.copytree(finished, tmp_path / "study")
    )


def read_report_text(store: StudyStore) -> str:
    return "".join(
        part.read_text("utf-8")
        for part in sorted(Path(store.location("qc_report")).glob("part-*"))
    )


def read_progress(store: StudyStore) -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(store.path("progress")).glob("*.json")
    }


def get_recomputed_steps(
    store: StudyStore, previous_progress: dict[str, str]
) -> set[str]:
    return {
        step
        for step, record in read_progress(store).items()
        if record != previous_progress.get(step)
    }


def corrupt_column(store: StudyStore, name: str, column: str, value: int) -> None:
    store.write(
        name, materialize(store.read(name).withColumn(column, F.lit(value)), "damaged")
    )


def test_resuming_completed_study_is_noop(run):
    assert run.run(resume=True) == []


def test_rerun_is_idempotent(run):
    original_outputs = {
        output: run.store.read(output).toArrow() for output in STEP_BY_OUTPUT
    }
    assert run.run() == list(STAGES)
    for output, rows in original_outputs.items():
        assert_same_rows(run.store.read(output), rows)


def test_steps_are_in_dependency_order():
    names = [step.name for step in STEPS]
    assert all(
        names.index(dependency) < names.index(step.name)
        for step in STEPS
        for dependency in step.after
    )


def test_output_without_success_marker_is_treated_as_missing(run, awkward_dir):
    Path(run.store.location("analysis_set"), "_SUCCESS").unlink()
    with pytest.raises(MissingOutputError, match="analysis_set"):
        run.run(["analysis"])
    assert run.run(FIRST_STAGES, resume=True) == ["outcome"]
    assert_same_rows(
        run.store.read("analysis_set"), expected(awkward_dir, "outcome_analysis_set")
    )


def test_config_change_recomputes_only_affected_stages(spark, awkward_dir, run):
    modified_run = StudyRun.over(
        spark, awkward_dir, run.store.folder, StudyConfig(screening_codes=("88175",))
    )
    assert modified_run.run([*FIRST_STAGES, "qc"], resume=True) == ["outcome"]
    assert_same_rows(
        modified_run.store.read("analysis_set"), modified_run.study.analysis_set()
    )


def test_step_is_recomputed_after_failure_with_different_config(
    spark, awkward_dir, run, monkeypatch
):
    modified_run = StudyRun.over(
        spark, awkward_dir, run.store.folder, StudyConfig(onset_lag_days=90)
    )
    monkeypatch.setattr(
        modified_run.store, "write_summaries", Mock(side_effect=OSError("disk full"))
    )
    with pytest.raises(OSError, match="disk full"):
        modified_run.run(FIRST_STAGES, resume=True)
    assert_same_rows(run.build("followup"), expected(awkward_dir, "followup_windows"))


def test_detects_changed_source_files(spark, tmp_path, store):
    for seed in (2, 3):
        data_dir = write_tables(tmp_path / "data", **make_edge_case_tables(seed))
        cohort = StudyRun.over(spark, data_dir, store.folder).build("cohort")
        assert_same_rows(cohort, expected(data_dir, "cohort_build"))


def test_attrition_count_mismatch_aborts_run_before_write(run):
    run.store.write("cohort", materialize(run.store.read("cohort").limit(5), "damaged"))
    for output in ("attrition", "exposure"):
        Path(run.store.location(output), "_SUCCESS").unlink()
    with pytest.raises(InvariantError, match="the cohort has 5"):
        run.run(resume=True)
    assert not run.store.has("attrition") and not run.store.has("exposure")


def test_invariant_violations_in_stored_tables_are_reported_not_repaired(spark, run):
    corrupt_column(run.store, "cohort", "age_at_index", 17)
    corrupt_column(run.store, "analysis_set", "time_days", 0)
    with pytest.raises(InvariantError) as exc_info:
        queries.study_invariants(
            spark, run.study.sources.folder, run.store.folder, StudyConfig(min_age=16)
        )
    failed_checks = {
        violation.split()[0] for violation in str(exc_info.value).split("; ")
    }
    assert failed_checks == {"cohort_adult", "time_positive", "interval_order"}


def test_dashboard_formats_results_as_text(run, awkward_dir):
    expected_cells = {}

    def add_cells(name, label, **items):
        expected_cells.update(
            {
                (name, str(label), item): value if value is None else str(value)
                for item, value in items.items()
            }
        )

    for step, criterion, remaining, excluded, pct in sorted_rows(
        expected(awkward_dir, "cohort_attrition")
    ):
        add_cells(
            "attrition",
            step,
            criterion=criterion,
            remaining=remaining,
            excluded=excluded,
            pct=f"{pct:.1f}",
        )
    for status, members, events, years in sorted_rows(
        expected(awkward_dir, "outcome_summary")
    ):
        add_cells(
            "outcome",
            status,
            members=members,
            events=events,
            person_years=f"{years:.1f}",
        )
    for group, events, years, rate in sorted_rows(
        expected(awkward_dir, "incidence_rates")
    ):
        add_cells(
            "incidence",
            group,
            events=events,
            person_years=f"{years:.0f}",
            rate=f"{rate:.2f}",
        )
    for model, events, hr, hr_low, hr_high, ve, ve_low, ve_high, _ in sorted_rows(
        run.store.read("ve_estimates")
    ):
        add_cells(
            "effectiveness",
            model,
            events=events,
            hr=f"{hr:.2f}",
            hr_ci=f"{hr_low:.2f} to {hr_high:.2f}",
        )
        add_cells(
            "effectiveness",
            model,
            ve=f"{ve:.1f}",
            ve_ci=f"{ve_low:.0f} to {ve_high:.0f}%",
        )
    members, feeds = zip(
        *sorted_rows(expected(awkward_dir, "qc_flagged_records"), "member_id", "source")
    )
    add_cells(
        "qc", "flagged", records=f"{len(members):,}", members=f"{len(set(members)):,}"
    )
    add_cells("qc", "flagged", feeds=", ".join(sorted(set(feeds) - {None, ""})))
    assert {
        row[:3]: row[3] for row in sorted_rows(run.store.read("dashboard_tables"))
    } == expected_cells


def test_dashboard_omits_panel_for_missing_result_without_rebuilding_it(
    spark, empty_dir, run, tmp_path
):
    Path(run.store.location("ve_estimates"), "_SUCCESS").unlink()
    previous_progress = read_progress(run.store)
    panels = queries.dashboard_tables(
        spark, empty_dir, run.store.folder, StudyConfig(gap_days=1)
    )
    assert set(sorted_rows(panels, "panel")) == {
        ("attrition",),
        ("outcome",),
        ("incidence",),
        ("qc",),
    }
    assert get_recomputed_steps(run.store, previous_progress) == {"dashboard"}
    assert dashboard(StudyStore(spark, tmp_path / "nothing")).isEmpty()


def test_qc_report_text(run):
    text = read_report_text(run.store)
    flagged = index_by_key(run.store.read("qc_summary"), "section", "item")[
        "totals", "records_flagged"
    ]
    assert "**ANOMALY DETECTED**" in text
    assert f"| {flagged['n']:,} | {flagged['pct']:.2f}% |" in text
    assert "| FJÖRD second line |" in text


def test_qc_report_lists_every_feed_in_order(spark, tmp_path, store):
    doses = [{"source": f"feed <{n:03d}|"} for n in [*range(150), 77]]
    queries.registry_qc_report(
        spark, write_tables(tmp_path / "data", vaccine_registry=doses), store.folder
    )
    rows = [
        rf"| feed \<{n:03d}\| | {1 + (n == 77)} |"
        for n in sorted(range(150), key=lambda n: n != 77)
    ]
    assert "\n".join(
        ["| source | records |", "| --- | --- |", *rows, "", "## What to do"]
    ) in read_report_text(store)


def test_run_all_recomputes_every_step_and_single_queries_only_their_own(
    spark, awkward_dir, store
):
    first_result = queries.study_run_all(spark, awkward_dir, store.folder).toArrow()
    previous_progress = read_progress(store)
    assert_same_rows(
        queries.study_run_all(spark, awkward_dir, store.folder), first_result
    )
    assert get_recomputed_steps(store, previous_progress) == {
        step.name for step in STEPS
    }
    previous_progress = read_progress(store)
    for query in (
        queries.dashboard_tables,
        queries.study_invariants,
        queries.followup_windows,
    ):
        query(spark, awkward_dir, store.folder)
    assert get_recomputed_steps(store, previous_progress) == {
        "dashboard",
        "invariants",
        "followup",
    }


def test_failed_invariant_check_or_stage_blocks_subsequent_steps(run, monkeypatch):
    previous_progress = read_progress(run.store)
    later_stages = ["verify", "analysis", "qc", "dashboard"]
    monkeypatch.setattr(steps, "split_at_onset", Mock(side_effect=OSError("disk full")))
    with pytest.raises(OSError, match="disk full"):
        run.run(later_stages)
    assert get_recomputed_steps(run.store, previous_progress) == {
        "invariants",
        "estimates",
    }
    previous_progress = read_progress(run.store)
    corrupt_column(run.store, "cohort", "age_at_index", 17)
    with pytest.raises(InvariantError, match="cohort_adult"):
        run.run(later_stages)
    assert get_recomputed_steps(run.store, previous_progress) == {"invariants"}


def test_detects_overwritten_part_file_with_same_size(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path,
        enrollment=[
            {"enroll_start": day("2010-01-01"), "enroll_end": day("2015-01-01")}
        ],
    )
    members_path = tmp_path / "member_demographics.parquet"
    file_sizes = set()
    for sex, n_members in [("F", 1), ("M", 0)]:
        write_parts(
            members_path,
            arrow_table(
                "member_demographics",
                [{"member_id": "M1", "birth_year": 1980, "sex": sex}],
            ),
        )
        file_sizes.add(next(members_path.iterdir()).stat().st_size)
        assert (
            index_by_key(
                queries.cohort_attrition(spark, data_dir, store.folder), "step"
            )[6]["n_remaining"]
            == n_members
        )
    assert len(file_sizes) == 1


def test_cli_runs_stage_with_config_override(awkward_dir, run, tmp_path, capsys):
    config_path = tmp_path / "settings.json"
    config_path.write_text(json.dumps(StudyConfig().to_dict()))
    options = [
        "--data",
        awkward_dir,
        "--study",
        run.store.folder,
        "--config",
        str(config_path),
    ]
    assert (
        main(
            [
                "run",
                *options,
                "--no-load",
                "--resume",
                "--stage",
                "exposure",
                "--set",
                "onset_lag_days=0",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "computed: exposure\n"
    assert (
        main(["query", "followup_windows", *options, "--output", str(tmp_path / "out")])
        == 0
    )
    assert_same_rows(
        run.store.spark.read.parquet(str(tmp_path / "out")),
        expected(awkward_dir, "followup_windows"),
    )


def test_cli_reports_missing_stage_input(spark, awkward_dir, store, capsys):
    assert (
        main(
            [
                "run",
                "--data",
                awkward_dir,
                "--study",
                store.folder,
                "--no-load",
                "--stage",
                "outcome",
            ]
        )
        == 1
    )
    assert "cohort has not been written" in capsys.readouterr().err


def test_config_round_trips_through_json_and_rejects_invalid_settings():
    config = replace(StudyConfig(), gap_days=30, outcome_codes=["A", "B"])
    assert StudyConfig.from_dict(json.loads(json.dumps(config.to_dict()))) == config
    for invalid_settings in (
        {"gap": 1},
        {"gap_days": -1},
        {"outcome_codes": "N87.1"},
        {"study_end": "2001-01-01"},
    ):
        with pytest.raises(ValueError):
            StudyConfig.from_dict(invalid_settings)
