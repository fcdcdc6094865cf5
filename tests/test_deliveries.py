"""Tests for delivery ingestion: parsing, merging, quarantine and incremental refresh."""

import shutil

import pyarrow.parquet as pq
import pytest

from cohortline import NamedStore, SourceTables, Study, StudyConfig, StudyRun
from cohortline.cli import main
from cohortline.errors import InvariantError, StudyError
from cohortline.plans import steps
from cohortline.plans.deliveries import (
    apply_delivery,
    delivered_lines,
    merge_claims,
    merge_registry,
)
from cohortline.queries import deliveries
from cohortline.queries.data_quality import contract_quarantine
from cohortline.queries.study import ve_estimates
from cohortline.sources.claim_extract import parse_claim_lines
from cohortline.sources.rules import FEEDS
from cohortline.sources.schemas import (
    DELIVERY_SCHEMAS,
    get_content_columns,
    get_key_column,
)
from tests import brute_force
from tests.support import (
    arrow_table,
    assert_same_rows,
    index_by_key,
    day,
    expected,
    sorted_rows,
    write_tables,
)

# Synthetic, deliberately corrupted lines mapped to their expected parse status.
LINE_STATUSES = {
    None: "blank",
    "": "blank",
    " ": "malformed",
    "c,m,2020-01-01,,,": "malformed",
    "c,m,2020-01-01,,,,,": "malformed",
    'c,m,2020-01-01,"open,,,': "malformed",
    'c,m,2020-01-01,a"b,,,': "malformed",
    'c,m,2020-01-01,"a"b,,,': "malformed",
    'c,m,2020-01-01, "a",,,': "malformed",
    'c,m,2020-01-01,,,,"p"\n': "malformed",
    '"claim_id",,x,,,,': "header",
    '"",m,x,,,,': "missing_id",
    ",,,,,,": "missing_id",
    "c,m,,,,,": "bad_date",
    "c,m,2021-02-29,,,,": "bad_date",
    "c,m,1899-12-31,,,,": "bad_date",
    "c,m,2020-1-01,,,,": "bad_date",
    "c,m,2020-01-01 ,,,,": "bad_date",
    "c,m,2020-01-01\n,,,,": "bad_date",
    "c,m,２０２０-01-01,,,,": "bad_date",
    'c,m,"1900-01-01",,,,': "ok",
    'c,m,2020-02-29,"' + 'x"",' * 100_000 + '",,,': "ok",
}

MEMBER_OUTPUTS = {
    "eligibility": "eligibility_flags",
    "cohort": "cohort_build",
    "attrition": "cohort_attrition",
    "exposure": "exposure_index",
    "followup": "followup_windows",
    "exposure_summary": "exposure_summary",
    "analysis_set": "outcome_analysis_set",
    "outcome_summary": "outcome_summary",
}


def test_parser_assigns_expected_status_to_each_line(table):
    parsed = parse_claim_lines(
        table("claim_extract_lines", *({"raw_line": line} for line in LINE_STATUSES))
    )
    assert dict(sorted_rows(parsed, "raw_line", "status")) == LINE_STATUSES
    assert parsed.where("(status = 'ok') <> (claim_id IS NOT NULL)").isEmpty()


def test_parser_unquotes_fields_and_preserves_content(table):
    parsed = parse_claim_lines(
        table(
            "claim_extract_lines",
            {"raw_line": ' c ,NA,2020-02-29,"""a,b""",\\,"02",""'},
        )
    )
    assert sorted_rows(parsed, *get_content_columns("medical_claims")) == [
        (" c ", "NA", day("2020-02-29"), '"a,b"', "\\", "02", None)
    ]


def test_ingest_stores_valid_lines_and_quarantines_invalid_lines_with_raw_text(
    spark, awkward_dir, store
):
    status = dict(
        sorted_rows(
            deliveries.claim_extract_ingest(spark, awkward_dir, store.folder),
            "line_id",
            "status",
        )
    )
    raw_lines = dict(
        sorted_rows(
            pq.read_table(f"{awkward_dir}/claim_extract_lines.parquet"),
            "line_id",
            "raw_line",
        )
    )
    assert sorted_rows(store.read("delivered_claims"), "line_id") == [
        (line,) for line in status if status[line] == "ok"
    ]
    assert sorted_rows(
        store.read("delivered_claims_quarantine"), "line_id", "status", "raw_line"
    ) == [
        (line, status[line], raw_lines[line])
        for line in status
        if status[line] not in ("ok", "blank", "header")
    ]


def test_claims_upsert_is_idempotent_except_for_origin(spark, awkward_dir, store):
    first_df, second_df = (
        deliveries.claims_upsert(spark, awkward_dir, store.folder) for _ in range(2)
    )
    assert_same_rows(second_df, first_df.replace("inserted", "updated", "origin"))


def test_registry_corrections_merge_is_idempotent(spark, awkward_dir, store):
    first_df, second_df = (
        deliveries.registry_corrections_merge(spark, awkward_dir, store.folder)
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    assert set(
        sorted_rows(store.read("registry_corrections_quarantine"), "change_type")
    ) == {(None,), ("UPSERT",)}


def assert_matches_full_recompute(store, data_dir: str, **extra_outputs: str) -> None:
    """Assert that each output from eligibility to the analysis set matches the reference SQL on the merged sources."""
    merged = {
        "medical_claims": expected(data_dir, "claims_upsert"),
        "vaccine_registry": expected(data_dir, "registry_corrections_merge"),
    }
    merged = {
        name: arrow_table(name, rows.to_pylist()) for name, rows in merged.items()
    }
    for output, query_name in (MEMBER_OUTPUTS | extra_outputs).items():
        expected_table = expected(data_dir, query_name, **merged)
        assert_same_rows(
            store.read(output).select(expected_table.column_names), expected_table
        )


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, data_dir, store):
    rebuilt = expected(
        data_dir,
        "outcome_analysis_set",
        medical_claims=expected(data_dir, "claims_upsert"),
        vaccine_registry=expected(data_dir, "registry_corrections_merge"),
    )
    before = index_by_key(expected(data_dir, "outcome_analysis_set"), "member_id")
    after = index_by_key(rebuilt, "member_id")
    changes = index_by_key(
        deliveries.analysis_set_refresh(spark, data_dir, store.folder), "member_id"
    )
    assert changes.keys() == {
        member for member in before | after if before.get(member) != after.get(member)
    }
    for member, change in changes.items():
        kind = (
            "added"
            if member not in before
            else "changed" if member in after else "removed"
        )
        values = {name: after.get(member, {}).get(name) for name in change}
        assert change == {**values, "member_id": member, "change_kind": kind}
    assert deliveries.analysis_set_refresh(spark, data_dir, store.folder).isEmpty()
    assert_matches_full_recompute(store, data_dir)


@pytest.fixture(scope="module")
def corrected_dir(awkward_dir, tmp_path_factory) -> str:
    """Return a copy of the edge-case dataset with both deliveries merged in by the reference SQL."""
    folder = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("corrected"), dirs_exist_ok=True
    )
    for name, merge_query in [
        ("medical_claims", "claims_upsert"),
        ("vaccine_registry", "registry_corrections_merge"),
    ]:
        pq.write_table(
            arrow_table(name, expected(awkward_dir, merge_query).to_pylist()),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_refresh_with_new_onset_lag_matches_rebuild_and_updates_estimates(
    spark, awkward_dir, corrected_dir, store
):
    lag_config = StudyConfig(onset_lag_days=28)
    for config in (StudyConfig(), lag_config):
        deliveries.analysis_set_refresh(spark, awkward_dir, store.folder, config)
    crude = index_by_key(
        ve_estimates(spark, awkward_dir, store.folder, lag_config), "model"
    )["crude"]
    rebuilt = Study.over(spark, corrected_dir, lag_config)
    assert_same_rows(store.read("analysis_set"), rebuilt.analysis_set())
    intervals = rebuilt.intervals().toArrow().to_pandas()
    assert crude["hr"] == pytest.approx(
        brute_force.cox(intervals, [intervals.exposed]).hazard_ratio()["hr"]
    )


def test_rerunning_stage_after_refresh_rebuilds_upstream_stages(
    spark, awkward_dir, store
):
    deliveries.analysis_set_refresh(spark, awkward_dir, store.folder)
    assert StudyRun.over(spark, awkward_dir, store.folder).run(["outcome"]) == [
        "cohort",
        "exposure",
        "outcome",
    ]
    for output in ("cohort", "exposure", "analysis_set"):
        assert_same_rows(
            store.read(output), expected(awkward_dir, MEMBER_OUTPUTS[output])
        )


def filter_delivery(
    tables: SourceTables, line_filter: str, correction_filter: str
) -> SourceTables:
    conditions = {
        "claim_extract_lines": line_filter,
        "registry_corrections": correction_filter,
    }
    return tables.replacing(
        **{
            name: tables[name].where(condition)
            for name, condition in conditions.items()
        }
    )


def split_deliveries(tables: SourceTables) -> list[SourceTables]:
    return [
        filter_delivery(tables, f"line_id {op} 150", f"day(issued_at) {op} 2")
        for op in (">=", "<")
    ]


def test_late_arriving_change_does_not_override_newer_update_or_delete(
    spark, awkward_dir, store
):
    sources = SourceTables(spark, awkward_dir)
    for batch in [
        *split_deliveries(sources),
        filter_delivery(sources, "line_id % 3 = 0", "correction_id % 3 = 0"),
    ]:
        claims = merge_claims(sources, delivered_lines(batch), store)
        registry = merge_registry(sources, batch["registry_corrections"], store)
    assert_same_rows(
        claims.drop("origin"),
        expected(awkward_dir, "claims_upsert").drop_columns("origin"),
    )
    assert_same_rows(registry, expected(awkward_dir, "registry_corrections_merge"))
    invalid_df = sources["registry_corrections"].where(
        "change_type IS NULL OR change_type = 'UPSERT'"
    )
    assert_same_rows(store.read("registry_corrections_quarantine"), invalid_df)


def test_deliveries_recompute_only_affected_members_and_replay_is_noop(
    spark, awkward_dir, tmp_path, monkeypatch
):
    run = StudyRun(
        Study.over(spark, awkward_dir),
        NamedStore(spark, str(tmp_path), "delivered", buckets=2),
    )
    run.run(steps.MEMBER_STAGES)
    member_counts = []
    original_eligibility = Study.eligibility

    def eligibility_spy(study):
        member_counts.append(study.sources["member_demographics"].count())
        return original_eligibility(study)

    monkeypatch.setattr(Study, "eligibility", eligibility_spy)
    newer, older = split_deliveries(run.study.sources)
    for delivery in (newer, older, newer):
        apply_delivery(run, delivery)
    assert (
        len(member_counts) == 2
        and max(member_counts) < run.store.read("eligibility").count() / 2
    )
    assert_matches_full_recompute(
        run.store, awkward_dir, qc_flagged_members="qc_flagged_records"
    )
    statuses = sorted_rows(
        expected(awkward_dir, "claim_extract_ingest"), "line_id", "status"
    )
    invalid_lines = [
        (line, status)
        for line, status in statuses
        if status not in ("ok", "blank", "header")
    ]
    assert (
        sorted_rows(run.store.read("delivered_claims_quarantine"), "line_id", "status")
        == invalid_lines
    )

    run.store.write(
        "cohort", spark.createDataFrame(run.store.read("cohort").toArrow()[1:])
    )
    with pytest.raises(InvariantError, match="the funnel ends at"):
        apply_delivery(run, newer)


def test_next_delivery_recovers_from_failed_delivery(
    spark, awkward_dir, store, tmp_path, monkeypatch, capsys
):
    def deliver(table_name: str) -> int:
        (tmp_path / table_name).mkdir()
        shutil.copy(f"{awkward_dir}/{table_name}.parquet", tmp_path / table_name)
        return main(
            [
                "deliver",
                str(tmp_path / table_name),
                "--study",
                store.folder,
                "--data",
                awkward_dir,
            ]
        )

    def raise_error(*_):
        raise StudyError("stopped midway")

    StudyRun.over(spark, awkward_dir, store.folder).run(steps.MEMBER_STAGES)
    with monkeypatch.context() as patch:
        patch.setattr(steps, "write_followup", raise_error)
        assert deliver("claim_extract_lines") == 1
    assert deliver("mortality") == 1 and "holds neither" in capsys.readouterr().err
    assert deliver("registry_corrections") == 0
    assert_matches_full_recompute(store, awkward_dir)


def test_corrections_propagate_to_all_stages_and_keep_both_versions(
    spark, awkward_dir, corrected_dir, store, tmp_path
):
    deliveries.analysis_set_refresh(spark, awkward_dir, store.folder)
    result = deliveries.study_after_corrections(
        spark, awkward_dir, store.folder
    ).toArrow()
    rows = index_by_key(result, "data_version", "estimate")
    products = ["HPV2", "HPV4", "HPV9"]
    assert len(rows) == 10
    for version, folder in [("before", awkward_dir), ("after", corrected_dir)]:
        intervals = (
            expected(folder, "scenario_intervals")
            .to_pandas()
            .query("scenario == 'as_recorded'")
        )
        complete_cases = brute_force.filter_known_regions(
            intervals[intervals["product"] != "unknown"]
        )
        indicators = [complete_cases["product"] == product for product in products]
        product_fit = brute_force.cox(
            complete_cases, [*indicators, *brute_force.get_confounders(complete_cases)]
        )
        expected_ratios = {
            "crude": brute_force.cox(intervals, [intervals.exposed]).hazard_ratio(),
            "adjusted": brute_force.fit_adjusted_cox(intervals).hazard_ratio(),
            **{
                product: product_fit.hazard_ratio(term)
                for term, product in enumerate(products)
            },
        }
        expected_counts = [
            expected(folder, name).num_rows
            for name in ("cohort_build", "qc_flagged_records")
        ]
        for estimate, ratios in expected_ratios.items():
            row = rows[version, estimate]
            assert {name: row[name] for name in ratios} == pytest.approx(ratios)
            assert [row["n_cohort"], row["n_flagged"]] == expected_counts
            assert row["decision"] == ("hold" if estimate in products else "release")

    for name in DELIVERY_SCHEMAS:
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path)
    assert_same_rows(
        deliveries.study_after_corrections(spark, str(tmp_path), store.folder), result
    )
    output_queries = {
        "cohort": "cohort_build",
        "analysis_set": "outcome_analysis_set",
        "qc_summary": "registry_qc_report",
    }
    for output, name in output_queries.items():
        assert_same_rows(store.read(output), expected(corrected_dir, name))
    shown = index_by_key(store.read("dashboard_tables"), "panel", "label", "item")[
        "effectiveness", "crude", "hr"
    ]["shown"]
    assert shown == f"{rows['after', 'crude']['hr']:.2f}"
    assert (
        store.read("delivered_claims_quarantine").count()
        and store.read("registry_corrections_quarantine").count()
    )


def test_cli_runs_stage_on_merged_tables(spark, awkward_dir, corrected_dir, store):
    options = [
        "--data",
        awkward_dir,
        "--study",
        store.folder,
        "--no-load",
        "--with-deliveries",
        "--stage",
        "qc",
    ]
    assert main(["run", *options]) == 0
    assert_same_rows(
        store.read("qc_summary"), expected(corrected_dir, "registry_qc_report")
    )


@pytest.mark.parametrize(
    "merge", [deliveries.claims_upsert, deliveries.registry_corrections_merge]
)
def test_merge_resets_when_source_table_changes(
    spark, empty_dir, awkward_dir, store, merge
):
    assert merge(spark, empty_dir, store.folder).isEmpty()
    assert_same_rows(
        merge(spark, awkward_dir, store.folder), expected(awkward_dir, merge.__name__)
    )


def test_later_delivery_can_revert_earlier_changes(spark, tmp_path, store):
    tables = {
        "member_demographics": [
            {"member_id": member, "birth_year": 1980, "sex": "F"} for member in "AB"
        ],
        "enrollment": [
            {
                "member_id": member,
                "enroll_start": day("2010-01-01"),
                "enroll_end": day("2015-01-01"),
            }
            for member in "AB"
        ],
    }
    lines = [
        {"raw_line": f"claim,{member},2012-01-01,D06.9,,,"}
        for member in ("A", "someone else")
    ]
    dose = {
        "registry_id": "dose",
        "change_type": "upsert",
        "dose_date": day("2010-06-01"),
    }
    corrections = [{**dose, "member_id": member} for member in ("B", "someone else")]
    folder = write_tables(tmp_path / "data", **tables)

    def refresh(n_records: int) -> list[tuple]:
        for name, records in [
            ("claim_extract_lines", lines),
            ("registry_corrections", corrections),
        ]:
            pq.write_table(
                arrow_table(name, records[:n_records]), f"{folder}/{name}.parquet"
            )
        changes = deliveries.analysis_set_refresh(spark, folder, store.folder)
        return sorted_rows(changes, "member_id", "event", "exposure_status")

    for superseded_or_withdrawn in (2, 0):
        assert refresh(1) == [("A", 1, "unvaccinated"), ("B", 0, "vaccinated")]
        assert refresh(superseded_or_withdrawn) == [
            ("A", 0, "unvaccinated"),
            ("B", 0, "unvaccinated"),
        ]


@pytest.mark.usefixtures("as_at_scale")
def test_quarantine_preserves_all_rows_and_accepts_earliest_record_per_key(
    spark, awkward_dir, store
):
    contract_quarantine(spark, awkward_dir, store.folder)
    for feed in FEEDS:
        delivered = pq.read_table(f"{awkward_dir}/{feed}.parquet")
        screened = store.read(f"screened_{feed}")
        assert sorted_rows(screened, *delivered.column_names) == sorted_rows(delivered)
        accepted = index_by_key(
            screened.where("disposition = 'accepted'"), get_key_column(feed)
        )
        for duplicate in screened.where("verdict = 'repeat'").toArrow().to_pylist():
            original = accepted.get(duplicate[get_key_column(feed)])
            assert original is None or original.get(
                "received_date", 0
            ) <= duplicate.get("received_date", 0)
