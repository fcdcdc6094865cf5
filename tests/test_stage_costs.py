"""Check that stages shuffle non-skewed members' records once, and rank or widen only the rows that need it."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortline import SourceTables, Study
from cohortline.config import HPV_PRODUCTS
from cohortline.operators.enrollment import build_continuous_periods
from cohortline.operators.exposure import build_dose_evidence, derive_member_exposure
from cohortline.operators.skew import HOT_KEY_THRESHOLD_CONF, hot_keys
from cohortline.plans.steps import build_analysis_rows
from cohortline.sources import loading
from cohortline.sources.scratch import materialize
from tests.support import (
    arrow_table,
    assert_same_rows,
    day,
    expected,
    get_query_plan,
    sorted_rows,
    session_settings,
    write_parts,
    write_tables,
)


def get_shuffle_keys(df) -> set[str]:
    return {
        key
        for keys in re.findall(r"hashpartitioning\(.*", get_query_plan(df))
        for key in re.findall(r"(\w+)#", keys)
    }


@pytest.mark.parametrize("hot_rows", [100_000, 4])
def test_only_hot_members_are_also_shuffled_by_day(spark, awkward_dir, hot_rows):
    study = Study.over(spark, awkward_dir)
    cohort, followup = (
        spark.createDataFrame(expected(awkward_dir, n))
        for n in ("cohort_build", "followup_windows")
    )
    with session_settings(spark, {HOT_KEY_THRESHOLD_CONF: str(hot_rows)}):
        outputs = study.eligibility(), build_analysis_rows(study, cohort, followup)
    for df, name in zip(outputs, ("eligibility_flags", "outcome_analysis_set")):
        expected_table = expected(awkward_dir, name)
        assert_same_rows(df.select(expected_table.column_names), expected_table)
        assert (get_shuffle_keys(df) == {"member_id"}) == (hot_rows > 4)


def test_same_start_spans_merge_identically_with_or_without_preaggregation(
    spark, awkward_dir, as_at_scale
):
    spans = SourceTables(spark, awkward_dir)["enrollment"]
    spans = materialize(
        spans.union(spans.withColumn("enroll_end", spans["enroll_start"])), "spans"
    )
    for hot in ({}, hot_keys(spans, "member_id")):
        assert_same_rows(
            build_continuous_periods(spans, 0, hot=hot),
            build_continuous_periods(spans, 0),
        )


def test_first_cvx_code_is_correct_across_int32_and_int64_ranges(spark, table):
    codes = [-(2**63), -(2**31) - 1, -(2**31), 62, 2**31 - 1, 2**31, 2**63 - 1]
    doses = [(day("1969-12-31", n), code) for n in range(2) for code in codes]
    members = {
        f"{dose_a} {dose_b}": (dose_a, dose_b) for dose_a in doses for dose_b in doses
    }
    records = (
        {"member_id": m, "dose_date": date, "cvx_code": code}
        for m, dose_pair in members.items()
        for date, code in dose_pair
    )
    registry = table("vaccine_registry", *records)
    evidence = build_dose_evidence(
        registry, table("medical_claims"), table("pharmacy_claims"), HPV_PRODUCTS
    )
    cohort = registry.selectExpr(
        "member_id", "DATE '2011-01-01' AS index_date"
    ).distinct()
    first_codes = sorted_rows(
        derive_member_exposure(cohort, evidence, HPV_PRODUCTS),
        "member_id",
        "registry_first_cvx",
    )
    assert dict(first_codes) == {
        member: min(dose_pair)[1] for member, dose_pair in members.items()
    }


@pytest.mark.parametrize("statistics", [True, False])
def test_preview_prunes_keys_using_parquet_statistics(
    spark, tmp_path, store, monkeypatch, statistics
):
    data_dir = write_tables(tmp_path / "data")
    folder = Path(data_dir, "medical_claims.parquet")
    ids = [f"C{n:03d}" for n in range(300)]
    write_parts(folder)
    for i, keys in enumerate(
        [ids[:10], ids[10:120:2], [*ids[11:120:2], *ids[120:], None, ids[0]]]
    ):
        part = arrow_table("medical_claims", ({"claim_id": key} for key in keys))
        pq.write_table(part, folder / f"{i}.parquet", write_statistics=statistics)
    plans, original_write_csv = [], loading.write_csv

    def write_csv_spy(df, path):
        plans.append(get_query_plan(df))
        original_write_csv(df, path)

    monkeypatch.setattr(loading, "write_csv", write_csv_spy)
    loading.load_sources(SourceTables(spark, data_dir), store)
    smallest_keys = [(key,) for key in (None, ids[0], *ids[:48])]
    assert (
        sorted_rows(loading.read_preview(store, "medical_claims"), "claim_id")
        == smallest_keys
    )
    assert ("LessThanOrEqual(claim_id,C118)" in "".join(plans)) == statistics
