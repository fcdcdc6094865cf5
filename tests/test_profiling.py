"""Compare sketch-based estimates with exact counts."""

from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from cohortline.operators import profiling
from cohortline.queries import feasibility
from cohortline.sources.schemas import SOURCE_SCHEMAS
from tests.support import index_by_key, expected, sorted_rows


def approx_count(count, rel_tol=0.05, abs_tol=1):
    return pytest.approx(count, abs=max(rel_tol * count, abs_tol))


def test_members_by_diagnosis(spark, data_dir):
    claims = pq.read_table(f"{data_dir}/medical_claims.parquet")
    members = defaultdict(list)
    for member, code, date in sorted_rows(claims, "member_id", "dx_code", "claim_date"):
        if code is not None and date is not None:
            members[code, str(date.year)].append(member)
            members[code, "all"].append(member)
    result = {
        row[:2]: row[2:]
        for row in sorted_rows(feasibility.approx_members_by_diagnosis(spark, data_dir))
    }
    assert result == {
        group: (len(ids), approx_count(len(set(ids)))) for group, ids in members.items()
    }


def test_source_overlap(spark, data_dir):
    labels = {
        "medical_claims": "medical",
        "pharmacy_claims": "pharmacy",
        "vaccine_registry": "registry",
    }
    services = expected(data_dir, "dated_services")
    members = defaultdict(set)
    for source, member, date in sorted_rows(
        services, "table_name", "member_id", "service_date"
    ):
        members[date.year, labels[source]].add(member)
    expected_counts = {}
    for year in range(2006, 2024):
        for first, second in combinations(labels.values(), 2):
            a, b = members[year, first], members[year, second]
            expected_counts[year, first, second] = tuple(
                approx_count(len(ids)) for ids in (a, b, a | b, a & b)
            )
    assert {
        row[:3]: row[3:]
        for row in sorted_rows(feasibility.approx_source_overlap(spark, data_dir))
    } == expected_counts


def test_source_profile(spark, data_dir):
    expected_stats = {}
    for name in SOURCE_SCHEMAS:
        for column, values in (
            pq.read_table(f"{data_dir}/{name}.parquet").to_pydict().items()
        ):
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            expected_stats[name, column] = (
                len(values),
                values.count(None),
                max_length,
                approx_count(len(set(values) - {None})),
            )
    assert {
        row[:2]: row[2:]
        for row in sorted_rows(feasibility.approx_source_profile(spark, data_dir))
    } == expected_stats


def test_estimates_stay_accurate_at_high_cardinality(spark):
    def make_services(name, start, end):
        return spark.range(start, end).selectExpr(
            f"'{name}' AS table_name",
            "string(id) AS member_id",
            "DATE '2020-05-05' AS service_date",
        )

    services = make_services("a", 0, 300_000).union(
        make_services("b", 200_000, 400_000)
    )
    (overlap,) = sorted_rows(
        profiling.estimate_source_overlap(services, {"a": "a", "b": "b"}, [2020])
    )
    assert overlap[3:] == tuple(
        approx_count(count, 0.03) for count in (300_000, 200_000, 400_000, 100_000)
    )
    claims = services.selectExpr(
        "member_id", "table_name AS dx_code", "service_date AS claim_date"
    )
    by_diagnosis = index_by_key(
        profiling.estimate_members_by_diagnosis(claims), "dx_code", "period"
    )
    assert by_diagnosis["a", "all"]["approx_members"] == approx_count(3e5)
    assert index_by_key(profiling.profile_columns(services), "column_name")[
        "member_id"
    ]["approx_distinct"] == approx_count(4e5, 0.03)


def test_rerun_replaces_feasibility_view(spark, awkward_dir, empty_dir):
    for folder in (awkward_dir, empty_dir):
        feasibility.feasibility_counts(spark, folder)
    assert set(
        sorted_rows(spark.table("feasibility_counts"), "n_members", "pct_of_total")
    ) == {(0, None)}
