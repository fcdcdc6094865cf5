"""Tests for the query plan and data skew properties that jobs need in order to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from cohortline import SourceTables, Study
from cohortline.operators.consistency import find_services_outside_coverage
from cohortline.operators.numbering import number_rows
from cohortline.operators.skew import select_hot_keys, hot_keys, is_hot_key, salted_join
from cohortline.queries.data_quality import contract_quarantine
from cohortline.sources import tables
from tests.support import (
    day,
    get_query_plan,
    sorted_rows,
    session_settings,
    write_tables,
)

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return 600,000 rows, of which a third share one hot key and another third have a null key."""
    return spark.range(0, 600_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_analysis_set_scans_each_source_once_with_pushdown_and_column_pruning(
    spark, awkward_dir
):
    plan = get_query_plan(Study.over(spark, awkward_dir).analysis_set())
    scans = re.findall(
        r"(\w+)\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)", plan
    )
    by_table = {name: (filters, columns) for name, filters, columns in scans}
    assert len(scans) == len(by_table) == 6
    filters, columns = by_table["medical_claims"]
    assert "In(dx_code" in filters and "In(proc_code" in filters
    assert (
        columns
        == "struct<member_id:string,claim_date:date,dx_code:string,proc_code:string>"
    )
    assert "In(ndc" in by_table["pharmacy_claims"][0]
    assert "sex,F" in by_table["member_demographics"][0]
    assert not re.search("SortAggregate|ObjectHashAggregate|Python", plan)


def test_salted_join_spreads_hot_keys_across_partitions(spark, skewed):
    lookup = spark.range(1000).selectExpr("id AS key", "id AS value")
    hot = hot_keys(skewed, "key")
    assert len(hot) == 2 and {(0,), (None,)} <= set(
        sorted_rows(skewed.filter(is_hot_key("key", hot)).distinct())
    )
    with session_settings(spark, FIXED_PARTITIONS):
        assert max_partition_share(skewed.join(lookup, "key", "left")) > 0.33
        assert max_partition_share(salted_join(skewed, lookup, ["key"], "left")) < 0.13


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(0, 60, numPartitions=5).selectExpr(
        "nullif(id % 6, 5) AS key", "id"
    )
    lookup = spark.range(9).selectExpr("nullif(id % 4, 3) AS key", "id * 5 AS bound")
    unsalted = df.join(
        lookup.toDF("other", "bound"), F.expr("key = other AND id > bound"), how
    ).drop("other")
    hot = select_hot_keys(
        spark.sql(
            "VALUES (0, 9000000), (4, 200000), (NULL, 200000) AS counts(key, count)"
        )
    )
    salted = salted_join(
        df, lookup, ["key"], how, matching=F.expr("id > bound"), hot=hot
    )
    assert sorted(hot.values()) == [64, 64, 128] and sorted_rows(salted) == sorted_rows(
        unsalted
    )


@pytest.mark.usefixtures("as_at_scale")
def test_handles_1500_hot_keys(spark, tmp_path):
    claims = [
        {"claim_id": f"C{n % 1500}", "claim_date": day("2020-01-01")}
        for n in range(15_000)
    ]
    folder = write_tables(
        tmp_path, medical_claims=claims, member_demographics=[{"member_id": "M1"}]
    )
    claims_df = SourceTables(spark, folder)["medical_claims"]
    assert claims_df.filter(
        ~is_hot_key("claim_id", hot_keys(claims_df, "claim_id"))
    ).isEmpty()
    assert sorted_rows(contract_quarantine(spark, folder), "verdict", "n_rows") == [
        ("accepted", 1500),
        ("repeat", 13_500),
    ]


def test_coverage_check_handles_hot_member_with_1000_periods(spark, table):
    """The member is covered every third day and billed daily, from before the first period to after the last."""
    spans = (
        {"enroll_start": day("2010-01-01", n), "enroll_end": day("2010-01-01", n)}
        for n in range(0, 3000, 3)
    )
    services = spark.range(300_000).selectExpr(
        "'M1' AS member_id", "DATE '2009-12-31' + int(id % 3000) AS service_date"
    )
    uncovered = find_services_outside_coverage(services, table("enrollment", *spans))
    assert sorted_rows(
        uncovered.groupBy("placement", "days_from_coverage").count()
    ) == [
        ("after_last", 1, 100),
        ("before_first", 1, 100),
        ("in_gap", 1, 199_800),
    ]


def test_number_rows_spreads_duplicate_keys_across_partitions(spark, skewed):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered, total = number_rows(skewed, [F.asc_nulls_last("key")], "n")
    assert max_partition_share(numbered) < 0.13
    rows = numbered.toArrow().sort_by("n")
    assert rows["n"].to_pylist() == list(range(1, total + 1))
    assert (
        rows["key"].to_pylist()
        == [0] * 200_000 + list(range(1, 600_000, 3)) + [None] * 200_000
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, awkward_dir, monkeypatch):
    sources = SourceTables(spark, awkward_dir)
    with session_settings(spark, FIXED_PARTITIONS):
        assert "Broadcast" in get_query_plan(
            sources["medical_claims"].join(sources.lookup("provider"), "provider_id")
        )
        monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 10)
        assert "Broadcast" not in get_query_plan(
            sources["medical_claims"].join(sources.lookup("provider"), "provider_id")
        )
