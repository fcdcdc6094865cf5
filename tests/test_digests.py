"""Tests for diffing tables with digest (hash) trees."""

import re
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortline.operators.digests import DigestTree, find_differing_rows
from cohortline.queries.study import source_copy_audit
from cohortline.sources.schemas import SOURCE_SCHEMAS
from tests.members import with_values, claim, resolve_date
from tests.support import index_by_key, get_query_plan, sorted_rows, write_parts


def make_range_df(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "if(id % 3 = 0, 0, id) AS node", "string(nullif(id % 3, 0)) AS `a.b`"
    )


def assert_equals_except_all(before, after, depth=4):
    diff_rows = find_differing_rows(
        before, after, [DigestTree.of(df, depth) for df in (before, after)]
    ).collect()
    for left, right, sign in [(before, after, 1), (after, before, -1)]:
        extra_counts = +Counter(
            {repr(row[:-2]): sign * (row.n_before - row.n_after) for row in diff_rows}
        )
        assert extra_counts == Counter(
            repr(tuple(row)) for row in left.exceptAll(right).collect()
        )


@pytest.mark.parametrize("depth", [1, 5])
def test_diff_matches_except_all_in_both_directions_with_duplicates(spark, depth):
    after = (
        make_range_df(spark, 10, 5000)
        .union(make_range_df(spark, 40, 50))
        .union(make_range_df(spark, 40, 50))
    )
    assert_equals_except_all(make_range_df(spark, 0, 4990), after, depth=depth)


def test_diff_distinguishes_values_prone_to_hash_collisions(spark):
    schema = "a string, b string, c array<int>, d double"
    before = [
        (None, "x", [], 1.0),
        ("ab", "", [], 1.0),
        ("", "", [1, None], 1.0),
        ("", "", None, 1.0),
    ]
    after = [
        ("x", None, [], 1.0),
        ("a", "b", [], 1.0),
        ("", "", [None, 1], 1.0),
        ("", "", [], 1.0),
    ]
    unchanged = [(None, None, None, None), ("", "", [], float("nan"))]
    assert_equals_except_all(
        *(spark.createDataFrame(rows + unchanged, schema) for rows in (before, after))
    )


def test_only_rows_in_mismatched_leaves_are_shuffled(spark, as_at_scale):
    before, after = (spark.range(start, 400_000) for start in (0, 20))
    diff_tree = (DigestTree.of(after) - DigestTree.of(before)).stored()
    assert (
        diff_tree.leaves.count() == 20
        and 20 <= diff_tree.rows_below(before).count() < 200
    )
    plan = get_query_plan(find_differing_rows(before, after)).split("\n\n")[0]
    assert re.findall(r"\bExchange|\w+Join", plan) == [
        "Exchange",
        "BroadcastHashJoin",
        "BroadcastHashJoin",
    ]


def test_tree_keyed_by_day_confines_differences_to_one_leaf(spark):
    before = spark.range(100_000).selectExpr("id", "id % 20 AS day")
    after = before.filter("day <> 7 OR id % 3 = 0")
    old_tree, new_tree = (
        DigestTree.of(df, depth=3, by=["day"]) for df in (before, after)
    )
    assert sorted_rows(
        (new_tree - old_tree).rows_below(before).groupBy("day").count()
    ) == [(7, 5000)]
    assert (
        find_differing_rows(before, after, (old_tree, new_tree)).count()
        == before.count() - after.count()
    )


def test_identical_tables_are_not_rescanned(spark):
    df = make_range_df(spark, 0, 1000)
    diff_df = find_differing_rows(df, df.repartition(7).select("`a.b`", "node"))
    assert diff_df.isEmpty() and "Range" not in get_query_plan(diff_df)


def test_tree_addition_and_subtraction_match_row_inserts_and_deletes(spark):
    old, added, removed, new = (
        DigestTree.of(make_range_df(spark, *ids))
        for ids in [(0, 900), (900, 950), (0, 30), (30, 950)]
    )
    assert sorted_rows((old + added - removed).leaves) == sorted_rows(new.leaves)
    shallow = DigestTree.of(make_range_df(spark, 30, 950).repartition(3), depth=1)
    assert sorted_rows(new.level(1)) == sorted_rows(shallow.leaves)
    assert (
        shallow.root() == new.root() != old.root()
        and new.root()[0] == 920
        and (new - new).root() == (0, "0" * 16)
    )
    with pytest.raises(ValueError, match="one depth"):
        new - shallow


def test_audit_ignores_file_layout_and_row_order_but_detects_replaced_row(
    spark, awkward_dir, tmp_path, store
):
    first = index_by_key(
        source_copy_audit(spark, awkward_dir, store.folder), "table_name"
    )
    assert first.keys() == SOURCE_SCHEMAS.keys()
    assert all(
        row["digest_before"] == row["digest_after"] and row["n_lost"] == 0
        for row in first.values()
    )
    folder = shutil.copytree(awkward_dir, tmp_path / "later")
    claims, members = (
        pq.read_table(folder / f"{name}.parquet")
        for name in ("medical_claims", "member_demographics")
    )
    write_parts(folder / "medical_claims.parquet", claims[100:][::-1], claims[:100])
    write_parts(
        folder / "member_demographics.parquet",
        pa.concat_tables([members[1:], members[-2:]]),
    )
    second = index_by_key(
        source_copy_audit(spark, str(folder), store.folder), "table_name"
    )
    assert [name for name in first if first[name] != second[name]] == [
        "member_demographics"
    ]
    assert list(second["member_demographics"].values())[1:5] == [
        len(members),
        len(members) + 1,
        1,
        2,
    ]


def test_snapshot_diff_reports_claims_changed_by_delivery(result):
    duplicated = with_values(claim(1, "A"), claim_id="twice")
    restated = with_values(claim(2, "B"), claim_id="restated")
    lines = ["twice,M,2011-01-02,,A,,", "restated,M,2011-01-03,,C,,"]
    delivered = [("claim_extract_lines", {"raw_line": line}) for line in lines]
    assert result(
        "claims_snapshot_diff",
        M=[duplicated, duplicated, restated, claim(3), *delivered],
    ) == [
        ("restated", "M", resolve_date(2), None, "B", None, None, 1, 0),
        ("restated", "M", resolve_date(2), None, "C", None, None, 0, 1),
        ("twice", "M", resolve_date(1), None, "A", None, None, 2, 1),
    ]
