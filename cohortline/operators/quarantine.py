"""Row-level validation: every row of a feed gets a verdict, so invalid rows are quarantined rather than dropped."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.reshape import union_by_name
from cohortline.operators.data_contracts import evaluate_checks
from cohortline.operators.skew import (
    HotKeys,
    select_hot_keys,
    get_hot_key_threshold,
    is_hot_key,
    salted_join,
)
from cohortline.session import get_shuffle_partitions
from cohortline.sources.rules import FEEDS, FOREIGN_KEYS, ROW_RULES, RULE_KINDS, RowRule
from cohortline.sources.schemas import (
    ARRIVAL_COLUMN,
    get_content_columns,
    get_key_column,
)
from cohortline.sources.scratch import materialize
from cohortline.sources.tables import SourceTables

ACCEPTED = "accepted"


def find_ids_for_validation(sources: SourceTables) -> DataFrame:
    """Materialize the `evaluate_checks` rows that validation needs: duplicate keys, orphan foreign keys and hot keys."""
    key_checks = evaluate_checks(sources, FEEDS, ["primary_key", "foreign_key"])
    predicate = f"rule = 'primary_key' OR orphan OR count >= {get_hot_key_threshold(sources.spark)}"
    return materialize(key_checks.filter(predicate), "notable-ids")


def with_validation_verdict(
    rows: DataFrame, feed: str, validation_ids: DataFrame
) -> DataFrame:
    """Return every row of `feed`, unchanged, with the first `verdict` that applies to it.

    In order of precedence: the kind of rule it violates; 'repeat' if a row with the same content arrived earlier;
    'key_conflict' if another remaining row has the same key; otherwise 'accepted'. Accepted keys are unique.
    `validation_ids` is the result of `find_ids_for_validation`. It is usually far smaller than the master tables,
    so joining to it rarely shuffles the feed. The feed is scanned twice: for duplicate keys and for unique keys.
    """
    key = get_key_column(feed)

    def select_ids(rule: str, column: str) -> DataFrame:
        matching_ids = validation_ids.filter(
            f"table_name = '{feed}' AND rule = '{rule}' AND column_name = '{column}'"
        )
        return matching_ids.selectExpr(f"value AS {column}", "count", "orphan")

    references = {
        column: select_ids("foreign_key", column) for column in FOREIGN_KEYS[feed]
    }
    hot_foreign_keys = {
        column: select_hot_keys(key_counts) for column, key_counts in references.items()
    }
    mark_violations = partial(
        _mark_rule_violations, feed=feed, references=references, hot=hot_foreign_keys
    )
    duplicate_keys = select_ids("primary_key", key)
    hot = select_hot_keys(duplicate_keys)
    unique_key_rows = salted_join(
        rows, duplicate_keys.select(key), [key], "left_anti", hot=hot
    )
    duplicate_key_rows = salted_join(
        rows, duplicate_keys.select(key), [key], "left_semi", hot=hot
    )
    if hot:
        duplicate_key_rows = materialize(duplicate_key_rows, "repeated-rows")
    marked_dfs = [
        mark_violations(unique_key_rows),
        _mark_duplicates_for_regular_keys(
            mark_violations(duplicate_key_rows.filter(~is_hot_key(key, hot))), feed
        ),
    ]
    if hot:
        hot_key_rows = duplicate_key_rows.filter(is_hot_key(key, hot)).withColumn(
            "origin", F.spark_partition_id()
        )
        row_counts = hot_key_rows.groupBy(hot_key_rows.columns).agg(
            F.expr("count(*) AS copies")
        )
        marked_dfs.append(
            _mark_duplicates_for_hot_keys(mark_violations(row_counts), feed, hot)
        )
    return union_by_name(marked_dfs).selectExpr(
        *rows.columns,
        f"coalesce(verdict, if(n_left > 1, 'key_conflict', '{ACCEPTED}')) AS verdict",
    )


def _mark_rule_violations(
    rows: DataFrame,
    feed: str,
    references: Mapping[str, DataFrame],
    hot: Mapping[str, HotKeys],
) -> DataFrame:
    marked, rules = rows, list(ROW_RULES[feed])
    for column, key_counts in references.items():
        orphan_keys = key_counts.filter("orphan").selectExpr(
            column, f"true AS unknown_{column}"
        )
        marked = salted_join(marked, orphan_keys, [column], "left", hot=hot[column])
        rules.append(RowRule("foreign_key", column, f"unknown_{column} IS NULL"))
    rules.sort(key=lambda rule: RULE_KINDS.index(rule.kind))
    when_clauses = " ".join(
        f"WHEN NOT ({rule.condition}) THEN '{rule.kind}'" for rule in rules
    )
    return marked.selectExpr(*rows.columns, f"CASE {when_clauses} END AS verdict")


def _mark_duplicates(rows: DataFrame, feed: str, *partition_columns: str) -> DataFrame:
    order_column = (
        ARRIVAL_COLUMN if ARRIVAL_COLUMN in rows.columns else get_key_column(feed)
    )
    content_window = Window.partitionBy(
        *get_content_columns(feed), *partition_columns
    ).orderBy(F.asc_nulls_last(order_column))
    duplicate_verdict = F.when(F.row_number().over(content_window) > 1, "repeat")
    return rows.withColumn("verdict", F.coalesce("verdict", duplicate_verdict))


def _mark_duplicates_for_regular_keys(rows: DataFrame, feed: str) -> DataFrame:
    """Mark duplicates and count the remaining rows per key, using a single shuffle by key."""
    key = get_key_column(feed)
    n_remaining = F.expr("count_if(verdict IS NULL)").over(Window.partitionBy(key))
    return _mark_duplicates(rows.repartition(key), feed).withColumn(
        "n_left", n_remaining
    )


def _mark_duplicates_for_hot_keys(
    row_counts: DataFrame, feed: str, hot: HotKeys
) -> DataFrame:
    """Mark duplicates and count the remaining rows per key, for keys too skewed for a single task.

    `row_counts` holds the number of `copies` of each row per `origin` partition. Duplicates are marked within
    each partition first, then across partitions among the remaining rows. The copies are exploded back into
    individual rows only at the end.
    """
    key = get_key_column(feed)
    locally_marked = _mark_duplicates(row_counts, feed, "origin")
    globally_marked = _mark_duplicates(
        locally_marked.selectExpr("*", "if(verdict IS NULL, -1, origin) AS heat"),
        feed,
        "heat",
    )
    marked = materialize(globally_marked.drop("heat"), "hot-keys")
    remaining_counts = marked.groupBy(key).agg(
        F.expr("count_if(verdict IS NULL) AS n_left")
    )
    return (
        salted_join(marked, remaining_counts, [key], hot=hot)
        .repartition(get_shuffle_partitions(row_counts.sparkSession), *marked.columns)
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .withColumn(
            "verdict", F.expr("coalesce(verdict, if(copy > 1, 'repeat', NULL))")
        )
    )
