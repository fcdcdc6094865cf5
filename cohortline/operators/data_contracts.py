"""Validate the source tables against their primary keys, foreign keys and row-level rules."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import create_small_dataframe, union_by_name
from cohortline.operators.skew import select_hot_keys, salted_join
from cohortline.session import run_concurrently
from cohortline.sources.rules import FEEDS, FOREIGN_KEYS, MASTER_TABLES, ROW_RULES
from cohortline.sources.schemas import (
    SOURCE_SCHEMAS,
    get_content_columns,
    get_key_column,
)
from cohortline.sources.scratch import materialize
from cohortline.sources.tables import SourceTables

_CHECK_KEY_COLUMNS = ("table_name", "rule", "column_name")
_ALL_ROWS = "all_rows"


@dataclass(frozen=True)
class _Check:
    """A check that counts the rows matching the SQL predicate `counted`, grouped by `value`."""

    table_name: str
    rule: str
    column_name: str
    counted: str = "true"
    value: str = "NULL"


def _build_table_checks(table: str) -> list[_Check]:
    key = get_key_column(table)
    return [
        _Check(table, _ALL_ROWS, key),
        _Check(table, "primary_key", key, value=key),
        *(
            _Check(table, "foreign_key", name, f"{name} IS NOT NULL", name)
            for name in FOREIGN_KEYS.get(table, ())
        ),
        *(
            _Check(table, rule.kind, rule.column, f"NOT ({rule.condition})")
            for rule in ROW_RULES[table]
        ),
    ]


def evaluate_checks(
    sources: SourceTables, tables: Iterable[str], rules: Collection[str] | None = None
) -> DataFrame:
    """Evaluate the checks for the given `rules` (default: all) with one scan per table and one shared shuffle.

    Returns `table_name`, `rule`, `column_name` and a row `count`: per duplicated `value` for primary keys, per `value`
    for foreign keys (flagged `orphan` if missing from the master table), and in total for other rules.
    Rows are aggregated before the join to the master tables, so a hot key cannot skew that join.
    """
    checks = [
        check
        for table in tables
        for check in _build_table_checks(table)
        if rules is None or check.rule in rules
    ]

    def apply_checks(table: str) -> DataFrame:
        table_checks = {
            idx: check for idx, check in enumerate(checks) if check.table_name == table
        }
        stack_args = ", ".join(
            f"{idx}, {check.counted}, string({check.value})"
            for idx, check in table_checks.items()
        )
        return (
            sources[table]
            .selectExpr(
                f"stack({len(table_checks)}, {stack_args}) AS (number, counted, value)"
            )
            .filter("counted")
        )

    label_cols = {
        name: F.expr(
            f"array({', '.join(repr(getattr(c, name)) for c in checks)})[number]"
        )
        for name in _CHECK_KEY_COLUMNS
    }
    master_keys = union_by_name(
        sources[master].selectExpr(
            f"'{column}' AS column_name", f"{column} AS value", "true AS listed"
        )
        for column, master in MASTER_TABLES.items()
    )
    return (
        union_by_name(
            map(apply_checks, dict.fromkeys(check.table_name for check in checks))
        )
        .groupBy("number", "value")
        .count()
        .withColumns(label_cols)
        .filter("rule <> 'primary_key' OR count > 1")
        .join(master_keys, ["column_name", "value"], "left")
        .selectExpr(
            *_CHECK_KEY_COLUMNS,
            "value",
            "count",
            "rule = 'foreign_key' AND listed IS NULL AS orphan",
        )
    )


def build_violation_report(sources: SourceTables) -> DataFrame:
    """Return one row per table, rule and column, with the table's `n_rows` and the rule's `n_violations`."""
    check_records = (
        asdict(check)
        for table in SOURCE_SCHEMAS
        for check in _build_table_checks(table)
    )
    all_checks = create_small_dataframe(
        sources.spark,
        check_records,
        ", ".join(f"{name} string" for name in _CHECK_KEY_COLUMNS),
    )
    violations_expr = (
        "if(rule = 'foreign_key' AND NOT orphan, 0, count - int(rule = 'primary_key'))"
    )
    row_count_expr = (
        f"max(if(rule = '{_ALL_ROWS}', n, 0)) OVER (PARTITION BY table_name)"
    )
    return (
        union_by_name([evaluate_checks(sources, SOURCE_SCHEMAS), all_checks])
        .groupBy(*_CHECK_KEY_COLUMNS)
        .agg(F.expr(f"coalesce(sum({violations_expr}), 0) AS n"))
        .selectExpr(
            *_CHECK_KEY_COLUMNS, f"{row_count_expr} AS n_rows", "n AS n_violations"
        )
        .filter(F.col("rule") != _ALL_ROWS)
    )


def find_orphan_ids(sources: SourceTables) -> DataFrame:
    """Return each feed's member and provider ids that are missing from the master tables, with row counts."""
    orphans = evaluate_checks(sources, FEEDS, ["foreign_key"]).filter("orphan")
    return orphans.selectExpr(
        "table_name", "column_name", "value AS missing_id", "count AS n_rows"
    )


def _filter_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key hash occurs more than once.

    Duplicate keys are rare, so prefiltering on the key hash avoids a full comparison for most rows.
    """
    hashed = df.withColumn("key_hash", F.xxhash64(key))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter("count > 1"), "repeated-keys"
    )
    candidates = salted_join(
        hashed,
        duplicate_hashes.drop("count"),
        ["key_hash"],
        "left_semi",
        hot=select_hot_keys(duplicate_hashes),
    )
    return candidates.drop("key_hash")


def find_duplicate_keys(sources: SourceTables) -> DataFrame:
    """Return each feed's duplicate keys, flagged `conflicting` if their rows differ in content."""

    def count_rows_per_version(feed: str) -> DataFrame:
        key = get_key_column(feed)
        content_cols = get_content_columns(feed)
        candidates = _filter_duplicate_candidates(
            sources[feed].select(content_cols), key
        )
        return (
            candidates.groupBy(content_cols)
            .count()
            .selectExpr(f"'{feed}' AS table_name", f"{key} AS key_value", "count")
        )

    return (
        union_by_name(
            run_concurrently(
                sources.spark,
                *(partial(count_rows_per_version, feed) for feed in FEEDS),
            )
        )
        .groupBy("table_name", "key_value")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_versions"))
        .filter("n_rows > 1")
        .selectExpr("*", "n_versions > 1 AS conflicting")
    )
