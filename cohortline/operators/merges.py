"""Merge incremental batches of upserts and deletes into a table, and diff table versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import prepend_labels, union_by_name
from cohortline.operators.sieve import separate
from cohortline.operators.skew import HotKeys, salted_join
from cohortline.sources.schemas import CLAIM_COLUMNS, REGISTRY_COLUMNS

_IS_VALID_CHANGE_TYPE = "coalesce(change_type IN ('upsert', 'delete'), false)"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` per key. Partial aggregation reduces the data before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys` and rows that definitely do not, without shuffling either.

    `keys` has a subset of the columns of `df`, with the same types. Rows with the same key go to the same output.
    Follow this with an inner or left join: Spark pushes a semi or anti join below the split and shuffles all rows.
    """
    key_hash = F.xxhash64(*(f"`{name}`" for name in keys.columns))
    return separate(df, key_hash, keys.select(key_hash.alias("digest")))


def get_latest_claim_lines(batch: DataFrame) -> DataFrame:
    """Deduplicate a batch by `claim_id`, keeping the last line of each claim and its `line_id`."""
    return get_latest_per_key(
        batch.select(*CLAIM_COLUMNS, "line_id"), ["claim_id"], ["line_id"]
    )


def upsert_claims(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` claims into `existing`. An incoming claim replaces all existing rows with its `claim_id`."""
    unchanged = salted_join(
        existing, incoming.select("claim_id"), ["claim_id"], "left_anti"
    )
    return unchanged.union(incoming.select(unchanged.columns))


def with_upsert_action(
    incoming: DataFrame, existing: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add an `origin` column marking each incoming claim as 'updated' or 'inserted'. Reads `incoming` three times."""
    incoming_ids = incoming.select("claim_id")
    candidates, _ = split_by_candidate_keys(existing.select("claim_id"), incoming_ids)
    matched_ids = salted_join(
        candidates, incoming_ids.hint("merge"), ["claim_id"], hot=hot
    ).distinct()
    return incoming.join(
        matched_ids.selectExpr("*", "'updated' AS origin"), "claim_id", "left"
    ).fillna({"origin": "inserted"})


def filter_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections whose `change_type` is not exactly 'upsert' or 'delete'."""
    return corrections.filter(f"NOT {_IS_VALID_CHANGE_TYPE}")


def corrections_in_force(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each registry record, breaking ties by highest `correction_id`."""
    valid_corrections = corrections.filter(_IS_VALID_CHANGE_TYPE).select(
        *REGISTRY_COLUMNS, "correction_id", "change_type", "issued_at"
    )
    return get_latest_per_key(
        valid_corrections, ["registry_id"], ["issued_at", "correction_id"]
    )


def apply_corrections(registry: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the registry. Upserted rows carry their `correction_id`."""
    columns = [
        name
        for name in (*REGISTRY_COLUMNS, "correction_id")
        if name in registry.columns
    ]
    unchanged = salted_join(
        registry.select(*columns),
        latest_corrections.select("registry_id"),
        ["registry_id"],
        "left_anti",
    )
    return union_by_name(
        [
            unchanged,
            latest_corrections.filter("change_type = 'upsert'").select(
                *REGISTRY_COLUMNS, "correction_id"
            ),
        ]
    )


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count differs between two table versions, with `n_before` and `n_after`.

    The comparison is null-safe and ignores row order, so equal tables give an empty result.
    """
    columns = [f"`{name}`" for name in before.columns]
    return (
        union_by_name(
            [
                prepend_labels(before, _later=False),
                prepend_labels(after.select(columns), _later=True),
            ]
        )
        .groupBy(columns)
        .agg(
            F.expr("count_if(NOT _later) AS n_before"),
            F.expr("count_if(_later) AS n_after"),
        )
        .filter("n_before <> n_after")
    )


def find_changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the added, removed and changed rows by unique `key`, with `change_kind` and the new values."""
    values_struct = (
        f"struct({', '.join(name for name in before.columns if name != key)})"
    )
    return (
        before.selectExpr(key, f"{values_struct} AS old")
        .join(after.selectExpr(key, f"{values_struct} AS new"), key, "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            key,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            "new.*",
        )
    )
