"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.session import get_shuffle_partitions
from cohortline.sources.key_buckets import bucket_expr, is_in_buckets

# Session config: keys with roughly this many rows or more are salted across multiple tasks.
HOT_KEY_THRESHOLD_CONF = "spark.cohortline.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000

_SAMPLED_ROWS_AT_THRESHOLD = 50
_SALTS_PER_THRESHOLD = 8
_MIN_SALTS = 64
_MAX_SALTS_PER_PARTITION = 16

# Maps each key bucket that contains a hot key to its salt count. Tracking buckets instead of keys bounds the
# size regardless of how many keys are hot; the few non-hot keys in those buckets are salted too.
HotKeys = Mapping[int, int]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Detect values of `key`, including null, that are too frequent for a single task.

    Frequencies are estimated from a sample of the key column. The estimate only affects partitioning: an
    undetected hot key is still joined correctly.
    """
    sample_fraction = min(
        1.0, _SAMPLED_ROWS_AT_THRESHOLD / get_hot_key_threshold(rows.sparkSession)
    )
    return select_hot_keys(
        rows.select(key).sample(sample_fraction, seed=0).groupBy(key).count(),
        sample_fraction,
    )


def select_hot_keys(key_counts: DataFrame, sample_fraction: float = 1.0) -> HotKeys:
    """Select hot keys from (key, `count`) rows computed over `sample_fraction` of a table.

    The salt count is roughly proportional to a key's row count, with a cap based on the number of shuffle
    partitions and a floor high enough for hash collisions between salts to even out.
    """
    threshold = get_hot_key_threshold(key_counts.sparkSession) * sample_fraction
    max_salts = _MAX_SALTS_PER_PARTITION * get_shuffle_partitions(
        key_counts.sparkSession
    )
    hot_buckets = (
        key_counts.filter(F.col("count") >= threshold)
        .groupBy(F.expr(bucket_expr(key_counts.columns[:1])))
        .max("count")
    )
    salt_exponents = {
        bucket: math.ceil(math.log2(_SALTS_PER_THRESHOLD * n / threshold))
        for bucket, n in hot_buckets.collect()
    }
    return {
        bucket: min(max(2**exponent, _MIN_SALTS), max_salts)
        for bucket, exponent in salt_exponents.items()
    }


def is_hot_key(key: str, hot: HotKeys) -> Column:
    """Return a non-null boolean column indicating whether the row's `key` is treated as hot."""
    return is_in_buckets(bucket_expr([key]), hot) if hot else F.lit(False)


def preaggregate_hot_keys(
    rows: DataFrame,
    key: str,
    hot: HotKeys | None,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pre-aggregate hot-key rows, or all rows if `hot` is None. `aggregate_fn` must preserve the columns.

    Other keys have so few rows that aggregating them would add a shuffle for almost no benefit.
    """
    if hot is None:
        return aggregate_fn(rows)
    return (
        rows.filter(~is_hot_key(key, hot)).unionByName(
            aggregate_fn(rows.filter(is_hot_key(key, hot)))
        )
        if hot
        else rows
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    matching: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` with few rows per key, with the same result as a regular join.

    Hot-key rows are salted with a hash of their values and source partition ID. This spreads even duplicate
    rows and, unlike a random salt, is deterministic across task retries.
    Only the lookup's hot-key rows are replicated. Prune `rows` to the required columns before calling.

    Args:
        on: Equi-join keys. Only the first is checked for skew.
        how: inner, left, left_semi or left_anti.
        matching: An additional join condition, such as a date range.
        hot: Hot values of the first join key. If omitted they are detected, which evaluates `rows`, so
            pass the underlying table's hot keys when `rows` is more than a simple scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the lookup's repeated rows")
    join_keys = list(on)
    hot = hot_keys(rows, join_keys[0]) if hot is None else hot
    if hot:
        n_salts = _salt_count(join_keys[0], hot)
        rows = rows.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *rows.columns), n_salts)
        )
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        join_keys.append("_salt")
    lookup_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        F.expr(f"`{key}` = `{alias}`") for key, alias in lookup_aliases.items()
    ]
    if matching is not None:
        conditions.append(matching)
    return rows.join(lookup.withColumnsRenamed(lookup_aliases), conditions, how).drop(
        "_salt", *lookup_aliases.values()
    )


def _salt_count(key: str, hot: HotKeys) -> Column:
    when_clauses = (
        F.when(
            is_in_buckets(
                bucket_expr([key]), (bucket for bucket in hot if hot[bucket] == n_salts)
            ),
            n_salts,
        )
        for n_salts in sorted(set(hot.values()))
    )
    return F.coalesce(*when_clauses, F.lit(1))
