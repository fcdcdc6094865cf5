"""Assign consecutive global row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.session import get_shuffle_partitions
from cohortline.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> tuple[DataFrame, int]:
    """Sort `df` and number its rows consecutively from 1, returning the numbered DataFrame and the row count.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are collected,
    to compute per-partition offsets. The input partition ID breaks ties, so that a large group of duplicate
    rows is also split across partitions. A checkpoint keeps the range boundaries stable between the two passes.
    """
    sort_keys = [*order_by, F.col("_origin")]
    sorted_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*df.columns, F.monotonically_increasing_id().alias("_place"))
    )
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets, n_rows = [], 0
    for i in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{n_rows}L")
        n_rows += partition_sizes.get(i, 0)
    offset = F.expr(f"array({', '.join(offsets)})")[partition_id]
    position = F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    return (
        sorted_df.select((offset + position + 1).alias(output_column), *df.columns),
        n_rows,
    )
