"""Cluster a table by key hash, so that point lookups can skip most of the data.

Rows are sorted by the hash bucket of their key, which is stored as a column. Filters on that column are pushed
down, letting Parquet skip row groups that contain none of the requested buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_COLUMN = "key_bucket"

# Min/max statistics prune few row groups when many buckets are requested; a Bloom filter tests each bucket.
WRITE_OPTIONS = {
    f"parquet.bloom.filter.enabled#{BUCKET_COLUMN}": "true",
    f"parquet.bloom.filter.candidates.number#{BUCKET_COLUMN}": "8",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": "262144",
}

_NUM_BUCKETS = 1 << 18


def bucket_expr(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes keys of any type to a bucket. There are few enough buckets to collect."""
    return (
        f"pmod(hash({', '.join(f'string(`{key}`)' for key in keys)}), {_NUM_BUCKETS})"
    )


def is_in_buckets(bucket_sql: str, buckets: Iterable[int]) -> Column:
    """Return a predicate that tests whether the SQL expression `bucket_sql` is in `buckets`."""
    return F.expr(f"{bucket_sql} IN ({', '.join(map(str, buckets)) or -1})")


def cluster_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the bucket column, then rebalance and sort by it for writing. Spark splits skewed buckets across tasks."""
    return (
        df.withColumn(BUCKET_COLUMN, F.expr(bucket_expr(keys)))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )


def build_bucket_filter(batch_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a filter for a clustered table that keeps a superset of the rows whose keys appear in `batch_df`."""
    buckets = batch_df.selectExpr(bucket_expr(keys)).distinct().toArrow()[0].to_pylist()
    return (
        is_in_buckets(BUCKET_COLUMN, buckets)
        if len(buckets) < _NUM_BUCKETS // 16
        else F.lit(True)
    )
