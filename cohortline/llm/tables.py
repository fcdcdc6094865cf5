"""Readers for the corpus tables, and fold assignment for train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.sources import files

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. The table can be a single file or a directory of files."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it if it fits in a single Parquet row group, which a scan cannot split."""
    docs = read_table(spark, data_dir, "documents")
    path = files.join(data_dir, "documents.parquet")
    size_bytes = files.size_in_bytes(spark, path) if files.is_file(spark, path) else 0
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        docs.repartition(n_partitions)
        if n_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else docs
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
