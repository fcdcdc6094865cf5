"""Parquet sinks with exactly-once semantics for micro-batches.

Each micro-batch writes one folder, named by its batch ID. Replays after a failure are idempotent: a batch reads
only earlier folders and overwrites its own. Readers see only committed batches.

Compaction is tiered: every 10th batch compacts the previous nine, every 100th the previous 99, and so on. A row
is therefore rewritten once per tier, and a reader opens at most nine folders per tier. The first batch, usually
the bulk of the table, is never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.reshape import create_small_dataframe, union_by_name
from cohortline.sources import files
from cohortline.sources.key_buckets import (
    BUCKET_COLUMN,
    WRITE_OPTIONS,
    cluster_by_bucket,
    build_bucket_filter,
)


@dataclass(frozen=True)
class _MicroBatchTable:
    """Base class for tables bucketed by `keys`, so that reads can be pruned to the buckets a batch touches."""

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    batches_per_merge: int = 10

    def _write(self, df: DataFrame, batch_id: int) -> None:
        writer = cluster_by_bucket(df.drop("batch"), self.keys).write.options(
            **WRITE_OPTIONS
        )
        writer.parquet(self._path(batch_id), mode="overwrite")

    def _path(self, batch_id: int) -> str:
        return files.join(self.folder, f"batch={batch_id}")

    def _first_held(self, batch_id: int) -> int:
        """Return the ID of the earliest batch whose rows are stored in this batch's folder."""
        span = 1
        while batch_id and batch_id % (span * self.batches_per_merge) == 0:
            span *= self.batches_per_merge
        return batch_id - span + 1

    def _in_force(self, before: int | None) -> list[int]:
        """Return the committed batch IDs not superseded by compaction, in order. Only the latest can be uncommitted."""
        names = files.list_dir(self.spark, self.folder)
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        if batch_ids and not files.is_committed(self.spark, self._path(batch_ids[-1])):
            batch_ids.pop()
        active_ids = []
        for batch_id in reversed(batch_ids):
            if before is None or batch_id < before:
                active_ids.insert(0, batch_id)
                before = self._first_held(batch_id)
        return active_ids

    def _taken_in_by(self, batch_id: int) -> list[int]:
        return [
            earlier_id
            for earlier_id in self._in_force(batch_id)
            if earlier_id >= self._first_held(batch_id)
        ]

    def _wanted(self, near: DataFrame | None) -> Column:
        return F.lit(True) if near is None else build_bucket_filter(near, self.keys)

    def _read(
        self, batch_ids: Sequence[int], predicate: Column | str = "true"
    ) -> DataFrame:
        """Read the rows of the given batches that match `predicate`, including the `batch` partition column."""
        if not batch_ids:
            return create_small_dataframe(self.spark, [], f"{self.schema}, batch long")
        reader = self.spark.read.schema(
            f"{self.schema}, {BUCKET_COLUMN} int, batch long"
        ).option("basePath", self.folder)
        return (
            reader.parquet(*map(self._path, batch_ids))
            .filter(predicate)
            .drop(BUCKET_COLUMN)
        )


@dataclass(frozen=True)
class AppendTable(_MicroBatchTable):
    """An append-only micro-batch table."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a micro-batch."""
        ids_to_compact = self._taken_in_by(batch_id)
        self._write(
            (
                df.unionByName(self._read(ids_to_compact).drop("batch"))
                if ids_to_compact
                else df
            ),
            batch_id,
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was `before` a batch and pruned to the buckets of the keys in `near`."""
        return self._read(self._in_force(before), self._wanted(near)).drop("batch")


@dataclass(frozen=True)
class KeyedTable(_MicroBatchTable):
    """A table in which each micro-batch replaces all rows for the keys it contains. Key matching is null-safe."""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Replace the existing rows for the keys in `df` and insert the rows for new keys."""
        if ids_to_compact := self._taken_in_by(batch_id):
            df = self._latest(
                union_by_name(
                    [
                        df.withColumn("batch", F.lit(batch_id)),
                        self._read(ids_to_compact),
                    ]
                )
            )
        self._write(df, batch_id)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was `before` a batch and pruned to the buckets of the keys in `near`."""
        batch_ids = self._in_force(before)
        predicate = self._wanted(near if batch_ids else None)
        base_df = self._read(batch_ids[:1], predicate).drop("batch")
        if len(batch_ids) < 2:
            return base_df
        changes_df = self._read(batch_ids[1:], predicate)
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        return base_df.join(changes_df, join_condition, "left_anti").union(
            self._latest(changes_df).drop("batch")
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_batch = F.max("batch").over(Window.partitionBy(*self.keys))
        return (
            changes_df.withColumn("last_change", latest_batch)
            .filter("batch = last_change")
            .drop("last_change")
        )
