"""Merge-on-read copy of a source table, where update cost scales with the deliveries rather than the table size."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import prepend_labels, union_by_name
from cohortline.operators.digests import DigestTree
from cohortline.operators.merges import get_latest_per_key, split_by_candidate_keys
from cohortline.operators.skew import HotKeys, hot_keys, salted_join
from cohortline.sources import files
from cohortline.sources.key_buckets import (
    BUCKET_COLUMN,
    WRITE_OPTIONS,
    cluster_by_bucket,
    build_bucket_filter,
)
from cohortline.sources.versioned import VersionedTable

REMOVED = "removed"

# Above this file size, the change table has too many keys to broadcast.
MAX_BROADCAST_CHANGES_BYTES = 1024 * 1024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeOnReadTable:
    """An immutable base snapshot plus a change table of upserts and deletes, merged at read time.

    For each key, the change with the highest values in the `order` columns applies, regardless of arrival order.
    Deletes are kept as tombstones so that an older change cannot restore a deleted record.
    A table initialised without a snapshot reads its base rows from `source`.
    """

    base: VersionedTable
    key: str
    order: Sequence[str]
    source: DataFrame | None = None

    def start_from(self, snapshot_df: DataFrame | None, fingerprint: str) -> None:
        """Initialise the table from `snapshot_df`, unless it was already built from a source with this `fingerprint`.

        If `snapshot_df` is None, no data is copied. Use this when `source` is already persisted.
        """
        if self.base.basis() != fingerprint:
            if self.base.exists():
                _log.warning(
                    "%s was built from other source files, and is built anew",
                    self.base.folder,
                )
            if snapshot_df is None:
                self.base.commit_reference(fingerprint)
            else:
                self.base.commit(
                    cluster_by_bucket(snapshot_df, [self.key]),
                    fingerprint,
                    **WRITE_OPTIONS,
                )

    def replace(
        self,
        changes_df: DataFrame,
        existing_overrides: Mapping[str, Column] | None = None,
    ) -> None:
        """Upsert `changes_df`. The latest change replaces all rows for its key, or deletes them if marked `removed`.

        `existing_overrides` sets columns on the changes committed by earlier calls.
        """
        change_table = self._changes()
        if change_table.exists():
            existing_df = change_table.read().withColumns(
                dict(existing_overrides or {})
            )
            combined_df = union_by_name(
                [
                    prepend_labels(changes_df, _is_new=True),
                    prepend_labels(existing_df, _is_new=False),
                ]
            )
            changes_df = get_latest_per_key(
                combined_df, [self.key], [*self.order, "_is_new"]
            ).drop("_is_new")
        change_table.commit(changes_df)

    def state(self, columns: Sequence[str]) -> str | None:
        """Return a delivery-independent digest of the current changes over `columns`, or None if there are none."""
        if not self._changes().exists():
            return None
        n_changes, digest = DigestTree.of(
            self._changes().read().select(*columns, REMOVED), depth=1
        ).root()
        return f"{n_changes} changes, digest {digest}" if n_changes else None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the merged table, optionally pruned to a subset that includes all rows for the keys in `near`.

        If the change table is large, the base is scanned twice so that only rows that may be replaced are shuffled.
        """
        base_df = self._original(near)
        change_table = self._changes()
        if not change_table.exists():
            return base_df
        changes_df = change_table.read()
        changed_keys = changes_df.select(self.key)
        unaffected_dfs = []
        if (
            files.size_in_bytes(self.base.spark, change_table.current())
            > MAX_BROADCAST_CHANGES_BYTES
        ):
            base_df, *unaffected_dfs = split_by_candidate_keys(base_df, changed_keys)
            changed_keys = changed_keys.hint("merge")
        joined_df = salted_join(
            base_df,
            prepend_labels(changed_keys, _replaced=True),
            [self.key],
            "left",
            hot=self.hot_keys(),
        )
        unchanged_df = joined_df.filter("_replaced IS NULL").drop("_replaced")
        return union_by_name(
            [
                unchanged_df,
                *unaffected_dfs,
                changes_df.filter(~F.col(REMOVED)).drop(REMOVED),
            ]
        )

    def hot_keys(self) -> HotKeys:
        """Return the base's hot keys. The base is immutable, so they are sampled once and cached alongside it."""
        spark = self.base.spark
        path = files.join(self.base.current(), "hot_keys.json")
        if not (metadata := files.read_metadata(spark, path)):
            metadata = {"salts": list(hot_keys(self._original(), self.key).items())}
            files.write_record(spark, path, metadata)
        return dict(metadata["salts"])

    def _original(self, near: DataFrame | None = None) -> DataFrame:
        if self.base.is_reference():
            return self.source
        bucket_filter = (
            F.lit(True) if near is None else build_bucket_filter(near, [self.key])
        )
        return self.base.read().filter(bucket_filter).drop(BUCKET_COLUMN)

    def _changes(self) -> VersionedTable:
        return VersionedTable(
            self.base.spark, files.join(self.base.current(), "changes")
        )
