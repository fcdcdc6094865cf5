"""A streaming query paired with the output table it maintains."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortline.sources import files

# Rows can arrive years late, so state never expires. RocksDB keeps it on disk instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# An `availableNow` run should not leave state stores open on the executors after it terminates.
_CATCH_UP_SETTINGS = {
    **_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job that checkpoints to `folder` and resumes from that checkpoint on restart."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query with the given trigger, for example `processingTime="10 minutes"`."""
        return self._start(_STATE_SETTINGS, trigger or {"processingTime": "0 seconds"})

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the query and return the output table."""
        query = self._start(_CATCH_UP_SETTINGS, {"availableNow": True})
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _start(
        self, settings: Mapping[str, str], trigger: Mapping[str, Any]
    ) -> StreamingQuery:
        writer = self.writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        )
        with _with_default_settings(self.spark, settings):
            return writer.trigger(**trigger).start()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
