"""Read the input tables as Parquet file streams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortline.sources import files
from cohortline.sources.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class Feeds:
    """A landing folder where each table's files arrive under `NAME.parquet`.

    `feeds["enrollment"]` returns that table as a stream with its declared schema. `files_per_batch` caps the
    micro-batch size, and therefore the work lost on failure; remaining files are processed in later batches.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 10_000

    def __getitem__(self, table: str) -> DataFrame:
        path = files.join(self.folder, f"{table}.parquet")
        if files.is_file(self.spark, path):
            # File stream sources require a folder or a glob, so use a glob for a single-file table.
            path = files.join(self.folder, f"{{{table}.parquet}}")
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(path)
