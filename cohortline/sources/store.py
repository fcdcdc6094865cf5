"""File-based storage for a study's tables and result files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortline.errors import MissingOutputError
from cohortline.session import run_concurrently
from cohortline.sources import files
from cohortline.sources.csv_files import read_csv, write_csv
from cohortline.sources.schemas import RESULT_SCHEMAS
from cohortline.sources.scratch import new_scratch_path
from cohortline.sources.tables import SourceTables
from cohortline.sources.versioned import VersionedTable

_LOAD_METADATA_FILE = "load.json"
_REPORTS = ("qc_report",)


class StudyStore:
    """Stores Parquet tables under `tables/`, CSV results under `results/` and loaded sources under `sources/`.

    Outputs are visible only after their write is committed, so partial writes are treated as missing.
    If `folder` is omitted, a new path in the session's shared folder is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "study")
        self._written_schemas: dict[str, StructType] = {}

    def path(self, *parts: str) -> str:
        """Build a path inside the study folder."""
        return files.join(self.folder, *parts)

    def has_sources(self) -> bool:
        """Return whether a load has completed and all of its tables are still committed."""
        folder, metadata = self._loads()[-1]
        sources = SourceTables(self.spark, folder)
        return bool(metadata) and all(
            files.is_committed(self.spark, sources.path(table))
            for table in metadata["origins"]
        )

    @property
    def sources(self) -> SourceTables:
        """The source tables copied by the latest completed load."""
        folder, metadata = self._loads()[-1]
        if not metadata:
            raise MissingOutputError(
                f"no source tables have been loaded into {self.folder}"
            )
        return SourceTables(self.spark, folder, origins=metadata["origins"])

    @contextmanager
    def replacing_sources(self, origins: Mapping[str, str]) -> Iterator[SourceTables]:
        """Yield the staging location for sources, and promote it to current if the block succeeds."""
        (staging_folder, _), (_, current_metadata) = self._loads()
        yield SourceTables(self.spark, staging_folder)
        metadata = {
            "number": current_metadata.get("number", 0) + 1,
            "origins": dict(origins),
        }
        files.write_record(
            self.spark, files.join(staging_folder, _LOAD_METADATA_FILE), metadata
        )

    def _loads(self) -> list[tuple[str, dict]]:
        """Return (folder, metadata) for the two alternating load folders, with the current one last."""
        folders = (self.path("sources", name) for name in ("a", "b"))
        loads = (
            (
                folder,
                files.read_metadata(
                    self.spark, files.join(folder, _LOAD_METADATA_FILE)
                ),
            )
            for folder in folders
        )
        return sorted(loads, key=lambda load: load[1].get("number", 0))

    def location(self, name: str) -> str:
        """Return an output's path: CSV if it has a result schema, Markdown for reports, otherwise Parquet."""
        if name in _REPORTS:
            return self.path("results", f"{name}.md")
        return (
            self.path("results", f"{name}.csv")
            if name in RESULT_SCHEMAS
            else self.path("tables", name)
        )

    def has(self, name: str) -> bool:
        """Return whether the output has been committed."""
        if name in RESULT_SCHEMAS or name in _REPORTS:
            return files.is_committed(self.spark, self.location(name))
        return self._has_table(name)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `df`, overwriting any existing output with that name, and return the stored data."""
        if name in RESULT_SCHEMAS:
            write_csv(df.selectExpr(*RESULT_SCHEMAS[name].names), self.location(name))
        elif name in _REPORTS:
            df.write.mode("overwrite").text(self.location(name))
        else:
            self._write_table(name, df, partition_by)
        return self.read(name)

    def write_summaries(self, **summaries: DataFrame) -> None:
        """Write small aggregates concurrently, each as a single file sorted by its columns."""

        def write_sorted(name: str, df: DataFrame) -> None:
            columns = (
                RESULT_SCHEMAS[name].names if name in RESULT_SCHEMAS else df.columns
            )
            self.write(name, df.coalesce(1).sortWithinPartitions(columns))

        run_concurrently(
            self.spark,
            *(partial(write_sorted, name, df) for name, df in summaries.items()),
        )

    def read(self, name: str) -> DataFrame:
        """Read a committed output."""
        if not self.has(name):
            raise MissingOutputError(
                f"{name} has not been written completely in {self.folder}"
            )
        if name in RESULT_SCHEMAS:
            return read_csv(self.spark, self.location(name), RESULT_SCHEMAS[name])
        if name in _REPORTS:
            return self.spark.read.text(self.location(name))
        return self._read_table(name)

    def versioned(self, name: str) -> VersionedTable:
        """Return a versioned study table that is updated by merges."""
        return VersionedTable(self.spark, self.path("maintained", name))

    def _write_table(self, name: str, df: DataFrame, partition_by: str | None) -> None:
        df.write.parquet(
            self.location(name), mode="overwrite", partitionBy=partition_by
        )
        self._written_schemas[name] = df.schema

    def _has_table(self, name: str) -> bool:
        return files.is_committed(self.spark, self.location(name))

    def _read_table(self, name: str) -> DataFrame:
        return self.spark.read.load(
            self.location(name), "parquet", self._written_schemas.get(name)
        )
