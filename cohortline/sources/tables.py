"""Read a study's input tables using their declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.errors import SchemaMismatchError
from cohortline.functions.reshape import union_by_name
from cohortline.session import run_concurrently
from cohortline.sources import files
from cohortline.sources.schema_check import (
    find_schema_errors,
    find_folder_schema_errors,
)
from cohortline.sources.schemas import (
    ARRIVAL_COLUMN,
    INPUT_SCHEMAS,
    SERVICE_DATES,
    SOURCE_SCHEMAS,
    get_key_column,
)

MAX_BROADCAST_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class SourceTables:
    """Input tables stored in one folder as `NAME.parquet`, each a single file or a folder of files.

    `sources["enrollment"]` returns that table as a DataFrame. `origins` holds the fingerprints of copied or
    derived tables, so that a copy is treated as the same data as its original.
    """

    spark: SparkSession
    folder: str
    replacements: Mapping[str, DataFrame] = field(default_factory=dict)
    origins: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the path of `table`."""
        return files.join(self.folder, f"{table}.parquet")

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.replacements:
            return self.replacements[table]
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def lookup(self, table: str) -> DataFrame:
        """Return a lookup table for joins, with a broadcast hint if its files are small enough."""
        if table in self.replacements:
            return self[table]
        can_broadcast = (
            files.size_in_bytes(self.spark, self.path(table)) <= MAX_BROADCAST_BYTES
        )
        return F.broadcast(self[table]) if can_broadcast else self[table]

    def services(self, tables: Iterable[str] = SERVICE_DATES) -> DataFrame:
        """Union claims, fills and registry doses as (table, record ID, member ID, service date, received date)."""
        return union_by_name(
            self[table].selectExpr(
                f"'{table}' AS table_name",
                f"{get_key_column(table)} AS record_id",
                "member_id",
                f"{SERVICE_DATES[table]} AS service_date",
                ARRIVAL_COLUMN,
            )
            for table in tables
        )

    def fingerprint(self, table: str) -> str:
        """Return a fingerprint of the table's files. Replaced tables with no origin get a new one on every call."""
        if table in self.origins:
            return self.origins[table]
        return (
            uuid.uuid4().hex
            if table in self.replacements
            else files.fingerprint(self.spark, self.path(table))
        )

    def pinned(self, tables: Iterable[str]) -> SourceTables:
        """Return a copy with the fingerprints of `tables` precomputed, for callers that compare them often."""
        return replace(
            self,
            origins={
                **self.origins,
                **{table: self.fingerprint(table) for table in tables},
            },
        )

    def replacing(self, **tables: DataFrame) -> SourceTables:
        """Return a copy with the given tables replaced, for example by their corrected versions."""
        origins = {
            table: origin
            for table, origin in self.origins.items()
            if table not in tables
        }
        return replace(
            self, replacements={**self.replacements, **tables}, origins=origins
        )

    def deriving(
        self, table: str, df: DataFrame, *input_fingerprints: str
    ) -> SourceTables:
        """Return a copy with `table` replaced by `df`, derived from that table and other fingerprinted inputs."""
        origin = " + ".join([self.fingerprint(table), *input_fingerprints])
        return replace(
            self.replacing(**{table: df}), origins={**self.origins, table: origin}
        )

    def require_declared_schemas(self, tables: Iterable[str] = SOURCE_SCHEMAS) -> None:
        """Raise `SchemaMismatchError` listing missing or mistyped columns in any file. Extra columns are allowed.

        Reading with a declared schema would otherwise silently fill a missing column with nulls.
        """
        errors_by_table = run_concurrently(
            self.spark, *(partial(self._schema_problems, table) for table in tables)
        )
        errors = [error for table_errors in errors_by_table for error in table_errors]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _schema_problems(self, table: str) -> list[str]:
        path = self.path(table)
        expected_schema = INPUT_SCHEMAS[table]
        if table in self.replacements:
            errors = find_schema_errors(self.replacements[table], expected_schema)
        elif files.is_file(self.spark, path):
            errors = find_schema_errors(self.spark.read.parquet(path), expected_schema)
        elif files.exists(self.spark, path):
            errors = find_folder_schema_errors(self.spark, path, expected_schema)
        else:
            return [f"{table} is missing from {self.folder}"]
        return [f"{table}.{error}" for error in errors]
