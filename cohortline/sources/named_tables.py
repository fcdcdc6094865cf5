"""Register study tables in the Spark catalog, so that SQL can query them by name and join them without a shuffle."""

from __future__ import annotations

import json
import re
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cohortline.errors import StudyError
from cohortline.session import get_shuffle_partitions
from cohortline.sources import files
from cohortline.sources.schemas import SOURCE_SCHEMAS
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables

DEFAULT_NAMESPACE = "study"

_KEY_COLUMN = "member_id"
# Table property that distinguishes study tables from other tables in the namespace.
_OWNER_PROPERTY = "cohortline.study"
# Metadata needed to register a table in the catalog. It is stored alongside the data files and overwritten with them.
_DEFINITION_FILE = "_definition.json"


class NamedStore(StudyStore):
    """A study store that registers its Parquet tables as `NAMESPACE.NAME` and reads them through the catalog.

    Tables with a `member_id` are identically bucketed and sorted by it, with one file per bucket, so joins and
    aggregations on that key need no shuffle. The tables are external: dropping one does not delete its files.
    Spark's default in-memory catalog needs no metastore but is lost when the session ends; call `attach` to
    register the tables again in a new session.

    Args:
        folder: Root directory. Each namespace has its own subdirectory, so studies never share files.
        buckets: Bucket count. Defaults to the session's shuffle partitions. An existing study keeps its original count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        namespace: str = DEFAULT_NAMESPACE,
        buckets: int | None = None,
    ) -> None:
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise StudyError(
                f"a namespace may hold only letters, digits and underscores, not {namespace!r}"
            )
        self.namespace = namespace.lower()
        super().__init__(spark, folder and files.join(folder, self.namespace))
        self.folder = files.qualify_path(spark, self.folder)
        stored_bucket_counts = (
            self._definition(name).get("buckets") for name in self._stored_tables()
        )
        self.buckets = next(
            filter(None, stored_bucket_counts), buckets or get_shuffle_partitions(spark)
        )

    def table_name(self, name: str) -> str:
        """Return the quoted, namespace-qualified table name of an output."""
        return f"`{self.namespace}`.`{name}`"

    def attach(self) -> list[str]:
        """Register or refresh every fully written table in the catalog and return their names. Scans no data."""
        names = [name for name in self._stored_tables() if self.has(name)]
        for name in names:
            self._enter(name)
        return names

    def attach_sources(self, sources: SourceTables) -> None:
        """Register the source tables as views, so that SQL statements cannot write to them."""
        for name, schema in SOURCE_SCHEMAS.items():
            self._free(name)
            if files.exists(self.spark, sources.path(name)):
                path = files.qualify_path(self.spark, sources.path(name)).replace(
                    "`", "``"
                )
                query = f"SELECT {', '.join(schema.names)} FROM parquet.`{path}`"
                self.spark.sql(
                    f"CREATE VIEW {self.table_name(name)} TBLPROPERTIES ('{_OWNER_PROPERTY}' = 'true') AS {query}"
                )

    def sql(self, statement: str) -> DataFrame:
        """Run SQL with the study's namespace as the current database. Temporary views shadow unqualified table names."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.namespace)
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _write_table(self, name: str, df: DataFrame, partition_by: str | None) -> None:
        self._free(name)
        buckets = self.buckets if _KEY_COLUMN in df.columns else None
        writer = (
            df.repartition(buckets, _KEY_COLUMN)
            .write.bucketBy(buckets, _KEY_COLUMN)
            .sortBy(_KEY_COLUMN)
            if buckets
            else df.write
        )
        writer.option(_OWNER_PROPERTY, True).saveAsTable(
            self.table_name(name),
            "parquet",
            "overwrite",
            partition_by,
            path=self.location(name),
        )
        definition = {
            "columns": df.schema.toNullable().toDDL(),
            "buckets": buckets,
            "partition_by": partition_by,
        }
        files.write_record(
            self.spark, files.join(self.location(name), _DEFINITION_FILE), definition
        )

    def _has_table(self, name: str) -> bool:
        return super()._has_table(name) and bool(self._definition(name))

    def _read_table(self, name: str) -> DataFrame:
        catalog_location = self._description(name).get("location")
        if not catalog_location or files.qualify_path(
            self.spark, unquote(catalog_location)
        ) != self.location(name):
            self._enter(name)
        return self.spark.table(self.table_name(name))

    def _enter(self, name: str) -> None:
        self._free(name)
        definition = self._definition(name)
        clauses = [
            f"CREATE TABLE {self.table_name(name)} ({definition['columns']}) USING parquet"
        ]
        if definition["partition_by"]:
            clauses.append(f"PARTITIONED BY (`{definition['partition_by']}`)")
        if definition["buckets"]:
            clauses.append(
                f"CLUSTERED BY ({_KEY_COLUMN}) SORTED BY ({_KEY_COLUMN}) INTO {definition['buckets']} BUCKETS"
            )
        clauses.append(f"OPTIONS ('{_OWNER_PROPERTY}' = 'true') LOCATION :location")
        self.spark.sql(" ".join(clauses), {"location": self.location(name)})
        if definition["partition_by"]:
            self.spark.catalog.recoverPartitions(self.table_name(name))

    def _free(self, name: str) -> None:
        """Drop any existing study table or view with this name. Raise if it was not created by a study."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`")
        if table_info := self._description(name):
            properties = table_info.get("storage_properties", {}) | table_info.get(
                "table_properties", {}
            )
            if (
                table_info["type"] not in ("EXTERNAL", "VIEW")
                or _OWNER_PROPERTY not in properties
            ):
                raise StudyError(
                    f"{self.namespace}.{name} exists and is not a study's table; use another namespace"
                )
            self.spark.sql(
                f"DROP {'VIEW' if table_info['type'] == 'VIEW' else 'TABLE'} {self.table_name(name)}"
            )

    def _description(self, name: str) -> dict[str, Any]:
        if not self.spark.catalog.tableExists(self.table_name(name)):
            return {}
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.table_name(name)} AS JSON"
            ).first()[0]
        )

    def _definition(self, name: str) -> dict[str, Any]:
        return files.read_metadata(
            self.spark, files.join(self.location(name), _DEFINITION_FILE)
        )

    def _stored_tables(self) -> list[str]:
        return sorted(files.list_dir(self.spark, self.path("tables")))
