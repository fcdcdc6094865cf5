"""A versioned Parquet table that can be atomically rewritten from its own data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortline.errors import MissingOutputError
from cohortline.sources import files

_VERSION_PREFIX = "version-"
_VERSION_METADATA_FILE = "version.json"


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each commit to a new numbered folder and reads the latest committed version.

    Commits are atomic: an interrupted job leaves either the old version or the new one. Older versions are
    retained for auditing until the owner's retention policy removes them. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.current() is not None

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        version_paths = map(self._path, sorted(self._numbers(), reverse=True))
        return next((path for path in version_paths if self._record(path)), None)

    def basis(self) -> str | None:
        """Return the identifier of the data that the latest version was built from."""
        return self._record(self.current())["basis"] if self.exists() else None

    def is_reference(self) -> bool:
        """Return whether the latest version is a metadata-only reference to data stored elsewhere."""
        return (path := self.current()) is not None and "schema" not in self._record(
            path
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        path = self.current()
        if path is None:
            raise MissingOutputError(f"no version has been committed in {self.folder}")
        return self.spark.read.schema(self._record(path)["schema"]).parquet(
            files.join(path, "rows")
        )

    def commit(
        self, df: DataFrame, basis: str | None = None, **options: str
    ) -> DataFrame:
        """Commit `df` as a new version and return the stored data. `options` are passed to the Parquet writer."""
        path = self._next_path()
        df.write.options(**options).parquet(files.join(path, "rows"))
        metadata = {"basis": basis, "schema": df.schema.toNullable().toDDL()}
        files.write_record(
            self.spark, files.join(path, _VERSION_METADATA_FILE), metadata
        )
        return self.read()

    def commit_reference(self, basis: str) -> None:
        """Commit a metadata-only version. Readers must load its data from wherever `basis` is stored."""
        files.write_record(
            self.spark,
            files.join(self._next_path(), _VERSION_METADATA_FILE),
            {"basis": basis},
        )

    def _next_path(self) -> str:
        return self._path(max(self._numbers(), default=0) + 1)

    def _record(self, path: str) -> dict:
        return files.read_metadata(self.spark, files.join(path, _VERSION_METADATA_FILE))

    def _numbers(self) -> list[int]:
        names = files.list_dir(self.spark, self.folder)
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]

    def _path(self, version: int) -> str:
        return files.join(self.folder, f"{_VERSION_PREFIX}{version:06d}")
