"""Validate every file of a Parquet table against its declared schema, reading only the footers, on executors."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortline.functions.reshape import create_small_dataframe
from cohortline.session import register_pickle_by_value

register_pickle_by_value(__name__)


def find_schema_errors(df: DataFrame, expected_schema: StructType) -> list[str]:
    """Return an error for each expected column that is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    return [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]


def find_folder_schema_errors(
    spark: SparkSession, folder: str, expected_schema: StructType
) -> list[str]:
    """Return the errors from `find_schema_errors` for the first invalid file in `folder`.

    Schema merging would hide columns that are missing from only some files. Instead, files are grouped by their
    footer schema, and one file per group is validated using the schema that Spark infers for it.
    """
    uris = spark.read.schema(expected_schema).parquet(folder).inputFiles()
    if not uris:
        return [f"{expected_schema.names[0]} is missing, as there is no file"]
    uris_df = create_small_dataframe(
        spark, ({"uri": uri} for uri in uris), "uri string"
    )
    sample_files_df = (
        uris_df.mapInArrow(_add_file_schemas, "uri string, layout string")
        .groupBy("layout")
        .agg(F.min("uri"))
    )
    for uri in sorted(uri for _, uri in sample_files_df.collect()):
        if errors := find_schema_errors(
            spark.read.option("basePath", folder).parquet(unquote(uri)), expected_schema
        ):
            return [f"{error} in {uri}" for error in errors]
    return []


def _add_file_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "layout",
            pa.array(map(_read_file_schema, batch["uri"].to_pylist()), pa.string()),
        )


def _read_file_schema(uri: str) -> str:
    """Return a file's schema as a string. If PyArrow cannot open it, return its URI so that it forms its own group."""
    try:
        schema = pq.read_metadata(uri).schema
    except (OSError, pa.ArrowException):
        return uri
    return ", ".join(
        f"{column.path} {column.physical_type} {column.logical_type}"
        for column in schema
    )
