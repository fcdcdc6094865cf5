"""Read and write CSV files that round-trip losslessly.

Null is written as an empty field and an empty string as `""`. Whitespace, commas, quotes and newlines are preserved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write one CSV file per partition, each with a header, overwriting any existing export."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema, failing on any header or value that does not match it."""
    # Spark always reads an empty field as null, and also reads `""` as null unless `nullValue` is overridden.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=null_sentinel,
    )
