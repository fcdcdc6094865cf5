"""Helpers for exploding rows and unioning DataFrames without scanning an input twice."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def explode_values(values: Iterable[Any]) -> Column:
    """Explode each row over a short list of literals, such as the parameter values of a sensitivity analysis."""
    return F.explode(F.lit(list(values)))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each row into one row per record. Records must map the same keys to columns or literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(v).alias(name) for name, v in record.items()))
                for record in records
            )
        )
    )


def aggregate_rows(df: DataFrame, records: Iterable[Mapping[str, str]]) -> DataFrame:
    """Aggregate `df` into one row per record in a single pass. Records must map the same keys to SQL aggregates."""
    field_lists = (
        ", ".join(f"{value} AS {name}" for name, value in record.items())
        for record in records
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in field_lists)
    return df.selectExpr(f"array({structs_sql}) AS report").selectExpr("inline(report)")


def prepend_labels(df: DataFrame, **labels: Any) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model estimates. Missing keys and NaN become null.

    Using Arrow embeds the rows in the query plan, which avoids starting a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = list(records)
    columns = {
        field.name: pa.array(
            [record.get(field.name) for record in records], field.type, from_pandas=True
        )
        for field in to_arrow_schema(struct_type)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
