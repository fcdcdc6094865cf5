"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cohortline.queries.plain_sql import load_sql
from cohortline.sources.schemas import INPUT_SCHEMAS, get_key_column

Record = Mapping[str, Any]

_STDOUT_LOCK = threading.Lock()

_DEFAULTS = {
    "member_id": "M1",
    "received_date": date(2024, 6, 1),
    "issued_at": datetime(2025, 1, 1, tzinfo=UTC),
    "file_name": "claims.csv",
}


def day(iso_date: str, offset_days: int = 0) -> date:
    return date.fromisoformat(iso_date) + timedelta(days=offset_days)


def arrow_table(table: str, records: Iterable[Record]) -> pa.Table:
    """Build an input table from partial records, filling in defaults for keys and other non-nullable columns."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    key = get_key_column(table)
    is_integer_key = pa.types.is_integer(schema.field(key).type)
    rows = [
        {**_DEFAULTS, key: n if is_integer_key else f"K{n}", **record}
        for n, record in enumerate(records)
    ]
    return pa.Table.from_pylist(rows, schema)


def write_tables(output_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def write_parts(table_path: Path, *parts: pa.Table) -> None:
    """Write a directory of uncompressed part files, replacing any single-file table (e.g. from `write_tables`)."""
    if table_path.is_file():
        table_path.unlink()
    table_path.mkdir(parents=True, exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(part, table_path / f"part {i}.parquet", compression="none")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(data_dir: str, sql: str, **replacements: pa.Table) -> pa.Table:
    """Run SQL in an in-memory DuckDB database loaded with the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            rows = (
                replacements[table]
                if table in replacements
                else pq.read_table(f"{data_dir}/{table}.parquet")
            )
            connection.from_arrow(rows).create(table)
        return connection.sql(sql).to_arrow_table()


def expected(data_dir: str, name: str, **replacements: pa.Table) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(data_dir, load_sql(name), **replacements)


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def index_by_key(result: DataFrame | pa.Table, *keys: str) -> dict[Any, dict[str, Any]]:
    """Return a mapping from key to row, asserting that the key is unique."""
    rows = (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    indexed = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(indexed) == len(rows), "the key is not unique"
    return indexed


def _rows_approx_equal(left: Sequence, right: Sequence) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, including duplicates. Floats are compared with a tolerance."""
    actual, reference = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, reference)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in reference.schema
    ]
    sort_columns = [
        f.name
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    pairs = zip(
        sorted_rows(actual, *sort_columns), sorted_rows(reference, *sort_columns)
    )
    first_mismatch = next(
        (pair for pair in pairs if not _rows_approx_equal(*pair)), None
    )
    assert first_mismatch is None, f"{sort_columns}: {first_mismatch}"
    assert actual.num_rows == reference.num_rows
