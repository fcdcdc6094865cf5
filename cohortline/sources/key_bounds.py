"""Derive an upper bound on a table's smallest keys from Parquet footer statistics, which are read on executors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cohortline.functions.reshape import create_small_dataframe
from cohortline.session import register_pickle_by_value

register_pickle_by_value(__name__)


def get_key_upper_bound(df: DataFrame, key: str, n_rows: int) -> str | None:
    """Return an upper bound on the `n_rows` smallest values of string column `key` in an unfiltered Parquet table.

    The bound is the lowest max statistic among row groups with at least `n_rows` rows. Returns None if there are
    no usable statistics or the table has fewer than two files.
    """
    uris = df.inputFiles()
    if len(uris) < 2:
        return None
    uris_df = create_small_dataframe(
        df.sparkSession, ({"uri": uri} for uri in uris), "uri string"
    )
    return (
        uris_df.mapInArrow(partial(_compute_file_bounds, key, n_rows), "bound string")
        .selectExpr("min(bound)")
        .first()[0]
    )


def _compute_file_bounds(
    key: str, n_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = [
            _compute_file_bound(uri, key, n_rows) for uri in batch["uri"].to_pylist()
        ]
        yield pa.record_batch({"bound": pa.array(bounds, pa.string())})


def _compute_file_bound(uri: str, key: str, n_rows: int) -> str | None:
    """Return the bound for one file, or None if PyArrow cannot open it or it has no usable string statistics."""
    try:
        footer = pq.read_metadata(uri)
        column_index = [column.path for column in footer.schema].index(key)
        row_groups = map(footer.row_group, range(footer.num_row_groups))
        column_stats = [
            group.column(column_index).statistics
            for group in row_groups
            if group.num_rows >= n_rows
        ]
        max_values = [
            stats.max
            for stats in column_stats
            if stats is not None and stats.has_min_max
        ]
    except (OSError, ValueError, pa.ArrowException):
        return None
    return min((value for value in max_values if isinstance(value, str)), default=None)
