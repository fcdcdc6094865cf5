"""Shared utilities for operators that run NumPy inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from cohortline.sources import files
from cohortline.sources.scratch import new_temp_path

T = TypeVar("T")

_SLICE_BYTES = 2 * 1024 * 1024
_SLICE_ROWS = 4096
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on current and future executors. No-op if it was imported from an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    with _DISTRIBUTION_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = files.qualify_path(spark, new_temp_path(spark, package_dir.name, ".zip"))
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model and distribute the code it depends on. The model's size is bounded by its configuration."""
    distribute_library(spark)
    return spark.sparkContext.broadcast(model)


@contextmanager
def batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python to about `n_bytes`, so their buffers can be reused."""
    previous_value = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_value)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES, max_rows: int = _SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts`, limited by `max_bytes` and `max_rows`.

    Nulls become empty strings. A text larger than `max_bytes` gets its own slice.
    """
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield texts[start:stop]
        start = stop


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Decode non-null texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return (
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run id and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and tokenize on ASCII whitespace, returning the words and their source row indices."""
    return flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings, returning the non-empty strings and their source row indices."""
    values = lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(values), 0)
    return (
        values.filter(is_non_empty),
        pc.list_parent_indices(lists).filter(is_non_empty).to_numpy(),
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into consecutive runs of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)
