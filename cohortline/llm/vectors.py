"""Shared utilities for embedding search: vector validation, query blocking and top-k tracking.

Candidates are materialized once and never shuffled by a search. Queries are broadcast to them in size-bounded
blocks, and each task emits at most `k` rows per query, regardless of how many candidates it scans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.reshape import create_small_dataframe
from cohortline.llm.tasks import run_ids_and_positions, share
from cohortline.sources import files
from cohortline.sources.scratch import materialize, new_temp_path

BLOCK_BYTES = 32 * 1024 * 1024

# Takes a query block and one partition's candidate batches, and returns the matches as named columns.
Scan = Callable[[pa.Table, Iterator[pa.RecordBatch]], Mapping[str, np.ndarray]]

_INT64_LIMITS = np.iinfo(np.int64)


def filter_valid_vectors(embeddings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per `vec_id` with its `embedding` as `vector`, its `dimensions` and the `extra_columns`.

    Rows are dropped if the id or vector is null, or if the vector contains a null or non-finite value. Duplicate
    ids are resolved by keeping the smallest row, ordered by the vector and then by the `extra_columns`.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.min(F.struct(F.col("embedding").alias("vector"), *extra_columns)).alias(
                "smallest"
            )
        )
        .select("vec_id", F.size("smallest.vector").alias("dimensions"), "smallest.*")
    )


def quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantise each component x of `vector` to floor(`scale` * x), saturating at the limits of a long."""
    return vectors.withColumn(
        "vector",
        F.transform("vector", lambda value: F.floor(value.cast("double") * scale)),
    )


def clip_to_int64(integers: np.ndarray) -> np.ndarray:
    """Cast integers to int64, clipping Python integers that are out of range."""
    return (
        integers.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        if integers.dtype == object
        else integers
    ).astype(np.int64, copy=False)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(1))


def iter_tiles(rows: np.ndarray | pa.RecordBatch, size: int) -> Iterator:
    """Yield consecutive slices of at most `size` rows."""
    return (rows[start : start + size] for start in range(0, len(rows), size))


def iter_group_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most `size` consecutive rows that have the same value in a numeric `column`."""
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch[column].to_numpy())) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield from iter_tiles(batch[start:stop], size)


def find_top_k_matches(
    candidates: DataFrame,
    queries: DataFrame,
    scan: Scan,
    schema: str,
    k: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` matches per search by score, with a 1-based `rank`. Ties go to the smaller `vec_id`.

    Args:
        candidates: Candidate vectors with their `dimensions`. Scanned once per block, so pass a materialized table.
        queries: Rows with a unique `query_id`, `vector`, `dimensions`, and any other columns that `scan` needs.
        scan: Called on each partition, with queries and candidates of equal `dimensions`.
        schema: The output schema of `scan`: `vec_id`, `score`, and the key columns that identify a search.
        block_bytes: The maximum size of a query block. A block with a single query may exceed it.
    """
    if k < 1:
        raise ValueError("a search has to ask for at least one match")
    spark = candidates.sparkSession
    queries = materialize(queries, "vector-queries")
    empty_df = create_small_dataframe(spark, [], f"{schema}, rank int")
    search_window = Window.partitionBy(empty_df.drop("vec_id", "score", "rank").columns)
    rank = F.row_number().over(search_window.orderBy(F.desc("score"), "vec_id"))

    def search_block(block: Broadcast[pa.Table], dimensions: int) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(scan(block.value, batches))

        matches = candidates.filter(F.col("dimensions") == dimensions).mapInArrow(
            scan_partition, schema
        )
        return matches.withColumn("rank", rank).filter(F.col("rank") <= k)

    output_dir = new_temp_path(spark, "matches")
    paths = []
    for dimensions, block_filter in _blocks(queries, block_bytes):
        block = share(spark, queries.filter(block_filter).toArrow().combine_chunks())
        paths.append(files.join(output_dir, f"block-{len(paths)}"))
        search_block(block, dimensions).write.parquet(paths[-1])
        block.destroy()
    return spark.read.schema(empty_df.schema).parquet(*paths) if paths else empty_df


def _blocks(queries: DataFrame, block_bytes: int) -> list[tuple[int, Column]]:
    """Return each query block's dimensions and filter, increasing the number of hash buckets until all blocks fit."""
    row_bytes = 8 * F.col("dimensions") + F.octet_length(
        F.to_json(F.struct(queries.drop("vector").columns))
    )
    n_buckets = 1
    while True:
        bucket = F.pmod(F.xxhash64("query_id"), F.lit(n_buckets))
        blocks = sorted(
            queries.groupBy("dimensions", bucket)
            .agg(F.sum(row_bytes), F.count("*"))
            .collect()
        )
        max_bytes = max(
            (n_bytes for _, _, n_bytes, n_queries in blocks if n_queries > 1), default=0
        )
        if max_bytes <= block_bytes:
            return [
                (dims, (F.col("dimensions") == dims) & (bucket == bucket_id))
                for dims, bucket_id, _, _ in blocks
            ]
        n_buckets = math.ceil(1.1 * n_buckets * max_bytes / block_bytes)


class TopKTracker:
    """Tracks the running top `k` scores for each search index. Ties go to the smaller id."""

    def __init__(
        self, n_searches: int, k: int, lowest: float = _INT64_LIMITS.min
    ) -> None:
        self.k, self.lowest = k, lowest
        self.scores = np.full((n_searches, k), lowest)
        self.ids = np.zeros((n_searches, k), np.int64)
        self.sizes = np.zeros(n_searches, np.intp)

    @property
    def floors(self) -> np.ndarray:
        """The score threshold for entering each search's top k; `lowest` until the search has `k` entries."""
        return self.scores[:, -1]

    def entries(
        self, searches: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the search index, id and score of each entry in the given `searches` (all by default)."""
        searches = np.arange(len(self.sizes)) if searches is None else searches
        run_ids, positions = run_ids_and_positions(self.sizes[searches])
        return (
            searches[run_ids],
            self.ids[searches[run_ids], positions],
            self.scores[searches[run_ids], positions],
        )

    def offer(self, searches: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into their searches' top k. Each (search, id) pair must be offered at most once."""
        thresholds = self.floors[searches]
        has_capacity = self.sizes[searches] < self.k
        qualifies = (
            has_capacity
            | (scores > thresholds)
            | ((scores == thresholds) & (ids < self.ids[searches, -1]))
        )
        new_entries = searches[qualifies], ids[qualifies], scores[qualifies]
        searches, ids, scores = map(
            np.concatenate, zip(self.entries(np.unique(new_entries[0])), new_entries)
        )
        order = np.lexsort((~ids, scores, ~searches))[::-1]
        searches = searches[order]
        ranks = np.arange(len(order)) - np.searchsorted(searches, searches)
        in_top_k = ranks < self.k
        indices = searches[in_top_k], ranks[in_top_k]
        self.ids[indices], self.scores[indices] = (
            ids[order[in_top_k]],
            scores[order[in_top_k]],
        )
        np.maximum.at(self.sizes, indices[0], indices[1] + 1)

    def offer_matrix(
        self,
        searches: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge the entries of `scores` selected by `mask`. Both have one row per search and one column per id."""
        mask = mask & (scores >= self.floors[searches, None])
        rows_to_prune = np.flatnonzero(
            np.bincount(np.flatnonzero(mask) // len(ids)) > 4 * self.k
        )
        if len(rows_to_prune):
            indices = np.ix_(rows_to_prune, np.argsort(ids))
            is_eligible = mask[indices]
            values = scores[indices]
            kth_score = np.partition(
                np.where(is_eligible, values, self.lowest), -self.k
            )[:, [-self.k]]
            is_tied = is_eligible & (values == kth_score)
            mask[indices] = (is_eligible & (values > kth_score)) | (
                is_tied & (is_tied.cumsum(1) <= self.k)
            )
        row, column = np.divmod(np.flatnonzero(mask), len(ids))
        self.offer(searches[row], ids[column], scores[row, column])
