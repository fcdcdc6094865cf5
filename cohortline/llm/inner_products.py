"""Exact maximum inner product search over vectors bucketed by norm (Teflioudi, Gemulla and Mykytiuk, 2015).

Each task scans its buckets in descending norm order. To enter a query's top k, a vector needs a cosine similarity
of at least `k-th best score / (query norm * largest norm in bucket)`. This local threshold selects the strategy:

- above 1, the bucket is skipped;
- if it is high, it bounds each coordinate of the unit vector, and only those ranges are read (coordinate pruning);
- otherwise only vectors whose norm is too small are skipped (norm pruning).

The remaining candidates are scored exactly, so the result matches a brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.tasks import to_matrix, run_ids_and_positions
from cohortline.llm.vectors import (
    BLOCK_BYTES,
    TopKTracker,
    find_top_k_matches,
    l2_norms,
    quantise_vectors,
    iter_group_batches,
    clip_to_int64,
    iter_tiles,
    filter_valid_vectors,
)
from cohortline.sources.scratch import materialize

_BUCKET_NORM_RATIO = 1.1
_BUCKET_ROWS = 1024
_QUERY_BATCH_SIZE = 256
_FOCUS_COORDINATES = 4
# Below this cosine threshold the coordinate ranges are too wide to prune effectively.
_COORDINATE_PRUNING_THRESHOLD = 0.7
# Approximate cost of fetching one candidate individually, relative to scoring it in a matrix product.
_FETCH_COST = 8
# Cosines and coordinates have rounding error, so every bound is relaxed by this tolerance to avoid dropping ties.
_BOUND_TOLERANCE = 1e-7


@dataclass(frozen=True)
class NormIndex:
    """Materialized `vec_id`, `dimensions`, integer `vector` and `bucket` rows, by descending norm in each file."""

    entries: DataFrame
    scale: int


def build_norm_index(embeddings: DataFrame, scale: int = 256) -> NormIndex:
    """Index rows of `vec_id` and `embedding`, quantising each component x to the integer floor(`scale` * x).

    Rows are dropped if the id or vector is null, or if the vector contains a null or non-finite value. Zero and
    empty vectors are kept. Duplicate ids are resolved by keeping the smallest vector in array order. Rows are
    partitioned by id, so duplicate vectors cause no skew and every task has high-norm vectors to raise its thresholds.
    """
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    entries = (
        quantise_vectors(filter_valid_vectors(embeddings), scale)
        .withColumn("length", norm)
        .withColumn("bucket", F.floor(F.log(_BUCKET_NORM_RATIO, F.col("length") + 1)))
        .sortWithinPartitions("dimensions", F.desc("length"), "vec_id")
    )
    return NormIndex(materialize(entries.drop("length"), "norm-index"), scale)


def top_k_inner_products(
    index: NormIndex, queries: DataFrame, k: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each query's `k` largest integer inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries are rows of `vec_id` and `embedding`, preprocessed as in `build_norm_index`. A query's candidates are
    all vectors of the same dimension, excluding its own id. Ties are broken by the smaller id. If there are fewer
    than `k` candidates, all are returned; if there are none, no row is emitted. Scores are clipped to the int64 range.
    """

    def scan(
        block: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> dict[str, np.ndarray]:
        query_vectors = IntegerVectors.of(block, "query_id")
        top_k = TopKTracker(len(block), k)
        for rows in iter_group_batches(batches, "bucket", _BUCKET_ROWS):
            search_bucket(
                query_vectors, IntegerVectors.of(rows, "vec_id").longest_first(), top_k
            )
        query_idx, ids, scores = top_k.entries()
        return {
            "query_id": query_vectors.ids[query_idx],
            "vec_id": ids,
            "score": scores,
        }

    quantised_queries = quantise_vectors(
        filter_valid_vectors(queries), index.scale
    ).withColumnRenamed("vec_id", "query_id")
    matches = find_top_k_matches(
        index.entries,
        quantised_queries,
        scan,
        "query_id long, vec_id long, score long",
        k,
        block_bytes,
    )
    return matches.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class IntegerVectors:
    """The vectors of a query block or index bucket. Data needed only for coordinate pruning is computed lazily."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, id_column: str) -> IntegerVectors:
        """Build an instance from Arrow rows that all have the same `dimensions`."""
        return cls(
            rows[id_column].to_numpy(),
            to_matrix(rows["vector"], rows["dimensions"][0].as_py()),
        )

    def longest_first(self) -> IntegerVectors:
        """Return the vectors sorted by descending norm, as required for a bucket."""
        order = np.argsort(-self.lengths, kind="stable")
        return IntegerVectors(self.ids[order], self.vectors[order])

    @cached_property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return l2_norms(self.vectors)

    @cached_property
    def directions(self) -> np.ndarray:
        """The vectors normalized to unit length; zero vectors stay zero."""
        return self.vectors / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def focus(self) -> np.ndarray:
        """Indices of each vector's largest-magnitude coordinates, which give the most selective ranges."""
        return np.argsort(-np.abs(self.directions), axis=1)[
            :, :_FOCUS_COORDINATES
        ].copy()

    @cached_property
    def sorted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Row indices and values sorted per coordinate and concatenated, with values offset by 4 * coordinate index."""
        order = np.argsort(self.directions.T, axis=1)
        values = (
            np.take_along_axis(self.directions.T, order, axis=1)
            + 4 * np.arange(len(order))[:, None]
        )
        return order.ravel(), values.ravel()


def search_bucket(
    queries: IntegerVectors, bucket: IntegerVectors, leaders: TopKTracker
) -> None:
    """Update each query's top k in `leaders` from a bucket, which must be sorted by descending norm."""
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = np.where(
            leaders.floors > 0,
            leaders.floors / (queries.lengths * bucket.lengths[0]) - _BOUND_TOLERANCE,
            -1,
        )
    active = np.flatnonzero(cosines <= 1)
    n_candidates = np.zeros(len(cosines), np.intp)
    n_candidates[active] = np.searchsorted(
        -bucket.lengths, -cosines[active] * bucket.lengths[0], "right"
    )
    for indices in iter_tiles(
        active[cosines[active] >= _COORDINATE_PRUNING_THRESHOLD], _QUERY_BATCH_SIZE
    ):
        processed = _by_coordinates(
            queries, indices, cosines[indices], n_candidates[indices], bucket, leaders
        )
        n_candidates[processed] = 0
    pending = np.flatnonzero(n_candidates)
    for indices in iter_tiles(
        pending[np.argsort(n_candidates[pending])], _QUERY_BATCH_SIZE
    ):
        _by_length(queries, indices, n_candidates[indices[-1]], bucket, leaders)


def _by_length(
    queries: IntegerVectors,
    asked: np.ndarray,
    n_rows: int,
    bucket: IntegerVectors,
    leaders: TopKTracker,
) -> None:
    dtype = _select_exact_dtype(queries.lengths[asked].max() * bucket.lengths[0])
    products = (
        queries.vectors[asked].astype(dtype) @ bucket.vectors[:n_rows].astype(dtype).T
    )
    meets_threshold = clip_to_int64(products.max(1)) >= leaders.floors[asked]
    asked = asked[meets_threshold]
    ids = bucket.ids[:n_rows]
    leaders.offer_matrix(
        asked,
        ids,
        clip_to_int64(products[meets_threshold]),
        queries.ids[asked, None] != ids,
    )


def _by_coordinates(
    queries: IntegerVectors,
    asked: np.ndarray,
    cosines: np.ndarray,
    long_enough: np.ndarray,
    bucket: IntegerVectors,
    leaders: TopKTracker,
) -> np.ndarray:
    """Search the `asked` queries for which coordinate pruning is cheaper than norm pruning, and return their indices.

    If the angle between two unit vectors is at most w, their angles to any axis differ by at most w.
    """
    focus, (sorted_rows, sorted_values) = queries.focus[asked], bucket.sorted_lists
    axis_angles = np.arccos(queries.directions[asked[:, None], focus].clip(-1, 1))
    max_angles = np.arccos(cosines)[:, None]
    low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _BOUND_TOLERANCE
    high = np.cos(np.maximum(axis_angles - max_angles, 0)) + _BOUND_TOLERANCE
    start, end = (
        np.searchsorted(sorted_values, bound + 4 * focus) for bound in (low, high)
    )
    narrowest = np.arange(len(asked)), (end - start).argmin(1)
    start, sizes = start[narrowest], (end - start)[narrowest]
    is_cheaper = sizes * _FETCH_COST < long_enough

    range_idx, position = run_ids_and_positions(sizes * is_cheaper)
    row = sorted_rows[start[range_idx] + position]
    values = bucket.directions[row[:, None], focus[range_idx]]
    feasible = ((low[range_idx] <= values) & (values <= high[range_idx])).all(1) & (
        row < long_enough[range_idx]
    )
    feasible &= queries.ids[asked[range_idx]] != bucket.ids[row]
    query_idx = asked[range_idx[feasible]]
    row = row[feasible]
    dtype = _select_exact_dtype(queries.lengths[asked].max() * bucket.lengths[0])
    products = queries.vectors[query_idx].astype(dtype) * bucket.vectors[row].astype(
        dtype
    )
    leaders.offer(query_idx, bucket.ids[row], clip_to_int64(products.sum(1)))
    return asked[is_cheaper]


def _select_exact_dtype(bound: float) -> type:
    """Return the fastest dtype that represents every partial sum exactly, given the product of two norms."""
    return np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else object
