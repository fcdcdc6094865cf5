"""Approximate nearest neighbour search by Euclidean distance, using inverted lists and an adaptive dimension scan.

Each vector is assigned to its nearest centroid, rotated once, and stored by list. A query first scans its home
list (that of its nearest centroid) to get a search radius, then uses that radius to prune candidates early in the
other lists it probes. Lists are scanned in place, one tile at a time, so a search never shuffles the indexed
vectors and the number of candidates a task holds is bounded regardless of data skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.reshape import create_small_dataframe, union_by_name
from cohortline.llm.dimension_scan import DimensionScan
from cohortline.llm.tasks import to_list_array, to_matrix, share
from cohortline.llm.vectors import (
    BLOCK_BYTES,
    TopKTracker,
    Scan,
    find_top_k_matches,
    iter_group_batches,
    filter_valid_vectors,
)
from cohortline.sources.scratch import materialize

_MIN_LIST_ROWS = 256
_SAMPLED_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 8
_NUM_CALIBRATION_QUERIES = 256
_ROWS_PER_BATCH = 1024
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class InvertedLists:
    """An inverted file (IVF) index over vectors of one dimensionality, with each list's centroid and size.

    `entries` has the columns `vec_id`, `vector`, `rotated` and `list`. `trials` is a small sample of the vectors
    that `probes_for_recall` uses as calibration queries.
    """

    entries: DataFrame
    centroids: Broadcast[np.ndarray]
    sizes: np.ndarray
    scan: DimensionScan
    trials: pa.Table

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.scan.rotation)


def build_index(
    embeddings: DataFrame, max_sample_size: int = 32_768
) -> dict[int, InvertedLists]:
    """Build one index per dimensionality from rows of `vec_id` and `embedding`.

    Centroids are fitted on at most `max_sample_size` vectors. Rows are skipped if the id is null, or if the vector
    is null, all zeros or contains a null or non-finite value. Duplicate ids keep the smallest vector in array order.
    """
    dimension_counts = (
        embeddings.groupBy(F.size("embedding").alias("dimensions"))
        .count()
        .filter("dimensions > 0")
        .collect()
    )
    return {
        dim: _build_inverted_lists(
            _filter_searchable_vectors(embeddings, dim), dim, n_rows, max_sample_size
        )
        for dim, n_rows in dimension_counts
    }


def _build_inverted_lists(
    vectors: DataFrame, dimensions: int, n_rows: int, max_sample_size: int
) -> InvertedLists:
    sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(n_rows))
    scan = DimensionScan.random(dimensions)
    sample = (
        vectors.filter(sample_key < max_sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(max_sample_size)
        .toArrow()
    )
    n_lists = min(
        math.isqrt(n_rows),
        n_rows // _MIN_LIST_ROWS,
        sample.num_rows // _SAMPLED_ROWS_PER_LIST,
    )
    # Hold the calibration queries out of the fit; otherwise they would overestimate recall for other queries.
    fitted_centroids = _fit_kmeans(
        to_matrix(sample["vector"], dimensions)[
            min(_NUM_CALIBRATION_QUERIES, sample.num_rows // 2) :
        ],
        n_lists,
    )
    centroids = share(vectors.sparkSession, fitted_centroids)

    @F.arrow_udf("int")
    def assign_list(batch: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(to_matrix(batch, dimensions), centroids.value),
            pa.int32(),
        )

    @F.arrow_udf("array<double>")
    def rotate(batch: pa.Array) -> pa.Array:
        return to_list_array(
            (to_matrix(batch, dimensions) @ scan.rotation).ravel(),
            np.full(len(batch), dimensions),
        )

    assigned = vectors.withColumn("list", assign_list("vector"))
    partitioned = assigned.hint("rebalance", "list").sortWithinPartitions(
        "list", "vec_id"
    )
    entries = materialize(
        partitioned.withColumn("rotated", rotate("vector")), "vector-index"
    )
    return InvertedLists(
        entries,
        centroids,
        _count_rows_per_list(entries, len(fitted_centroids)),
        scan,
        sample[:_NUM_CALIBRATION_QUERIES],
    )


def probes_for_recall(index: InvertedLists, k: int, recall: float) -> int:
    """Return the minimum number of lists to probe to reach `recall` on the calibration queries.

    Their true neighbours are found by brute force, in one pass over the whole index.
    """
    if len(index.sizes) == 1:
        return 1
    dimensions = index.dimensions
    query_ids = index.trials["vec_id"].to_numpy()
    query_vectors = to_matrix(index.trials["vector"], dimensions).astype(np.float64)

    def brute_force_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            scores = _shifted_squared_distances(
                query_vectors, to_matrix(batch["vector"], dimensions)
            )
            scores[query_ids[:, None] == ids] = np.inf
            top_k = np.argpartition(scores, min(k, len(ids)) - 1, axis=1)[:, :k]
            query_indices = np.repeat(np.arange(len(query_vectors)), top_k.shape[1])
            row_indices = top_k.ravel()
            columns = {
                "query_id": query_indices,
                "vec_id": ids[row_indices],
                "score": scores[query_indices, row_indices],
            }
            yield pa.record_batch({**columns, "list": batch["list"].take(row_indices)})

    ground_truth = _select_top_k(
        index.entries.mapInArrow(
            brute_force_top_k, "query_id long, vec_id long, score double, list int"
        ),
        k,
    ).toArrow()
    list_ranks = np.argsort(
        _sort_lists_by_distance(query_vectors, index.centroids.value), axis=1
    )
    return (
        int(
            np.quantile(
                list_ranks[
                    ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()
                ],
                recall,
                method="higher",
            )
        )
        + 1
    )


def search(
    index: Mapping[int, InvertedLists],
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tile_rows: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Queries are rows of `vec_id` and `embedding`, filtered and deduplicated as in `build_index`. A query's
    candidates are the vectors of the same dimensionality, excluding the one with its own id. Ties are broken by
    the smaller id, and if there are fewer than `k` candidates, all are returned.

    Args:
        recall: The target fraction of true neighbours, which determines how many lists are probed.
        tile_rows: The maximum number of candidates a task holds at a time.
        block_bytes: The size of each broadcast block of queries.

    Returns:
        `query_id`, `rank` (1-based), `vec_id` and `score` (the exact distance).
    """

    def search_lists(inverted_lists: InvertedLists) -> DataFrame:
        def run_scan(probes: DataFrame, home_only: bool) -> DataFrame:
            scan = _make_list_scan(inverted_lists, k, tile_rows, home_only)
            matches = find_top_k_matches(
                inverted_lists.entries, probes, scan, _MATCH_SCHEMA, k, block_bytes
            )
            return matches.withColumn("score", F.abs("score"))

        query_probes = _assign_probes(
            inverted_lists,
            _filter_searchable_vectors(queries, inverted_lists.dimensions),
            k,
            probes_for_recall(inverted_lists, k, recall),
        )
        home_matches = run_scan(
            query_probes.withColumn("radius", F.lit(math.inf)), home_only=True
        )
        radii = home_matches.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("radius")
        )
        other_matches = run_scan(
            query_probes.join(radii, "query_id", "left").fillna({"radius": math.inf}),
            home_only=False,
        )
        return home_matches.union(other_matches).drop("rank")

    all_matches = union_by_name(
        [
            create_small_dataframe(queries.sparkSession, [], _MATCH_SCHEMA),
            *map(search_lists, index.values()),
        ]
    )
    return _select_top_k(all_matches, k).select("query_id", "rank", "vec_id", "score")


def _assign_probes(
    index: InvertedLists, queries: DataFrame, k: int, n_probes: int
) -> DataFrame:
    """Add each query's `home` list and `reach`, the shifted squared distance to the farthest centroid to probe."""
    centroids = index.centroids
    sizes = index.sizes
    dimensions = index.dimensions

    @F.arrow_udf("home long, reach double")
    def compute_probes(batch: pa.Array) -> pa.Array:
        chunks = []
        max_squared_norm = np.square(centroids.value).sum(1).max()
        for vectors in _split_into_batches(
            to_matrix(batch, dimensions).astype(np.float64)
        ):
            distances = _shifted_squared_distances(vectors, centroids.value)
            order = np.argsort(distances, axis=1, kind="stable")
            probe_mask = (np.arange(len(sizes)) < n_probes) | (
                sizes[order].cumsum(1) - sizes[order] <= k
            )
            max_distance = np.take_along_axis(distances, order, 1).max(
                1, initial=-np.inf, where=probe_mask
            )
            tolerance = 1e-12 * (max_squared_norm + np.square(vectors).sum(1))
            chunks.append(
                pa.StructArray.from_arrays(
                    [order[:, 0], max_distance + tolerance], ["home", "reach"]
                )
            )
        return pa.concat_arrays(chunks)

    query_probes = queries.withColumnRenamed("vec_id", "query_id").withColumn(
        "probes", compute_probes("vector")
    )
    return materialize(
        query_probes.select("*", "probes.*").drop("probes"), "probing-queries"
    )


def _make_list_scan(
    index: InvertedLists, k: int, tile_rows: int, home_only: bool
) -> Scan:
    """Build a per-task scan of each query's home list, or of its other probed lists. Scores are negated distances."""
    scan = index.scan
    centroids = index.centroids
    dimensions = index.dimensions

    def scan_lists(
        block: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> dict[str, np.ndarray]:
        block, top_k = block.sort_by("query_id"), TopKTracker(
            len(block), k, lowest=-math.inf
        )
        queries = scan.lay_out(
            block["query_id"].to_numpy(), to_matrix(block["vector"], dimensions)
        )
        home_list, max_distance, radius = (
            block[name].to_numpy() for name in ("home", "reach", "radius")
        )
        for tile in iter_group_batches(batches, "list", tile_rows):
            list_id = tile["list"][0].as_py()
            query_mask = home_list == list_id
            if not home_only:
                query_mask = ~query_mask & (
                    _shifted_squared_distances(
                        queries.original, centroids.value[[list_id]]
                    )[:, 0]
                    <= max_distance
                )
            if query_mask.any():
                matrices = (
                    to_matrix(tile[name], dimensions) for name in ("vector", "rotated")
                )
                candidates = scan.lay_out(tile["vec_id"].to_numpy(), *matrices)
                radii = np.minimum(radius, -top_k.floors)
                query_ids, ids, distances = scan.nearest(
                    queries[query_mask], radii[query_mask], candidates, k
                )
                top_k.offer(np.searchsorted(queries.ids, query_ids), ids, -distances)
        query_indices, ids, scores = top_k.entries()
        return {"query_id": queries.ids[query_indices], "vec_id": ids, "score": scores}

    return scan_lists


def _filter_searchable_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    nonzero = embeddings.filter(F.exists("embedding", lambda value: value != 0))
    return filter_valid_vectors(nonzero).filter(F.col("dimensions") == dimensions)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _count_rows_per_list(entries: DataFrame, n_lists: int) -> np.ndarray:
    counts = dict(entries.groupBy("list").count().collect())
    return np.array([counts.get(list_id, 0) for list_id in range(n_lists)])


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))


def _shifted_squared_distances(
    vectors: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return pairwise squared distances minus each row's own squared norm, which preserves the order within a row."""
    candidates = candidates.astype(np.float64, copy=False)
    return np.square(candidates).sum(1) - vectors @ (2 * candidates.T)


def _sort_lists_by_distance(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        _shifted_squared_distances(vectors, centroids), axis=1, kind="stable"
    )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _shifted_squared_distances(batch, centroids).argmin(1)
            for batch in _split_into_batches(vectors)
        ]
    )


def _fit_kmeans(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Run Lloyd's k-means on the deduplicated sample, so that copies of one vector cannot take several centroids."""
    if n_lists <= 1:
        return np.zeros((1, sample.shape[1]))
    unique_vectors = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
    centroids = unique_vectors[:n_lists].astype(np.float64)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(unique_vectors, centroids)
        sizes = np.bincount(assignments)
        sums = np.column_stack(
            [np.bincount(assignments, column) for column in unique_vectors.T]
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
