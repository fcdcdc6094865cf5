import numpy as np
import pytest

from cohortline.llm import inner_products, vectors
from cohortline.llm.inner_products import (
    IntegerVectors,
    build_norm_index,
    search_bucket,
    top_k_inner_products,
)
from cohortline.llm.vectors import TopKTracker, iter_tiles
from tests.llm import brute_force
from tests.llm.corpora import embeddings, make_edge_case_vectors


def collect_top_products(spark, rows, query_interval, **options):
    df = embeddings(spark, rows)
    return sorted(
        top_k_inner_products(
            build_norm_index(df), df.filter(f"vec_id % {query_interval} = 0"), **options
        ).collect()
    )


def count_verified_products(monkeypatch, int_vectors: np.ndarray) -> dict[str, int]:
    """Run a bucketed search for every 20th row and check the results against brute force.

    Return the number of products computed by norm pruning and the number of queries handled by coordinate pruning.
    """
    counts = {"_by_length": 0, "_by_coordinates": 0}
    original_by_length = inner_products._by_length
    original_by_coordinates = inner_products._by_coordinates

    def spy_by_length(queries, query_indices, n_rows, *args):
        counts["_by_length"] += len(query_indices) * n_rows
        original_by_length(queries, query_indices, n_rows, *args)

    def spy_by_coordinates(*args):
        handled_queries = original_by_coordinates(*args)
        counts["_by_coordinates"] += len(handled_queries)
        return handled_queries

    monkeypatch.setattr(inner_products, "_by_length", spy_by_length)
    monkeypatch.setattr(inner_products, "_by_coordinates", spy_by_coordinates)
    ids = np.random.default_rng(0).permutation(len(int_vectors))
    queries = IntegerVectors(ids[::20], int_vectors[::20])
    candidates = IntegerVectors(ids, int_vectors).longest_first()
    top_k = TopKTracker(len(queries.ids), 5)
    for rows in iter_tiles(np.arange(len(ids)), 200):
        search_bucket(
            queries,
            IntegerVectors(candidates.ids[rows], candidates.vectors[rows]),
            top_k,
        )
    for query_id, scores, actual_ids in zip(
        queries.ids, queries.vectors @ int_vectors.T, top_k.ids
    ):
        assert (
            list(actual_ids)
            == [
                vec_id
                for vec_id in ids[np.lexsort((ids, -scores))[:6]]
                if vec_id != query_id
            ][:5]
        )
    return counts


def test_norm_pruning_skips_low_norm_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    int_vectors = (
        rng.normal(size=(4000, 16)) * rng.lognormal(3, 1.5, (4000, 1))
    ).astype(np.int64)
    assert (
        count_verified_products(monkeypatch, int_vectors)["_by_length"]
        < 0.15 * 200 * 4000
    )


def test_uses_coordinate_pruning_when_norms_are_equal(monkeypatch):
    directions = np.random.default_rng(2).normal(size=(4000, 3))
    int_vectors = np.floor(
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)
    counts = count_verified_products(monkeypatch, int_vectors)
    assert counts["_by_coordinates"] > 2000 and counts["_by_length"] < 0.4 * 200 * 4000


@pytest.mark.parametrize("dimensions", [1, 2, 5])
def test_pruning_preserves_ties(monkeypatch, dimensions):
    count_verified_products(
        monkeypatch, np.random.default_rng(3).integers(-3, 4, (3000, dimensions))
    )


def test_handles_duplicate_vectors_and_limits_query_block_size(
    spark, small_batches, monkeypatch
):
    rng = np.random.default_rng(4)
    blocks = []
    original_share = vectors.share
    matrix = rng.normal(size=(1500, 8)) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[::3] = 3 * matrix[0]
    rows = list(enumerate(matrix.tolist()))
    monkeypatch.setattr(
        vectors,
        "share",
        lambda session, block: original_share(session, blocks.append(block) or block),
    )
    assert collect_top_products(
        spark, rows, 25, block_bytes=3000
    ) == brute_force.top_products(rows, 25)
    assert len(blocks) > 1 and max(block.nbytes for block in blocks) <= 3000


@pytest.mark.parametrize("k", [2, 30])
def test_edge_case_vectors_match_brute_force(spark, k):
    assert collect_top_products(
        spark, make_edge_case_vectors(), 1, k=k
    ) == brute_force.top_products(make_edge_case_vectors(), 1, k)


def test_rounds_components_down_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, -0.001]),
        (3, [0.5, 0.0]),
        (2, [0.501, 0.003]),
        (1, [-0.001, 1.0]),
    ]
    assert collect_top_products(spark, rows, 50) == [
        (0, 1, 2, 32768),
        (0, 2, 3, 32768),
        (0, 3, 1, -512),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_without_rows_candidates_or_queries(spark, rows):
    assert collect_top_products(spark, rows, 50) == []
