import math
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cohortline.llm.dimension_scan import DimensionScan
from cohortline.llm.neighbours import build_index, probes_for_recall, search
from tests.llm import brute_force


def make_vectors_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
    }
    conflicting_columns = dict.fromkeys(
        ["vector", "list", "score", "rank", "query_id"], columns["vec_id"]
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def make_clustered_vectors(n_rows: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(0, spread, (40, 64))
    return (
        centres[rng.integers(40, size=n_rows)] + rng.normal(size=(n_rows, 64))
    ).astype(np.float32)


def run_neighbour_search(spark, vectors, **options):
    df = make_vectors_df(spark, np.arange(len(vectors)), vectors)
    index = build_index(df)
    neighbours = {}
    for query_id, rank, vec_id, score in sorted(
        search(index, df.filter("vec_id % 50 = 0"), **options).collect()
    ):
        neighbours.setdefault(query_id, []).append((vec_id, score))
        assert rank == len(neighbours[query_id])
    return index[64], neighbours


def test_scan_prunes_distant_candidates_early_and_keeps_nearest():
    vectors = make_clustered_vectors(2000, spread=2)
    scan = DimensionScan.random(64)
    layout = scan.lay_out(np.arange(2000), vectors)
    expected = brute_force.nearest(layout.ids, vectors, 0)
    first_block = replace(layout, blocks=layout.blocks[:1])
    _, candidates = scan.survivors(
        first_block[:1], np.array([expected[-1][1]]), first_block
    )
    assert {vec_id for vec_id, _ in expected} <= set(candidates) and len(
        candidates
    ) < 200
    _, ids, distances = scan.nearest(layout[:1], np.array([math.inf]), layout, 10)
    assert list(zip(ids, distances)) == expected


def test_scan_skips_duplicates_that_cannot_reach_top_k():
    vectors = make_clustered_vectors(900, spread=2)
    scan = DimensionScan.random(64)
    vectors[::3] = vectors[0]
    layout = scan.lay_out(np.arange(900), vectors)
    assert sorted(layout[::-1].first_copies(11).ids) == [
        n for n in range(900) if n % 3 or n <= 30
    ]
    for query in (0, 1, 30, 897):
        _, ids, distances = scan.nearest(
            layout[query : query + 1], np.array([math.inf]), layout[::-1], 10
        )
        assert list(zip(ids, distances)) == brute_force.nearest(
            layout.ids, vectors, query
        )


@pytest.mark.parametrize("spread", [0, 2])
def test_recall_against_brute_force_with_exact_scores(spark, spread):
    vectors = make_clustered_vectors(6000, spread)
    index, actual = run_neighbour_search(spark, vectors)
    expected = {
        query: brute_force.nearest(np.arange(6000), vectors, query)
        for query in range(0, 6000, 50)
    }
    assert index.sizes.sum() == 6000 and {
        len(neighbours) for neighbours in actual.values()
    } == {10}
    assert (
        np.mean(
            [pair in actual[query] for query in expected for pair in expected[query]]
        )
        >= 0.95
    )
    assert probes_for_recall(index, 10, 0.98) < (4 if spread else len(index.sizes))


def test_handles_heavily_duplicated_vector(spark):
    vectors = make_clustered_vectors(1800, spread=2)
    vectors[::3] = vectors[0]
    _, actual = run_neighbour_search(spark, vectors, tile_rows=8)
    assert actual[0] == [(vec_id, 0.0) for vec_id in range(3, 33, 3)]
    assert actual[150] == actual[1650] == [(vec_id, 0.0) for vec_id in range(0, 30, 3)]


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (2, [1, 2]),
        (1, [1, -2]),
        (1, [9, 9]),
        (-3, [4, 4]),
        (None, [1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    df = make_vectors_df(spark, *zip(*rows, *enumerate(invalid_vectors, 100)))
    result = search(build_index(df), df.filter("vec_id = 0 OR vec_id >= 100"))
    assert sorted(result.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, -3, 5.0)]


def test_returns_empty_for_empty_or_single_row_inputs(spark):
    empty_df = make_vectors_df(spark, [], [])
    single_row_df = make_vectors_df(spark, [0], [[1.0]])
    for indexed_df, query_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
    ):
        assert search(build_index(indexed_df), query_df).count() == 0


def test_searches_only_vectors_of_the_same_dimension(spark):
    df = make_vectors_df(
        spark, range(6), [[1, 0], [1, 0, 0], [4, 4], [1, 2, 0], [1, 1], [7]]
    )
    result = search(build_index(df), df.filter("vec_id IN (0, 1, 5)"))
    assert sorted(result.collect()) == [(0, 1, 4, 1.0), (0, 2, 2, 5.0), (1, 1, 3, 2.0)]


def test_multiple_blocks_and_tiles_preserve_recall_without_shuffling_indexed_vectors(
    spark, written_plans
):
    vectors = make_clustered_vectors(3000, spread=2)
    _, actual = run_neighbour_search(spark, vectors, tile_rows=50, block_bytes=25_000)
    expected = {
        query: brute_force.nearest(np.arange(3000), vectors, query)
        for query in range(0, 3000, 50)
    }
    assert (
        np.mean(
            [pair in actual[query] for query in expected for pair in expected[query]]
        )
        >= 0.95
    )
    scan_plans = [plan for plan in written_plans if "MapInArrow" in plan]
    shuffled_columns = [
        columns
        for plan in scan_plans
        for columns in re.findall(r"\) Exchange\n(.*)", plan)
    ]
    assert len(shuffled_columns) == len(scan_plans) >= 4 and not re.search(
        "vector|rotated", "".join(shuffled_columns)
    )
