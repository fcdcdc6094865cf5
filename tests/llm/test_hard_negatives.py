import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortline.llm.hard_negatives import mine_hard_negatives
from cohortline.llm.residues import ResidueMatrix, exact_inner_products, select_primes
from tests.llm import brute_force
from tests.llm.corpora import embeddings, make_edge_case_vectors


def collect_hard_negatives(spark, rows, query_interval, **options):
    return sorted(
        mine_hard_negatives(
            embeddings(spark, rows), F.col("vec_id") % query_interval == 0, **options
        ).collect()
    )


@pytest.mark.parametrize("dimensions", [0, 1, 64, 2500])
@pytest.mark.parametrize("bits", [1, 8, 20, 29, 63])
def test_inner_products_are_exact_beyond_float_precision(dimensions, bits):
    left, right = np.random.default_rng(bits).integers(
        -(2**bits), 2**bits, (2, 9, dimensions)
    )
    expected = [
        [brute_force.clamp_to_long(sum(map(int.__mul__, a, b))) for b in right.tolist()]
        for a in left.tolist()
    ]
    assert (
        exact_inner_products(ResidueMatrix(left), ResidueMatrix(right)).tolist()
        == expected
    )


@pytest.mark.parametrize("value", [125, 126, 30_245, 30_246])
@pytest.mark.parametrize("dimensions", [1, 4097])
def test_inner_products_are_exact_at_max_residues_and_range_boundaries(
    value, dimensions
):
    rows = np.array([[value] * dimensions, [-value] * dimensions, [1] * dimensions])
    matrix = ResidueMatrix(rows)
    assert (
        exact_inner_products(matrix, matrix) == rows @ rows.T
    ).all() and matrix.modulo(251).dtype == np.float32


def test_unit_vectors_need_three_primes():
    assert select_primes(256 * 256) == (251, 241, 239)


def test_score_window_is_inclusive_and_empty_for_positives_scoring_below_zero(spark):
    values = {
        0: (1, "a"),
        1: (100, "a"),
        2: (-50, "a"),
        3: (0, "a"),
        4: (101, "b"),
        5: (100, "b"),
        6: (80, "c"),
    }
    values |= {
        7: (80, "b"),
        8: (79, "b"),
        9: (0, "b"),
        10: (-45, "b"),
        11: (-50, "b"),
        12: (90, None),
    }
    rows = [(vec_id, [value / 256], label) for vec_id, (value, label) in values.items()]
    expected = [
        (0, 1, 1, 5, 100, 100),
        (0, 1, 2, 6, 100, 80),
        (0, 1, 3, 7, 100, 80),
        (0, 3, 1, 9, 0, 0),
    ]
    assert collect_hard_negatives(spark, rows, 100) == expected


def test_handles_skewed_labels_and_duplicate_vectors_across_blocks(
    spark, small_batches
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 8))
    labels = rng.choice(list("aaaabcdefg"), 1500)
    matrix[::3] = matrix[0]
    rows = list(zip(range(1500), matrix.tolist(), labels.tolist()))
    assert collect_hard_negatives(
        spark, rows, 10, block_bytes=20_000
    ) == brute_force.hard_negatives(rows, 10)


def test_edge_case_vectors_match_brute_force(spark):
    rows = [
        (vec_id, vector, "aab"[i % 3])
        for i, (vec_id, vector) in enumerate(make_edge_case_vectors())
    ]
    rows += [
        (100 + i, vector, "b" if i % 5 else None)
        for i, (_, vector) in enumerate(make_edge_case_vectors())
    ]
    expected = brute_force.hard_negatives(rows, 1)
    assert expected and collect_hard_negatives(spark, rows, 1) == expected


@pytest.mark.parametrize("labels", ["", "a", "ab", "aa"])
def test_returns_empty_without_rows_positives_or_negatives(spark, labels):
    assert (
        collect_hard_negatives(
            spark, [(vec_id, [1.0], label) for vec_id, label in enumerate(labels)], 100
        )
        == []
    )
