import random

import numpy as np
import pyarrow as pa
import pytest

from cohortline.llm import simhash
from cohortline.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_rows,
    make_corpus_df,
    make_edge_case_documents,
    make_text,
)


def make_fingerprint_cluster(seed: int, size: int, max_flips: int) -> np.ndarray:
    """Generate distinct fingerprints within Hamming distance `max_flips` of a random centre."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size))
    return np.array(
        list({centre ^ sum(1 << bit for bit in bits) for bits in flips}), np.uint64
    ).view(np.int64)


@pytest.mark.parametrize(
    "text", ["", "a", "A b", "a b c", "a b c d", "a a a a a", " É\u00a0x\ty\x0bz\x1cw "]
)
def test_fingerprint_matches_brute_force(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_find_close_pairs_returns_pairs_within_radius_per_bucket(radius):
    values = np.tile(make_fingerprint_cluster(radius, 400, 6)[:150], 2)
    bucket_ends = np.repeat([1, 64, 66, 300], [1, 63, 2, 234])
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    expected_pairs = [
        (i, j)
        for i, j in zip(*np.nonzero(distances <= radius))
        if i < j < bucket_ends[i]
    ]
    assert (
        expected_pairs
        and sorted(zip(*simhash.find_close_pairs(values, bucket_ends, radius)))
        == expected_pairs
    )


def test_splitting_skewed_buckets_preserves_connectivity(spark, small_batches):
    values = np.unique(
        np.concatenate(
            [
                make_fingerprint_cluster(1, 1200, 8),
                *(make_fingerprint_cluster(seed, 3, 3) for seed in range(2, 100)),
            ]
        )
    )
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": values}))
    assert (
        max(
            count_rows(
                simhash._assign_buckets(fingerprints, 3, 150), "mask", "shared"
            ).values()
        )
        <= 150
    )
    roots = brute_force.components(
        simhash.build_fingerprint_edges(fingerprints, 3, 150).collect()
    )
    expected_roots = values[brute_force.hamming_groups(values.tolist(), 3)]
    assert [
        roots.get(value, value) for value in values.tolist()
    ] == expected_roots.tolist()


def test_connected_components_on_chain_star_and_random_edges(spark, small_batches):
    rng = random.Random(1)
    chain = rng.sample(range(-600, 0), 600)
    edges = [*zip(chain, chain[1:]), *((5000, n) for n in range(4000, 4500)), (9, 9)]
    edges += 2 * [(rng.randrange(10, 900), rng.randrange(10, 900)) for _ in range(500)]
    actual = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    )
    assert count_rows(actual) == count_rows(
        pair for pair in brute_force.components(edges).items() if pair[0] != pair[1]
    )


def make_near_duplicates():
    words = make_text(1, 600).split()
    return [
        (n, " ".join([*words[: 10 * n], "edit", *words[10 * n :]]))
        for n in range(1, 60)
    ]


def test_near_duplicate_groups_match_brute_force(spark, either_join):
    documents = [
        *make_near_duplicates(),
        *make_edge_case_documents(),
        (2000, make_text(908).upper()),
        (None, make_text(1, 600)),
    ]
    fingerprints = [brute_force.simhash(text) for _, text in documents]
    groups = brute_force.hamming_groups(fingerprints, 3)
    ids_by_group = {
        g: [
            doc_id
            for (doc_id, _), doc_group in zip(documents, groups)
            if doc_group == g and doc_id is not None
        ]
        for g in groups
    }
    assert len(set(groups)) < len(set(fingerprints)) - 10
    actual = simhash.near_duplicate_groups(make_corpus_df(spark, documents)).collect()
    assert count_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == count_rows(
        (doc_id, fingerprint, min(ids_by_group[group], default=None))
        for (doc_id, _), fingerprint, group in zip(documents, fingerprints, groups)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_join):
    docs = make_corpus_df(
        spark,
        [
            *make_edge_case_documents(100),
            (5, make_text(908)),
            (904, make_text(909, 100)),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert count_rows(deduplicated_df, "doc_id") == count_rows(
        [doc_id] for doc_id in (900, 903, 904, None, 906, 907, -909, 5)
    )
    assert (907, make_text(907)) in count_rows(deduplicated_df, "doc_id", "text")
    assert_extra_columns_preserved(deduplicated_df, docs)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_corpus_df(spark, [])).count() == 0
