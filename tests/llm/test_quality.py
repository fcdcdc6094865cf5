import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortline.llm.boosting import fit_forest
from cohortline.llm.quality import (
    FEATURE_NAMES,
    drop_low_quality,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_rows,
    make_corpus_df,
    make_edge_case_documents,
    make_text,
)


def text_of(n: int) -> str:
    """Generate the nth test text. Every third text is synthetically corrupted."""
    words = make_text(n, 30 + n % 90).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 30),
    ]
    return " ".join(words) if n % 3 else corrupted_texts[n // 3 % 3]


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int").withColumn(
        "text", F.lit("clashing")
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_corpus_df(
        spark, [*((n, text_of(n)) for n in range(600)), *make_edge_case_documents(100)]
    )
    labels = [
        *((n, int(n % 3 > 0)) for n in range(600)),
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (5000, 0),
        (900, 0),
    ]
    return train_quality_model(docs, make_labels_df(spark, labels), max_examples=400)


def test_features_match_hand_computed_values():
    actual = dict(
        zip(
            FEATURE_NAMES,
            extract_text_features(pa.array(["Ab ab | 12.\nxyzw\nxyzw"]))[0],
        )
    )
    expected = {
        "upper_case": 1 / 21,
        "digits": 2 / 21,
        "symbols": 1 / 21,
        "line_breaks": 2 / 21,
        "word_length": 16 / 6,
    }
    expected |= {
        "words_without_letters": 2 / 6,
        "sentence_ends": 1 / 6,
        "stutter": 2 / 6,
        "top_word": 2 / 6,
    }
    expected |= {
        "repeated_1_grams": 2 / 6,
        "repeated_2_grams": 0,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["", "a", "a a", " ", "a b a b a b", *map(text_of, range(9)), "é", ""]
    unbatched_features = np.concatenate(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert extract_text_features(pa.array(["x", *texts])[1:]) == pytest.approx(
        unbatched_features
    )


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4)).round(1)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.5)).astype(float)
    forest = fit_forest(rows[:2000], labels[:2000], n_trees=30, depth=3, rate=0.3)
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.99

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            forest.prior + sum(get_leaf_value(tree, row) for tree in range(30))
            for row in rows[:50]
        ]
    )
    assert forest.probabilities(rows[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_drops_only_low_quality_held_out_documents(spark, model):
    docs = make_corpus_df(spark, [(n, text_of(n)) for n in range(1000, 1300)])
    filtered_df = drop_low_quality(docs, model)
    assert count_rows(filtered_df, "doc_id") == count_rows(
        [n] for n in range(1000, 1300) if n % 3
    )
    assert_extra_columns_preserved(filtered_df, docs)


def test_handles_edge_case_documents(spark, model):
    documents = make_edge_case_documents(400_000)
    scored = score_quality(make_corpus_df(spark, documents), model).collect()
    assert count_rows(row[:1] for row in scored) == count_rows(
        row[:1] for row in documents
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored
    )
    assert len({score for doc_id, score, _ in scored if doc_id in (900, 901)}) == 1


def test_handles_no_labels_single_class_and_empty_corpus(spark):
    docs = make_corpus_df(spark, [(1, "some text"), (2, None)])
    untrained_model = train_quality_model(
        make_corpus_df(spark, []), make_labels_df(spark, [])
    )
    assert count_rows(
        score_quality(docs, untrained_model, threshold=0.5)
    ) == count_rows([(1, 0.5, 1), (2, 0.5, 1)])
    assert (
        drop_low_quality(
            docs, train_quality_model(docs, make_labels_df(spark, [(1, 0), (2, 0)]))
        ).count()
        == 0
    )
    assert score_quality(make_corpus_df(spark, []), untrained_model).count() == 0


def test_boosting_matches_exhaustive_split_search():
    """With low-cardinality features, every value gets its own histogram bin, so the splits are exact."""
    rng = np.random.default_rng(4)
    rows = rng.integers(0, 12, (1500, 4)).astype(float)
    labels = (
        rows[:, 0] * rows[:, 1] + rng.normal(0, 20, 1500) > 6 * rows[:, 2]
    ).astype(float)

    def grow_tree(node_mask: np.ndarray, depth: int) -> np.ndarray:
        def score_split(*masks: np.ndarray) -> float:
            return sum(
                gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1) for mask in masks
            )

        splits = [
            (node_mask & (column <= value), node_mask & (column > value))
            for column in rows.T
            for value in range(12)
        ]
        valid_splits = [
            split
            for split in splits
            if depth and min(hessian[mask].sum() for mask in split) >= 0.1
        ]
        best_split = max(
            [(node_mask,), *valid_splits], key=lambda masks: score_split(*masks)
        )
        if len(best_split) == 1:
            return (
                node_mask
                * -0.3
                * gradient[node_mask].sum()
                / (hessian[node_mask].sum() + 1)
            )
        return sum(grow_tree(mask, depth - 1) for mask in best_split)

    margins = np.full(1500, np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    for _ in range(6):
        probabilities = 1 / (1 + np.exp(-margins))
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        margins += grow_tree(np.ones(1500, bool), 3)
    assert fit_forest(rows, labels, 6, 3, 0.3).probabilities(rows) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
