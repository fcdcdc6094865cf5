import random
import re

import pytest
from pyspark.sql import functions as F

from cohortline.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
    tokenize_words,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    count_rows,
    make_corpus_df,
    make_edge_case_documents,
    make_text,
)
from tests.support import get_query_plan

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").withColumn(
        "window", F.lit("clashing")
    )


def assert_matches_brute_force(spark, documents, items, window=10):
    actual = find_contamination(
        make_corpus_df(spark, documents), make_items_df(spark, items), window
    ).collect()
    expected = brute_force.contamination([text for _, text in documents], items, window)
    assert count_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            *(pos for span in row.spans for pos in range(*span)),
            *row.item_ids,
        )
        for row in actual
    ) == count_rows(
        (doc_id, n, len(hits), *hits, *ids)
        for (doc_id, _), (n, hits, ids) in zip(documents, expected)
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    documents = [
        (1, "So: Two, THREE four-five six\nseven eight nine ten eleven!"),
        (2, "two three four five six seven eight nine ten and eleven twelve"),
        (3, f"{BENCHMARK_ITEM} x {BENCHMARK_ITEM} {BENCHMARK_ITEM}"),
    ]
    result_df = find_contamination(
        make_corpus_df(spark, documents),
        make_items_df(spark, [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM)]),
    )
    assert sorted(result_df.collect()) == [
        (1, 11, 10, ["10", "9"], [(1, 11)]),
        (2, 12, 0, [], []),
        (3, 37, 36, ["10", "9"], [(0, 12), (13, 37)]),
    ]


@pytest.mark.parametrize("window", [1, 4, 10])
def test_small_vocabulary_with_many_ties_matches_brute_force(spark, window):
    rng = random.Random(window)
    documents = [
        (n, " ".join(rng.choices("aab", k=rng.randint(0, 60)))) for n in range(150)
    ]
    items = [
        (n, " ".join(rng.choices("abbc" if n < 8 else "aab", k=n // 2)))
        for n in range(34)
    ]
    assert_matches_brute_force(spark, documents, items, window)


def test_edge_case_documents_and_items_match_brute_force(spark, either_join):
    documents = make_edge_case_documents()
    suffix = " ".join(documents[-1][1].split()[-11:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, "..."),
        (None, make_text(905)),
        (4, "ONE"),
        (5, make_text(906)[:200]),
    ]
    assert_matches_brute_force(
        spark, documents, [*items, (6, "İstanbul École"), (7, "école")]
    )


def test_text_ending_mid_window_matches_only_shorter_item(spark):
    texts = [make_text(seed, 10).split() for seed in range(20)]
    items = [
        (10 * n + size, " ".join(words[:size]))
        for n, words in enumerate(texts)
        for size in (9, 10)
    ]
    assert_matches_brute_force(
        spark,
        [(n, " ".join(["so", *words[:9]])) for n, words in enumerate(texts)],
        items,
    )


def test_phrase_shared_by_many_items_and_documents_matches_brute_force(
    spark, either_join
):
    phrase = "which of the following statements is most likely true"
    items = [(n, f"{phrase} of case{n} today") for n in range(400)]
    documents = [
        (n, f"quiz {n}: {phrase} {'of' if n % 50 == 0 else 'in'} case{n} today")
        for n in range(300)
    ]
    assert_matches_brute_force(spark, documents, items)


def test_clean_text_is_not_shuffled_with_large_benchmark(spark, shuffled_joins):
    def random_words(seed):
        rng = random.Random(seed)
        return " ".join(f"w{rng.getrandbits(30)}" for _ in range(1000))

    docs_df = make_corpus_df(spark, [(n, random_words(n)) for n in range(100)])
    result_df = find_contamination(
        docs_df, make_items_df(spark, [(1, " ".join(random_words(7).split()[:20]))])
    )
    assert [(row.doc_id, row.n_hit) for row in result_df.collect() if row.n_hit] == [
        (7, 20)
    ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_query_plan(result_df)
    )
    assert 100 < max(map(float, shuffle_row_counts)) < 200


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, BENCHMARK_ITEM)])
    assert_matches_brute_force(spark, [(1, BENCHMARK_ITEM), (2, None)], [])


def test_drops_only_contaminated_row_for_duplicate_id(spark, either_join):
    documents = [
        *make_edge_case_documents(100),
        (907, BENCHMARK_ITEM),
        (None, f"so {BENCHMARK_ITEM}"),
    ]
    docs_df = make_corpus_df(spark, documents)
    clean_df = drop_contaminated(docs_df, make_items_df(spark, [(1, BENCHMARK_ITEM)]))
    assert count_rows(clean_df, "doc_id", "text") == count_rows(documents[:-2])
    assert_extra_columns_preserved(clean_df, docs_df)


def test_winnowing_selects_under_one_third_of_ngrams(spark):
    words_df = make_corpus_df(spark, [(1, make_text(1, 5000))]).select(
        tokenize_words(F.col("text")).alias("words")
    )
    assert (
        5000 / 6
        < words_df.select(F.size(Winnowing(10).marks(F.col("words")))).first()[0]
        < 5000 / 3
    )


def test_corpus_is_scanned_and_tokenized_once_without_python_udfs(spark, sample_dir):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_query_plan(find_contamination(docs_df, benchmark_df))
    assert plan.count("documents.parquet") == plan.count("translate(") == 1
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)
