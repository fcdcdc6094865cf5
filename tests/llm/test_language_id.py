import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortline.llm.language_id import (
    LanguageIdModel,
    codewords,
    identify_languages,
    train_language_id_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    count_rows,
    make_corpus_df,
    make_edge_case_documents,
    make_text,
)


def make_labelled_df(spark, *examples):
    languages = pa.array([lang for lang, _ in examples], pa.string())
    return make_corpus_df(spark, [(None, text) for _, text in examples], lang=languages)


@pytest.fixture(scope="module")
def code(spark):
    """Train a language ID model on class-imbalanced data that includes invalid rows."""
    languages = [*SYLLABLES] * 30 + ["en"] * 1500
    examples = [(lang, make_text(n, 40, lang)) for n, lang in enumerate(languages)]
    examples += [
        (None, make_text(1)),
        ("xx", None),
        ("xx", "123 ..."),
        *[examples[0]] * 50,
    ]
    return train_language_id_model(make_labelled_df(spark, *examples), max_examples=200)


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 16, 17, 100])
def test_codewords_differ_in_more_than_half_their_bits(n_languages):
    code_matrix = codewords(n_languages)
    hamming_distances = (code_matrix[:, None] != code_matrix).sum(2)[
        np.triu_indices(n_languages, 1)
    ]
    assert hamming_distances.min() > code_matrix.shape[1] / 2
    assert (np.abs(code_matrix.sum(0)) < n_languages).all()


def test_decoding_corrects_bit_errors_and_applies_bit_weights():
    code_matrix = codewords(5)
    model = LanguageIdModel(
        tuple("abcde"), code_matrix, np.full(code_matrix.shape, 1 / 15), np.empty(0)
    )
    corrupted_margins = 2 * code_matrix * np.where(np.arange(15) < 3, -1, 1)
    assert model.decode(corrupted_margins).argmax(1).tolist() == [0, 1, 2, 3, 4]

    tied_margins = code_matrix[:1] + code_matrix[1:2]
    matching_bits = code_matrix[0] == code_matrix[1]
    assert model.decode(tied_margins)[0, 0] == pytest.approx(
        model.decode(tied_margins)[0, 1]
    )
    model.trust[1] = matching_bits / matching_bits.sum()
    assert model.decode(tied_margins).argmax() == 1


def test_classifies_held_out_texts(spark, code):
    languages = [*SYLLABLES] * 40
    texts = [
        (n, make_text(-n - 10_000, 8, lang).upper()) for n, lang in enumerate(languages)
    ]
    predictions = sorted(
        identify_languages(make_corpus_df(spark, texts), code).collect()
    )
    assert code.languages == tuple(sorted(SYLLABLES))
    assert [row.lang_pred for row in predictions] == languages
    assert np.mean([row.ambiguous for row in predictions]) < 0.05


def test_flags_mixed_language_text_as_ambiguous(spark, code):
    mixed_texts = [
        (n, f"{make_text(1, n, 'ru')} {make_text(2, 200 - n, 'ja')}")
        for n in range(201)
    ]
    predictions = sorted(
        identify_languages(make_corpus_df(spark, mixed_texts), code).collect()
    )
    ambiguous = [row for row in predictions if row.ambiguous]
    assert ambiguous and all(
        {row.lang_pred, row.runner_up} == {"ru", "ja"} and 40 < row.doc_id < 170
        for row in ambiguous
    )


def test_handles_edge_case_documents(spark, code, small_batches):
    documents = [*make_edge_case_documents(200_000), (1, "123 — 😀")]
    predictions = identify_languages(make_corpus_df(spark, documents), code).collect()
    assert count_rows(row[:1] for row in predictions) == count_rows(
        row[:1] for row in documents
    )
    assert count_rows(
        row for row in predictions if row.lang_pred == "und"
    ) == count_rows(
        (doc_id, "und", 0.0, None, True) for doc_id in (900, 901, 902, None, 1)
    )
    assert {row.lang_pred for row in predictions if row.doc_id in (906, 907, -909)} == {
        "en"
    }
    assert all(0 <= row.score <= 1 for row in predictions)


def test_learns_language_with_only_duplicate_examples(spark):
    docs = make_labelled_df(
        spark, *3000 * [("ru", make_text(1, 20, "ru"))], ("en", make_text(1))
    )
    assert train_language_id_model(docs, max_examples=4).languages == ("en", "ru")


def test_handles_single_language_and_empty_inputs(spark):
    docs = make_corpus_df(spark, [(1, "word")])
    german_model = train_language_id_model(make_labelled_df(spark, ("de", "wort")))
    empty_model = train_language_id_model(make_labelled_df(spark))
    assert identify_languages(docs, german_model).collect() == [
        (1, "de", 1.0, None, False)
    ]
    assert identify_languages(docs, empty_model).collect() == [
        (1, "und", 0.0, None, True)
    ]
    assert identify_languages(make_corpus_df(spark, []), german_model).count() == 0


def reference_language_id(model: LanguageIdModel, text: str) -> tuple[str, float]:
    """Return the most likely language and its normalised score, looping over each n-gram and codeword bit."""
    letters = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = (
        (letters + b"  ")[i : i + width]
        for i in range(len(letters) - 1)
        for width in (2, 3, 4)
    )
    counts = Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 18 for ngram in ngrams
    )
    margins = sum(
        math.sqrt(n / counts.total()) * model.weights[feature].astype(float)
        for feature, n in counts.items()
    )
    scores = {}
    for language, bits, bit_weights in zip(
        model.languages, model.codewords, model.trust
    ):
        loss = sum(
            weight * math.log(1 + math.exp(-bit * margin))
            for bit, weight, margin in zip(bits, bit_weights, margins)
        )
        scores[language] = math.exp(-len(bits) * loss)
    best_language = max(scores, key=scores.get)
    return best_language, scores[best_language] / sum(scores.values())


def test_predictions_match_reference_on_short_and_mixed_texts(spark, code):
    texts = [
        f"{make_text(n, n, a)} 12, {make_text(n, 2, b).upper()}"
        for a in SYLLABLES
        for n, b in enumerate(SYLLABLES)
    ]
    predictions = sorted(
        identify_languages(
            make_corpus_df(spark, list(enumerate(texts))), code
        ).collect()
    )
    for row, text in zip(predictions, texts, strict=True):
        expected_language, expected_score = reference_language_id(code, text)
        assert row.lang_pred == expected_language and row.score == pytest.approx(
            expected_score, rel=1e-4
        )
