"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword of +1 and -1, and one logistic classifier over hashed n-grams predicts each bit.
A text is assigned the language with the nearest codeword under loss-weighted decoding (Escalera, Pujol and
Radeva, 2010): each bit is weighted by its classifier's confidence and its training accuracy for that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.joins import lookup
from cohortline.llm.tasks import (
    to_list_array,
    share,
    iter_text_slices,
    iter_strings,
    distribute_library,
)

UNDETERMINED = "und"

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_BATCH_BYTES = 1 << 20
_MAX_BATCH_TEXTS = 64
_MIN_STEPS = 300
_EXAMPLES_PER_STEP = 10
_SAMPLING_BUCKETS = 1 << 40
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A model with one row of `codewords` and `trust` (bit weights) per language and one `weights` column per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit margins into codeword similarities, normalized to sum to 1."""
        positive_weights = self.trust * (self.codewords > 0)
        negative_weights = self.trust * (self.codewords < 0)
        distances = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        similarities = np.exp(
            (distances.min(1, keepdims=True) - distances) * self.codewords.shape[1]
        )
        return similarities / similarities.sum(1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to five languages, else a Hadamard code. Codewords differ in half their bits."""
    if n_languages <= 5:
        rows = np.array([0, 1, 2, 4, 8][:n_languages], np.int64)
        n_columns = 1 << max(n_languages - 1, 0)
    else:
        rows = np.arange(n_languages)
        n_columns = 1 << (n_languages - 1).bit_length()
    return np.where(
        np.bitwise_count(rows[:, None] & np.arange(1, n_columns)) % 2, -1, 1
    ).astype(np.float32)


def train_language_id_model(
    docs: DataFrame, max_examples: int = 3000
) -> LanguageIdModel:
    """Train on the `text` and `lang` of at most `max_examples` full documents, sampled evenly across languages.

    Rows with no language or no letters are dropped. Sampling is based on a hash of the text, so it is
    independent of ids and row order, and duplicate texts count once.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"], max_rows=_MAX_BATCH_TEXTS):
                dense = _extract_features(texts)
                n_nonzero = np.count_nonzero(dense, 1)
                rows = batch.select(["lang", "lot"]).slice(offset, len(texts))
                rows = rows.append_column(
                    "grams",
                    to_list_array(np.nonzero(dense)[1].astype(np.int16), n_nonzero),
                )
                yield rows.append_column(
                    "features", to_list_array(dense[dense != 0], n_nonzero)
                )
                offset += len(texts)

    distribute_library(docs.sparkSession)
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    labelled = labelled.withColumn(
        "lot", F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    )
    language_counts = lookup(
        labelled.groupBy("lang").agg(F.approx_count_distinct("lot").alias("n_texts")),
        "languages",
    )
    examples = (
        labelled.join(language_counts, "lang")
        .select("lang", (F.col("lot") * F.col("n_texts")).alias("lot"), "text")
        .filter(F.col("lot") < max_examples / max(language_counts.count(), 1))
        .distinct()
        .mapInArrow(
            featurize,
            "lang string, lot double, grams array<short>, features array<float>",
        )
        .orderBy("lot", "lang")
        .limit(max_examples)
        .toArrow()
    )
    return _fit_classifiers(examples.combine_chunks())


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, min_lead: float = 0.8
) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` (0 to 1), `runner_up` and `ambiguous`.

    Predictions use only the text. A prediction is ambiguous if the top score leads by less than `min_lead`; ties
    are broken alphabetically. Null texts and texts with no letters are labelled `und` with a score of 0, as is
    every text if the model has no languages.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double, runner_up string, ambiguous boolean")
    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        # The first two columns are sentinels for "undetermined" and "no runner-up". They win when all scores are 0.
        scores = np.zeros((len(texts), 2 + len(local_model.languages)))
        if local_model.languages and len(texts):
            chunks = iter_text_slices(texts, max_rows=_MAX_BATCH_TEXTS)
            margins = np.concatenate(
                [_extract_features(chunk) @ local_model.weights for chunk in chunks]
            )
            similarities = np.maximum(
                local_model.decode(margins.astype(np.float64)), np.finfo(float).tiny
            )
            scores[:, 2:] = similarities * np.asarray(has_letter)[:, None]
        best, second = np.argsort(-scores, axis=1, kind="stable")[:, :2].T
        best_score, second_score = (
            scores[np.arange(len(texts)), column] for column in (best, second)
        )
        labels = pa.array([UNDETERMINED, None, *local_model.languages], pa.string())
        columns = [
            labels.take(best),
            best_score,
            labels.take(np.maximum(second, 1)),
            best_score - second_score < min_lead,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "runner_up", "ambiguous"]
        )

    prediction = identify(docs["text"], _has_letter(docs["text"]))
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed byte n-grams, after lowercasing and removing punctuation."""
    counts = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row, text in zip(counts, iter_strings(texts)):
        normalized = f" {text.lower()} ".encode().translate(_LETTERS_ONLY_TABLE)
        while b"  " in normalized:
            normalized = normalized.replace(b"  ", b" ")
        # Overlapping 32-bit reads give every 4-gram; their low bytes give the shorter n-grams.
        ngrams = np.ndarray(
            len(normalized) - 1, "<u4", normalized + b"  ", strides=(1,)
        )
        for start in range(0, len(ngrams), _MAX_BATCH_BYTES):
            chunk = ngrams[start : start + _MAX_BATCH_BYTES].copy()
            hashed = np.concatenate(
                [chunk, chunk & 0xFFFFFF, chunk & 0xFFFF]
            ) * np.uint32(0x9E3779B1)
            row += np.bincount(
                hashed >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
            ).astype(np.float32)
    return _sqrt_frequencies(counts)


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    counts /= np.maximum(counts.sum(1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _thinned(examples: pa.Table, random: np.random.Generator) -> np.ndarray:
    """Return features for a random-size sample of each example's n-grams, so that training also covers short texts."""
    rows = np.asarray(pc.list_parent_indices(examples["grams"]))
    ngrams = np.asarray(pc.list_flatten(examples["grams"]))
    sample_sizes = 10 ** random.uniform(1, 3, examples.num_rows)
    counts = np.zeros((examples.num_rows, _NUM_FEATURES), np.float32)
    counts[rows, ngrams] = random.poisson(
        sample_sizes[rows] * np.square(pc.list_flatten(examples["features"]))
    )
    return _sqrt_frequencies(counts)


def _fit_classifiers(examples: pa.Table) -> LanguageIdModel:
    """Fit logistic regressions for all bits at once with mini-batch AdaGrad. The step count scales with sample size."""
    languages, labels = np.unique(
        np.array(examples["lang"].to_pylist(), object), return_inverse=True
    )
    code_matrix = codewords(len(languages))
    weights = np.zeros((_NUM_FEATURES, code_matrix.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-5)
    rng = np.random.default_rng(0)
    for _ in range(
        max(_MIN_STEPS, len(labels) // _EXAMPLES_PER_STEP) if code_matrix.size else 0
    ):
        batch_indices = rng.integers(len(labels), size=_MAX_BATCH_TEXTS)
        features = _thinned(examples.take(batch_indices), rng)
        targets = code_matrix[labels[batch_indices]]
        gradient = features.T @ (
            (np.tanh(features @ weights / 2) - targets) / (2 * len(batch_indices))
        )
        squared_gradient_sum += gradient * gradient
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)

    n_correct = np.ones(code_matrix.shape)
    for start in range(0, len(labels), _MAX_BATCH_TEXTS):
        batch = slice(start, start + _MAX_BATCH_TEXTS)
        np.add.at(
            n_correct,
            labels[batch],
            (_thinned(examples[batch], rng) @ weights) * code_matrix[labels[batch]] > 0,
        )
    return LanguageIdModel(
        tuple(languages),
        code_matrix,
        n_correct / np.maximum(n_correct.sum(1, keepdims=True), 1),
        weights,
    )
