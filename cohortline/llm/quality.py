"""A text quality classifier: boosted trees over character, word and repetition features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.boosting import Forest, fit_forest
from cohortline.llm.joins import lookup
from cohortline.llm.tasks import (
    to_list_array,
    to_matrix,
    flatten_non_empty,
    to_bytes_and_offsets,
    share,
    iter_text_slices,
    split_words,
    distribute_library,
)

DEFAULT_THRESHOLD = 0.3

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "letters": string.ascii_letters.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "line_breaks": b"\n",
}
_IS_LETTER = np.isin(np.arange(256), list(_BYTE_CLASSES["letters"]))
_NGRAM_SIZES = (1, 2, 3, 5, 10)

FEATURE_NAMES = (
    "log_bytes",
    "byte_entropy",
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "words_without_letters",
    "sentence_ends",
    "stutter",
    "top_word",
    *(f"repeated_{n}_grams" for n in _NGRAM_SIZES),
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` values per text. Texts must be non-null; ratios with a zero denominator are 0."""
    lines, line_rows = flatten_non_empty(pc.split_pattern(texts, "\n"))
    line_codes = lines.dictionary_encode().indices.to_numpy().astype(np.uint64)
    repeated_lines, _ = _compute_repetition_ratios(line_codes, line_rows, len(texts))
    features = {
        **_extract_byte_features(texts),
        **_extract_word_features(texts),
        "repeated_lines": repeated_lines,
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Train on at most `max_examples` whole documents that have a `quality` of 0 or 1 in `labels`.

    Examples are sampled by a hash of `doc_id`. Other label values and labels with null or unknown ids are ignored;
    multiple labels for one id are averaged. With no training examples, every text scores 0.5.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [extract_text_features(batch).ravel() for batch in iter_text_slices(texts)]
        )
        return to_list_array(values, np.full(len(texts), len(FEATURE_NAMES)))

    distribute_library(docs.sparkSession)
    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(lookup(sampled_labels, "quality-labels"), "doc_id")
        .select(
            sample_key.alias("lot"),
            extract_features("text").alias("statistics"),
            "label",
        )
        .distinct()
        .orderBy("lot", "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = to_matrix(examples["statistics"], len(FEATURE_NAMES))
    return fit_forest(
        features, examples["label"].to_numpy(), n_trees, depth, learning_rate
    )


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and `predicted` (1 if `score >= threshold`, else 0).

    The score depends only on the text, and a null text is scored as an empty string.
    """
    scored = docs.select("doc_id", _predict_quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that score at least `threshold`, leaving their columns unchanged."""
    return docs.filter(_predict_quality(docs, model) >= threshold)


def _predict_quality(docs: DataFrame, model: Forest) -> Column:
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.probabilities(extract_text_features(batch))
                    for batch in iter_text_slices(texts)
                ]
            )
        )

    return predict(docs["text"])


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes, offsets = to_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    counts = np.stack(
        [
            np.bincount(text, minlength=256)
            for text in np.split(text_bytes, offsets[1:-1])
        ]
    )
    frequencies = counts / np.maximum(sizes, 1)[:, None]
    return {
        "log_bytes": np.log1p(sizes),
        "byte_entropy": -(
            frequencies * np.log(np.where(counts > 0, frequencies, 1))
        ).sum(1),
        **{
            name: frequencies[:, list(byte_values)].sum(1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, row_indices = split_words(texts)
    words = words.dictionary_encode()
    codes = words.indices.to_numpy().astype(np.intp)
    n_words = np.bincount(row_indices, minlength=len(texts))
    vocab_bytes, offsets = to_bytes_and_offsets(words.dictionary)
    lengths = np.diff(offsets)
    has_letter = np.logical_or.reduceat(_IS_LETTER[vocab_bytes], offsets[:-1])

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices[: len(values)], values, len(texts)) / np.maximum(
            n_words, 1
        )

    features = {
        "log_words": np.log1p(n_words),
        "word_length": mean_per_text(lengths[codes]),
        "short_words": mean_per_text((has_letter & (lengths <= 3))[codes]),
        "long_words": mean_per_text((lengths > 20)[codes]),
        "words_without_letters": mean_per_text(~has_letter[codes]),
        "sentence_ends": mean_per_text(
            (vocab_bytes[offsets[1:] - 1] == ord("."))[codes]
        ),
        "stutter": mean_per_text(
            (codes[1:] == codes[:-1]) & (row_indices[1:] == row_indices[:-1])
        ),
    }
    ngram_hashes = np.zeros(len(codes) + 1, np.uint64)
    for n in range(1, max(_NGRAM_SIZES) + 1):
        ngram_hashes = (ngram_hashes[:-1] + codes[n - 1 :].view(np.uint64)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        if n in _NGRAM_SIZES:
            same_text = row_indices[: len(ngram_hashes)] == row_indices[n - 1 :]
            repeat_ratio, top_ratio = _compute_repetition_ratios(
                ngram_hashes[same_text] >> np.uint64(16),
                row_indices[n - 1 :][same_text],
                len(texts),
            )
            features[f"repeated_{n}_grams"] = repeat_ratio
            features.setdefault("top_word", top_ratio)
    return features


def _compute_repetition_ratios(
    items: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the fraction of 48-bit items that repeat an earlier one and the top item's relative frequency."""
    unique_keys, counts = np.unique(
        row_indices.astype(np.uint64) << np.uint64(48) | items, return_counts=True
    )
    key_rows = (unique_keys >> np.uint64(48)).astype(np.intp)
    max_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(max_counts, key_rows, counts)
    totals = np.bincount(row_indices, minlength=n_rows)
    return (totals - np.bincount(key_rows, minlength=n_rows)) / np.maximum(
        totals, 1
    ), max_counts / np.maximum(totals, 1)
