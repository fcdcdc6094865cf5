"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides hash their word k-grams and keep the minimum hash of each sliding window. Identical passages select
identical hashes, so joining on these fingerprints finds every shared span of the window length while looking up
less than a third of the k-grams. Each match is then extended over the surrounding words, which also rules out
hash collisions. Only built-in functions are used, and the corpus is scanned once. A fixed-maximum-size Bloom
filter removes nearly all of the corpus before the joins, even when the benchmark is too large to broadcast.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.joins import document_key, lookup, without_documents
from cohortline.llm.spans import bind
from cohortline.operators.sieve import apply_bloom_filter

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# A mark packs a k-gram's fingerprint into the high bits and its position into the low bits, so the minimum mark
# is the leftmost minimum hash.
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Winnowing:
    """Fingerprint selection that is guaranteed to detect any shared sequence of `span` words."""

    span: int

    def marks(self, words: Column) -> Column:
        """Return the distinct marks selected by the sliding windows of `span` words."""
        gram_size = min(self.span, max(2, (self.span + 1) // 2))
        hashes = _rolling_reduce(
            F.transform(words, lambda word: F.xxhash64(F.lit(self.span), word)),
            gram_size,
            F.xxhash64,
        )
        marks = F.transform(
            hashes,
            lambda value, i: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(
                i.cast("long")
            ),
        )
        minima = F.array_distinct(
            _rolling_reduce(marks, self.span - gram_size + 1, F.least)
        )
        return F.when(F.size(words) >= self.span, minima).otherwise(F.array())


def _rolling_reduce(
    values: Column, length: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `length` values by recursively combining its two halves, which may overlap."""
    if length == 1:
        return values
    shift = length // 2

    def combine_halves(halves: Column) -> Column:
        n_windows = F.size(halves) - shift
        return F.zip_with(
            F.slice(halves, 1, n_windows),
            F.slice(halves, shift + 1, n_windows),
            lambda a, b: combine(a, b),
        )

    return bind(_rolling_reduce(values, length - shift, combine), combine_halves)


def tokenize_words(text: Column) -> Column:
    """Split text into words made of ASCII letters, digits and non-ASCII characters.

    Only A to Z are lowercased. Null text yields an empty array.
    """
    normalised = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalised, " "), "")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report the overlap of each row of `docs` with `benchmark`, which has `item_id` and `text` columns.

    A window is `window` consecutive words of a benchmark item, or the whole item if it is shorter. A document
    word is a hit if it lies within an occurrence of a window. Items with a null id produce hits but are not
    listed, duplicate items count once, and an empty benchmark produces no hits. Null text has no words.

    Returns:
        `doc_id`, `n_words`, `n_hit`, the matched `item_ids` as sorted strings, and the `spans` of consecutive
        hits, each with a zero-based `start` and an exclusive `end`.
    """
    hits = F.col("hits")
    starts = F.filter(
        hits, lambda position, i: ~F.get(hits, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        hits, lambda position, i: ~F.get(hits, i + 1).eqNullSafe(position + 1)
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    hit_positions = F.when(
        F.col("found"), F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    return (
        _find_occurrences(docs, benchmark, window)
        .groupBy("key", "n_words")
        .agg(
            F.count_if("is_first").cast("int").alias("copies"),
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set(hit_positions)))
            ).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), "copies")))
        .select(
            "key.doc_id",
            "n_words",
            F.size(hits).cast("long").alias("n_hit"),
            "item_ids",
            spans.alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` reports no hits."""
    return without_documents(
        docs,
        _find_occurrences(docs, benchmark, window)
        .filter("found")
        .select("key")
        .distinct(),
    )


def _find_occurrences(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return one `found` row per occurrence of a window, plus one `is_first` row per row of `docs`.

    Thousands of windows may share the fingerprint of a common phrase. To avoid join fan-out, a match is extended
    only once per distinct shape (offset and length), of which there are few, and the words it covers are then
    looked up. Every join matches at most one row.
    """
    windows = lookup(_build_window_index(benchmark, window), "benchmark-windows")
    shapes = windows.groupBy("fingerprint").agg(
        F.collect_set(F.struct("offset", "length")).alias("shapes")
    )
    shapes = lookup(shapes, "benchmark-fingerprints")
    span_lengths = sorted(
        span for (span,) in windows.select("span").distinct().collect()
    )
    start = F.col("position") - F.col("offset")
    candidate_text = F.array_join(
        F.slice("context", start - F.col("context_start") + 1, F.col("length")), " "
    )
    return (
        _find_seed_matches(docs, shapes.select("fingerprint"), span_lengths, window)
        .join(shapes, "fingerprint", "left")
        .select("*", F.inline_outer("shapes"))
        .filter(
            F.col("is_first") | start.between(0, F.col("n_words") - F.col("length"))
        )
        .select(
            "key",
            "n_words",
            "is_first",
            "length",
            start.alias("start"),
            F.when(F.col("is_first"), F.concat(F.lit(" "), "fingerprint"))
            .otherwise(candidate_text)
            .alias("window"),
        )
        .join(windows.select("window", "item_ids"), "window", "left")
        .withColumn("found", F.col("item_ids").isNotNull())
        .filter("is_first OR found")
    )


def _find_seed_matches(
    docs: DataFrame, fingerprints: DataFrame, span_lengths: list[int], window: int
) -> DataFrame:
    """Return an `is_first` row per document, plus each mark that may match `fingerprints` with its context words."""
    words = F.col("words")
    marks = F.concat(
        F.array(F.lit(None).cast("long")),
        *(Winnowing(span).marks(words) for span in span_lengths),
    )
    position = F.col("mark").bitwiseAND(_POSITION_MASK).cast("int")
    context_start = F.greatest(position - window, F.lit(0))
    # Salt the join key of rows without a mark with a value no fingerprint can equal. Null keys would all be
    # shuffled to one task.
    salted_key = F.xxhash64("key").bitwiseOR(1)
    doc_marks = (
        docs.select(
            document_key(docs).alias("key"), tokenize_words(docs["text"]).alias("words")
        ).select("key", "words", marks.alias("marks"))
        # A plain explode would make Spark filter on the marks first, computing them twice.
        .select("key", "words", F.explode_outer("marks").alias("mark"))
    )
    return apply_bloom_filter(doc_marks, F.col("mark"), fingerprints).select(
        "key",
        F.coalesce(F.col("mark").bitwiseAND(~_POSITION_MASK), salted_key).alias(
            "fingerprint"
        ),
        F.size(words).cast("long").alias("n_words"),
        position.isNull().alias("is_first"),
        position.alias("position"),
        context_start.alias("context_start"),
        F.when(
            position.isNotNull(), F.slice(words, context_start + 1, 2 * window)
        ).alias("context"),
    )


def _build_window_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window with its item ids, its selected fingerprint and that fingerprint's offset.

    Short items are winnowed with their length rounded down to a power of two, so only a few span lengths are needed.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    words, length = F.col("words"), F.size("window")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
    span_lengths = sorted(
        {window, *(1 << power for power in range(window.bit_length()))}, reverse=True
    )
    marks = {
        span: Winnowing(span).marks(F.col("window"))[0].alias("mark")
        for span in span_lengths
    }
    candidates = (
        F.when(length >= span, F.struct(F.lit(span).alias("span"), mark))
        for span, mark in marks.items()
    )
    return (
        benchmark.select(
            F.col("item_id").cast("string").alias("item_id"),
            tokenize_words(F.col("text")).alias("words"),
        )
        .select(
            "item_id",
            F.explode(
                F.transform(starts, lambda start: F.slice(words, start, window))
            ).alias("window"),
        )
        .filter(length > 0)
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .select("window", "item_ids", F.coalesce(*candidates).alias("chosen"))
        .select(
            F.array_join("window", " ").alias("window"),
            length.alias("length"),
            "item_ids",
            "chosen.span",
            F.col("chosen.mark").bitwiseAND(~_POSITION_MASK).alias("fingerprint"),
            F.col("chosen.mark").bitwiseAND(_POSITION_MASK).cast("int").alias("offset"),
        )
    )
