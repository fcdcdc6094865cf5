"""Score documents with a recurrent language model trained on the full corpus.

Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended per document. The network
predicts symbols: each frequent word has a dedicated symbol, and all other words share symbols by suffix hash.
Within a shared symbol, word probabilities use add-one smoothed corpus counts, so unseen words also get a probability.

Training makes one pass over all documents, split into a few stages. Each stage trains one replica of the network
per shard, and Spark averages their parameters (McDonald, Hall and Mann, 2010). A document's hash determines its
stage, shard and position within the shard, so the model is independent of file layout, partitioning and cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.gru import END_SYMBOL, Network, NetworkShape, Trainer
from cohortline.llm.tasks import (
    batches_of,
    to_list_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    share,
    split_words,
    distribute_library,
)
from cohortline.sources.scratch import materialize, new_temp_path

_END_TOKEN = ""
_BYTES_PER_WORD_SLOT = 48
_DUPLICATES_PER_GROUP = 256
# Parameters are averaged in fixed point with this unit, because integer sums are order-independent.
_FIXED_POINT_UNIT = 2.0**-48
_BATCH_BYTES = 3 * 1024 * 1024
# Documents are scored in parallel, so many must be buffered to keep the batch full while a long one is processed.
_SCORING_BATCH_TOKENS = 5_000_000
# Approximate memory overhead of one document's statistics, measured in tokens.
_TOKENS_PER_TALLY = 20


@dataclass(frozen=True)
class Vocabulary:
    """The end token followed by the most frequent words in descending count order, with their mapping to symbols."""

    words: pa.Array
    counts: np.ndarray
    shape: NetworkShape

    @property
    def own_symbols(self) -> int:
        """The number of symbols dedicated to a single word. The remaining symbols are shared."""
        return self.shape.symbols - _num_shared_symbols(self.shape)

    def look_up(self, words: pa.Array, among: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and frequency rank. The rank is -1 for words outside the top `among`."""
        ranks = (
            pc.index_in(words, value_set=self.words[:among]).fill_null(-1).to_numpy()
        )
        has_own_symbol = (ranks >= 0) & (ranks < self.own_symbols)
        symbols = np.where(
            has_own_symbol, ranks, self.own_symbols + _hash_suffixes(words, self.shape)
        )
        return symbols.astype(np.min_scalar_type(self.shape.symbols)), ranks


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its corpus statistics.

    Attributes:
        counts: The `word` and `count` of every training token. Kept as a DataFrame because it grows with the corpus.
        mass: For each symbol, the sum of count + 1 over its words, including one unseen word.
    """

    lexicon: Broadcast[Vocabulary]
    parameters: np.ndarray
    counts: DataFrame
    mass: np.ndarray
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    stages: int = 4,
    learning_rate: float = 0.02,
    max_vocab_slots: int = 250_000,
    shard_tokens: int = 500_000,
) -> LanguageModel:
    """Count and train on every token in `docs`. Duplicate rows count each time; a null text is one end token.

    Counts are exact. If `docs` is empty, the network predicts a uniform distribution over symbols.

    Args:
        stages: Number of parameter averaging rounds. Each stage reads as much data as all earlier stages combined.
        learning_rate: Adam learning rate for the first stage. It decays with each stage.
        max_vocab_slots: Capacity of the broadcast vocabulary; a word uses one slot per 48 bytes. Counts for all
            other words are joined in, so values beyond the network's symbol count affect only performance.
        shard_tokens: Approximate number of tokens used to train each replica.
    """
    spark = docs.sparkSession
    counts = _count_tokens(docs, shape)
    vocab = _build_vocabulary(counts, shape, max_vocab_slots)
    suffix_stats = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    mass = _compute_symbol_mass(vocab, suffix_stats)
    broadcast_vocab = share(spark, vocab)
    parameters = Network.untrained(shape, mass).flat
    training_data = _materialize_symbols(docs, broadcast_vocab, stages)
    for stage, n_tokens in sorted(
        training_data.groupBy("stage").agg(F.sum("n_tokens")).collect()
    ):
        shard = F.pmod(
            F.shiftright("lot", stages), F.lit(math.ceil(n_tokens / shard_tokens))
        )
        shards = training_data.filter(F.col("stage") == stage).withColumn(
            "shard", shard
        )
        parameters = _train_and_average(
            shards, n_tokens, Network(shape, parameters), learning_rate / (stage + 1)
        )
    return LanguageModel(
        broadcast_vocab,
        parameters,
        counts,
        mass,
        sum(row[1] for row in suffix_stats),
        sum(row[2] for row in suffix_stats),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log-likelihood of each document. A null or empty text is scored as a single end token.

    Returns:
        `doc_id`, `n_tokens`, `n_known` (tokens seen in training), and two log10 probabilities: `base_score` from
        unigram counts with add-one smoothing, and the model's `score`.
    """
    broadcast_vocab = model.lexicon
    broadcast_model = share(docs.sparkSession, (model.parameters, np.log10(model.mass)))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, log_mass = broadcast_model.value
        network = Network(broadcast_vocab.value.shape, parameters)
        for buffered in _coalesce_batches(
            _compute_unigram_stats(batch, broadcast_vocab.value, log_mass)
            for batch in batches
        ):
            symbols, stats = zip(*buffered)
            rows = pa.concat_batches(stats)
            log_likelihoods = network.log_likelihoods(
                np.concatenate(symbols), rows["n_tokens"].to_numpy()
            ) / math.log(10)
            yield rows.append_column("of_symbols", pa.array(log_likelihoods))

    schema = (
        "n_tokens long, n_listed long, of_counts double, of_mass double, unlisted array<string>, "
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, of_symbols double"
    )
    # Materialize the generated row ids so they are stable before being used as a join key.
    scored = (
        docs.select("doc_id", "text")
        .mapInArrow(score_partition, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )
    with batches_of(docs.sparkSession, _BATCH_BYTES):
        scored = materialize(scored, "scored-documents")
    rare_word_stats = (
        scored.select("row", F.explode("unlisted").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("of_rare_counts"),
        )
    )
    log_count_sum = F.col("of_counts") + F.coalesce("of_rare_counts", F.lit(0.0))
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("of_symbols") + log_count_sum - F.col("of_mass")).alias("score"),
    )


def _num_shared_symbols(shape: NetworkShape) -> int:
    return max(shape.symbols // 4, 1)


def _hash_suffixes(words: pa.Array, shape: NetworkShape) -> np.ndarray:
    """Hash each word's last two bytes, which best indicate its language, inflection and punctuation."""
    content, offsets = to_bytes_and_offsets(words)
    padded = np.concatenate([np.zeros(2, np.uint8), content])
    ends = offsets[1:]
    lengths = np.diff(offsets)
    suffixes = padded[1:].take(ends) * (lengths > 0) + np.uint16(256) * (
        padded.take(ends) * (lengths > 1)
    )
    return (
        ((np.arange(1 << 16) * 0x9E3779B1 >> 16) % _num_shared_symbols(shape))
        .astype(np.int32)
        .take(suffixes)
    )


def _count_tokens(docs: DataFrame, shape: NetworkShape) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"].fill_null(""))[0].dictionary_encode()
            tokens = pa.concat_arrays(
                [words.dictionary, pa.array([_END_TOKEN], words.dictionary.type)]
            )
            counts = np.append(np.bincount(words.indices.to_numpy()), len(batch))
            yield pa.record_batch(
                {
                    "word": tokens,
                    "ending": _hash_suffixes(tokens, shape),
                    "count": counts,
                }
            )

    distribute_library(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, ending int, count long"
    )
    with batches_of(docs.sparkSession, _BATCH_BYTES):
        return materialize(
            partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
            "token-counts",
        )


def _build_vocabulary(
    counts: DataFrame, shape: NetworkShape, max_slots: int
) -> Vocabulary:
    """Select the words with the highest count per slot, using a histogram of a few hundred bins at any corpus size."""
    word_counts = counts.filter(F.col("word") != _END_TOKEN)
    word_slots = F.ceil(F.octet_length("word") / _BYTES_PER_WORD_SLOT)
    histogram_bin = F.floor(8 * F.log2(F.col("count") / word_slots))
    min_bin, total_slots = math.inf, 0
    for bin_id, n_slots in sorted(
        word_counts.groupBy(histogram_bin).agg(F.sum(word_slots)).collect(),
        reverse=True,
    ):
        total_slots += n_slots
        min_bin = bin_id if total_slots <= max_slots else min_bin
    selected = (
        word_counts.filter(histogram_bin >= min_bin)
        .union(counts.filter(F.col("word") == _END_TOKEN))
        .toArrow()
    )
    is_end = pc.equal(selected["word"], _END_TOKEN)
    words = selected.filter(pc.invert(is_end)).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return Vocabulary(
        pa.concat_arrays(
            [pa.array([_END_TOKEN], words["word"].type), *words["word"].chunks]
        ),
        np.append(
            selected.filter(is_end)["count"].to_numpy().sum(), words["count"].to_numpy()
        ),
        shape,
    )


def _compute_symbol_mass(
    vocab: Vocabulary, suffix_stats: list[tuple[int, int, int]]
) -> np.ndarray:
    """Compute symbol mass from per-suffix token and distinct word counts, subtracting words with a dedicated symbol."""
    mass = np.ones(vocab.shape.symbols, np.int64)
    for suffix_hash, n_tokens, n_words in suffix_stats:
        mass[vocab.own_symbols + suffix_hash] += n_tokens + n_words
    dedicated_counts = vocab.counts[: vocab.own_symbols]
    suffix_hashes = _hash_suffixes(vocab.words[: len(dedicated_counts)], vocab.shape)
    mass[: len(dedicated_counts)] += dedicated_counts
    np.subtract.at(
        mass,
        vocab.own_symbols + suffix_hashes,
        dedicated_counts + (dedicated_counts > 0),
    )
    return mass


def _append_end_symbols(symbols: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.insert(symbols, lengths_to_offsets(n_words)[1:], END_SYMBOL)


def _encode_texts(texts: pa.Array, vocab: Vocabulary) -> pa.Array:
    """Encode each text as a sequence of symbols packed into bytes."""
    words, row_indices = split_words(texts)
    n_words = np.bincount(row_indices, minlength=len(texts))
    symbols = _append_end_symbols(
        vocab.look_up(words, among=vocab.own_symbols)[0], n_words
    )
    offsets = (lengths_to_offsets(n_words + 1) * symbols.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(symbols)]
    )


def _compute_unigram_stats(
    docs: pa.RecordBatch, vocab: Vocabulary, log_mass: np.ndarray
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the encoded symbols, plus each document's unigram statistics and out-of-vocabulary words."""
    texts = docs["text"].fill_null("")
    words, row_indices = split_words(texts)
    symbols, ranks = vocab.look_up(words, among=len(vocab.words))
    oov_indices = np.flatnonzero(ranks < 0)
    log_counts = np.append(np.log10(vocab.counts + 1), 0)
    n_words, n_oov = (
        np.bincount(rows, minlength=len(texts))
        for rows in (row_indices, row_indices[oov_indices])
    )
    stats = {
        "n_tokens": n_words + 1,
        "n_listed": n_words - n_oov + (vocab.counts[END_SYMBOL] > 0),
        "of_counts": np.bincount(row_indices, log_counts.take(ranks), len(texts))
        + log_counts[END_SYMBOL],
        "of_mass": np.bincount(row_indices, log_mass.take(symbols), len(texts))
        + log_mass[END_SYMBOL],
        "unlisted": to_list_array(words.take(oov_indices), n_oov),
        "doc_id": docs["doc_id"],
    }
    return _append_end_symbols(symbols, n_words), pa.record_batch(stats)


def _coalesce_batches(
    batches: Iterator[tuple[np.ndarray, pa.RecordBatch]],
) -> Iterator[list]:
    buffered, n_tokens = [], 0
    for symbols, stats in batches:
        buffered.append((symbols, stats))
        n_tokens += len(symbols) + _TOKENS_PER_TALLY * len(stats)
        if n_tokens >= _SCORING_BATCH_TOKENS:
            yield buffered
            buffered, n_tokens = [], 0
    if buffered:
        yield buffered


def _materialize_symbols(
    docs: DataFrame, broadcast_vocab: Broadcast[Vocabulary], stages: int
) -> DataFrame:
    """Write `symbols` partitioned by `stage`. Duplicate rows are split into groups, each with its own `lot` hash."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = _encode_texts(batch["text"].fill_null(""), broadcast_vocab.value)
            yield pa.record_batch({"id_hash": batch["id_hash"], "symbols": symbols})

    bytes_per_symbol = np.min_scalar_type(broadcast_vocab.value.shape.symbols).itemsize
    training_data = (
        docs.select(F.xxhash64("doc_id").alias("id_hash"), "text")
        .mapInArrow(encode_partition, "id_hash long, symbols binary")
        .groupBy("id_hash", "symbols")
        .count()
        .selectExpr(
            "*", f"explode(sequence(0L, count - 1, {_DUPLICATES_PER_GROUP}L)) AS first"
        )
        .selectExpr("*", f"least(count - first, {_DUPLICATES_PER_GROUP}) AS copies")
        .selectExpr("symbols", "copies", "xxhash64(id_hash, symbols, first) AS lot")
        .selectExpr(
            "*", f"copies * octet_length(symbols) DIV {bytes_per_symbol} AS n_tokens"
        )
        .selectExpr(
            "*", f"length(bin(2 * pmod(lot, {1 << (stages - 1)}) + 1)) - 1 AS stage"
        )
    )
    path = new_temp_path(docs.sparkSession, "training-symbols")
    with batches_of(docs.sparkSession, _BATCH_BYTES):
        training_data.write.parquet(path, partitionBy="stage")
    return docs.sparkSession.read.schema(training_data.schema).parquet(path)


def _train_and_average(
    shards: DataFrame, n_tokens: int, initial_network: Network, learning_rate: float
) -> np.ndarray:
    """Train one replica per shard and average their parameters, weighted by each shard's fraction of `n_tokens`."""
    shape = initial_network.shape
    parameters = initial_network.flat

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in ("lot", "symbols")])
        packed = (
            shard["symbols"]
            .take(np.repeat(np.arange(len(shard)), shard["copies"]))
            .combine_chunks()
        )
        symbols = to_bytes_and_offsets(packed)[0].view(
            np.min_scalar_type(shape.symbols)
        )
        trainer = Trainer(Network(shape, parameters.copy()), learning_rate)
        trainer.learn(symbols)
        fixed_point_params = np.rint(
            trainer.network.flat.astype(np.float64)
            * (len(symbols) / n_tokens / _FIXED_POINT_UNIT)
        )
        return pa.table(
            {
                "place": np.arange(len(fixed_point_params)),
                "units": fixed_point_params.astype(np.int64),
            }
        )

    grouped_by_shard = shards.select("shard", "lot", "symbols", "copies").groupBy(
        "shard"
    )
    sums = (
        grouped_by_shard.applyInArrow(train_shard, "place long, units long")
        .groupBy("place")
        .agg(F.sum("units"))
        .toArrow()
    )
    return (sums.sort_by("place")[1].to_numpy() * _FIXED_POINT_UNIT).astype(np.float32)
