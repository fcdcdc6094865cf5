"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated before the search, so exact duplicates add no comparisons. Two fingerprints within
Hamming distance `r` match on at least one of any `r + 1` disjoint bit groups (Manku, Jain and Das Sarma, 2007),
so those groups serve as bucket keys. Oversized buckets are split recursively on their remaining bits, which
preserves every matching pair.

Within a bucket, fingerprints are transposed into bit planes: one machine word holds the same bit of 64
fingerprints. Carry-save adders compute the Hamming distance to all 64 at once, and a block is pruned once all 64
counters have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortline.functions.reshape import union_by_name
from cohortline.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from cohortline.llm.joins import document_key, lookup, without_documents
from cohortline.llm.tasks import run_ids_and_positions, distribute_library
from cohortline.sources.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed integer, by bitwise majority vote over its XXH64 shingle hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += _unpack_bits(hash_batch).sum(0, dtype=np.uint16)
    majority_bits = np.packbits(
        2 * bit_counts > len(words) - shingle_size + 1, bitorder="little"
    )
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Text is tokenized on ASCII whitespace, with only A-Z lowercased. A text shorter than `shingle_words` forms a
    single shingle. A bit set in exactly half of the shingle hashes resolves to 0. Null and empty texts have
    fingerprint 0 and are matched like any other. A null id is used as `component_id` only if all ids in the group
    are null.

    Args:
        radius: Maximum Hamming distance at which two fingerprints match.
        max_bucket: Bucket size above which a bucket is split. Affects performance only, never the result.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius, max_bucket).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_bucket: int = 512
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each of the `near_duplicate_groups` unchanged.

    Ties on id are broken by a hash of the text, then by the remaining columns.
    """
    duplicates = _assign_duplicate_groups(
        docs, shingle_words, radius, max_bucket
    ).filter("has_copies")
    canonical_counts = duplicates.filter("key = first").groupBy("key").count()
    tied_keys = lookup(
        canonical_counts.filter("count > 1").select("key"), "repeated-rows"
    )
    deduplicated = without_documents(
        docs, duplicates.filter("key != first").select("key").union(tied_keys)
    )
    if tied_keys.isEmpty():
        return deduplicated
    tied_docs = docs.join(
        tied_keys, document_key(docs) == tied_keys["key"], "left_semi"
    )
    rows = tied_docs.select(document_key(docs).alias("key"), F.struct("*").alias("row"))
    return deduplicated.union(
        rows.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs `i < j < ends[i]` whose fingerprints are within Hamming distance `radius`."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T
    bit_planes = np.ascontiguousarray(
        np.packbits(bits, axis=1, bitorder="little")
    ).view(np.uint64)
    starts = np.arange(1, len(fingerprints) + 1)
    probe, block_offset = run_ids_and_positions(
        np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    )
    block = starts[probe] // 64 + block_offset
    rejected = ~_lane_mask_from(starts[probe] - 64 * block) | _lane_mask_from(
        ends[probe] - 64 * block
    )

    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = [
        np.full(len(probe), _ALL_LANES_MASK * np.uint64(bias >> digit & 1))
        for digit in range(counter_width)
    ]
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            bit_planes[i, block] ^ (bits[i, probe] * _ALL_LANES_MASK)
            for i in (bit, bit + 1)
        )
        parity = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ parity,
            diff_a & diff_b | counters[0] & parity,
        )
        for digit in range(1, counter_width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        rejected |= carry
        if bit % 8 == 6:
            active = np.flatnonzero(rejected != _ALL_LANES_MASK)
            probe, block, rejected, *counters = (
                values[active] for values in (probe, block, rejected, *counters)
            )
    match_idx, lane = np.nonzero(_unpack_bits(~rejected))
    return probe[match_idx], 64 * block[match_idx] + lane


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build an edge list with the same connected components as the close pairs among distinct fingerprints.

    Emits at most one edge per bucket member.
    """

    def build_edges(rows: np.ndarray) -> pa.RecordBatch:
        bucket_ids = _compute_bucket_ids(rows)
        left, right = find_close_pairs(
            rows[:, 2], np.searchsorted(bucket_ids, bucket_ids, "right"), radius
        )
        return contract_to_stars(rows[left, 2], rows[right, 2])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_rows = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.concatenate([pending_rows, np.column_stack(batch.columns)])
            bucket_ids = _compute_bucket_ids(rows)
            pending_rows = rows[bucket_ids == bucket_ids[-1]]
            yield build_edges(rows[bucket_ids < bucket_ids[-1]])
        yield build_edges(pending_rows)

    if not 0 <= radius < 64 or max_bucket < 1:
        raise ValueError(
            "the radius is from 0 to 63, and a bucket holds at least one fingerprint"
        )
    distribute_library(fingerprints.sparkSession)
    buckets = _assign_buckets(fingerprints, radius, max_bucket).select(
        "mask", "shared", "fingerprint"
    )
    return (
        buckets.repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared")
        .mapInArrow(process_partition, EDGE_SCHEMA)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, its group's canonical key as `first`, and a `has_copies` flag."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    distribute_library(docs.sparkSession)
    hashed = docs.select(
        document_key(docs), fingerprint_udf(docs["text"].cast("binary"))
    ).toDF("key", "fingerprint")
    hashed = materialize(hashed, "fingerprints")
    precedence = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    distinct = hashed.groupBy("fingerprint").agg(
        F.min(precedence).alias("precedence"), F.count("*").alias("n_rows")
    )
    distinct = materialize(distinct, "distinct-fingerprints")

    roots = connected_components(
        build_fingerprint_edges(distinct.select("fingerprint"), radius, max_bucket)
    )
    roots = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members = materialize(
        distinct.join(roots, "fingerprint", "left")
        .filter("root IS NOT NULL OR n_rows > 1")
        .select(
            "fingerprint", "precedence", F.coalesce("root", "fingerprint").alias("root")
        ),
        "group-members",
    )
    canonical_keys = lookup(
        members.groupBy("root").agg(F.min("precedence")["key"].alias("first")),
        "group-firsts",
    )
    groups = lookup(
        members.join(canonical_keys, "root").select("fingerprint", "first"), "groups"
    )
    return hashed.join(groups, "fingerprint", "left").select(
        "key",
        "fingerprint",
        F.coalesce("first", "key").alias("first"),
        F.col("first").isNotNull().alias("has_copies"),
    )


def _assign_buckets(fingerprints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Assign fingerprints to buckets keyed by a bit `mask` and the `shared` value of the masked bits.

    Splitting always terminates: at most `2 ** n` distinct fingerprints can match on all but `n` bits.
    """
    bucket_cols, bucketed_dfs = ["mask", "shared"], []
    df, masks = fingerprints.withColumn("mask", F.lit(0).cast("long")), [0]
    while masks:
        refined_masks = F.create_map(
            *(
                F.lit(item)
                for mask in masks
                for item in (np.int64(mask), _refine_mask(mask, radius))
            )
        )
        df = df.select(
            "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        df = (df.distinct() if bucketed_dfs else df).withColumn(
            "shared", F.expr("fingerprint & mask")
        )
        bucket_sizes = df.groupBy(bucket_cols).count()
        oversized = lookup(
            bucket_sizes.filter(F.col("count") > max(max_bucket, 2**radius)).select(
                bucket_cols
            ),
            "large-buckets",
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        bucketed_dfs.append(
            df.join(oversized, bucket_cols, "left_anti") if masks else df
        )
        if masks:
            df = materialize(
                df.join(oversized, bucket_cols, "left_semi"), "crowded-fingerprints"
            )
    return union_by_name(bucketed_dfs)


def _refine_mask(mask: int, radius: int) -> np.ndarray:
    """Split the unset bits of `mask` into `radius + 1` groups and return `mask` extended with each group."""
    unset_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    ).view(np.int64)
    return np.array(
        [
            np.bitwise_or.reduce(group) | mask
            for group in np.array_split(unset_bits, radius + 1)
        ]
    )


def _compute_bucket_ids(rows: np.ndarray) -> np.ndarray:
    return np.cumsum((rows[:, :2] != np.roll(rows[:, :2], 1, axis=0)).any(1))


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return np.where(
        start_lane >= 64,
        np.uint64(0),
        _ALL_LANES_MASK << start_lane.clip(0, 63).astype(np.uint64),
    )
