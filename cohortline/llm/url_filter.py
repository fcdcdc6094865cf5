"""URL allowlist and blocklist filtering backed by sorted arrays of digests.

Tasks write the rules table as shards, each sorted by the XXH64 of its keys. Every executor keeps one copy of
the shards on disk, which its tasks memory-map, so millions of rules use no heap and the URLs are never
shuffled. Keys are looked up in batches by binary search, and each hit is compared with the stored key to rule
out hash collisions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortline.llm.spans import lower_ascii
from cohortline.llm.tasks import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    distribute_library,
)
from cohortline.sources import files
from cohortline.sources.scratch import new_temp_path

ALLOW, BLOCK = "allow", "block"

# Must match the seed of Spark's xxhash64, which hashes the stored keys.
_HASH_SEED = 42
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ENTRY_SCHEMA = pa.schema(
    {
        "digest": pa.int64(),
        "key": pa.large_binary(),
        "path_lengths": pa.list_(pa.int32()),
        "verdict": pa.string(),
    }
)


@dataclass(frozen=True)
class RuleIndex:
    """Sharded index of URL rules that references its shard files by name. A key is a host, or a host plus a path.

    Each host entry stores the `path_lengths` of its rules in bytes, so only path prefixes of those lengths are probed.
    """

    shards: tuple[str, ...]
    n_shards: int
    most_labels: int
    digest_mask: int

    def find(self, keys: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Table]:
        """Look up `keys`, returning the indices of the matched keys and their entries."""
        encoded_keys = keys.dictionary_encode()
        hashes = np.fromiter(
            map(
                xxh64_intdigest, encoded_keys.dictionary.to_pylist(), repeat(_HASH_SEED)
            ),
            np.uint64,
        )
        digests = (hashes.view(np.int64) & self.digest_mask)[
            encoded_keys.indices.to_numpy()
        ]
        shard_ids = digests % self.n_shards
        matched_indices = [np.zeros(0, np.intp)]
        matched_entries = []
        for name in self.shards:
            entries = pa.ipc.open_stream(
                pa.memory_map(SparkFiles.get(name))
            ).read_next_batch()
            shard_digests = entries["digest"].to_numpy()
            key_idx = np.flatnonzero(shard_ids == shard_digests[0] % self.n_shards)
            entry_idx = np.searchsorted(shard_digests, digests[key_idx])
            while len(key_idx):
                digest_matches = (entry_idx < len(shard_digests)) & (
                    shard_digests.take(entry_idx, mode="clip") == digests[key_idx]
                )
                key_idx = key_idx[digest_matches]
                entry_idx = entry_idx[digest_matches]
                key_matches = np.asarray(
                    pc.equal(entries["key"].take(entry_idx), keys.take(key_idx))
                )
                matched_indices.append(key_idx[key_matches])
                matched_entries.append(entries.take(entry_idx[key_matches]))
                key_idx = key_idx[~key_matches]
                entry_idx = entry_idx[~key_matches] + 1
        return np.concatenate(matched_indices), pa.Table.from_batches(
            matched_entries, _ENTRY_SCHEMA
        )

    def longest_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.StructArray:
        """Return the longest matching `rule` and its `verdict` for each URL, breaking ties by the longer host."""
        url_idx, domains = _domain_suffixes(hosts, self.most_labels)
        domain_hits, entries = self.find(domains)
        path_lengths, (path_bytes, offsets) = entries[
            "path_lengths"
        ].combine_chunks(), to_bytes_and_offsets(paths)
        domain_idx = domain_hits[pc.list_parent_indices(path_lengths).to_numpy()]
        lengths = path_lengths.flatten().to_numpy()
        in_bounds = lengths <= np.diff(offsets)[url_idx[domain_idx]]
        domain_idx = domain_idx[in_bounds]
        lengths = lengths[in_bounds]
        key_parts = domains.take(domain_idx), _gather_byte_ranges(
            path_bytes, offsets[url_idx[domain_idx]], lengths
        )
        rule_hits, entries = self.find(
            pc.binary_join_element_wise(*key_parts, pa.scalar(b"", pa.large_binary()))
        )

        rules = entries["key"].cast(pa.string())
        matches = {
            "rule": rules,
            "verdict": entries["verdict"],
            "size": pc.utf8_length(rules),
            "domain": domain_idx[rule_hits],
        }
        ranked = (
            pa.table(matches)
            .drop_null()
            .sort_by([("size", "descending"), ("domain", "ascending")])
        )
        best = ranked.take(
            pc.index_in(
                np.arange(len(hosts)), pa.array(url_idx[ranked["domain"].to_numpy()])
            )
        )
        return pa.StructArray.from_arrays(
            [best[0].combine_chunks(), best[1].combine_chunks()], ["rule", "verdict"]
        )


def build_rule_index(
    rules: DataFrame, shard_keys: int = 250_000, digest_bits: int = 64
) -> RuleIndex:
    """Index a table of `host`, `path` and `verdict`, and distribute the shards to the executors.

    A path must be empty or start with a slash. A null path is treated as empty and matches every URL on the host.
    Rules with no host, or with a verdict other than allow or block, are ignored. If a rule has both verdicts,
    block takes precedence.

    Args:
        shard_keys: Target number of keys per shard, which bounds how much a task sorts and how much is copied at once.
        digest_bits: Digest length in bits. Shorter digests collide more often, which slows lookups but never
            changes a verdict.
    """
    spark = rules.sparkSession
    digest_mask = -1 if digest_bits == 64 else (1 << digest_bits) - 1
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    keys = valid_rules.selectExpr(
        "stack(2, host, octet_length(path), NULL, host || path, NULL, verdict) AS (key, size, verdict)"
    )
    entries = keys.groupBy("key").agg(
        F.collect_set("size").alias("path_lengths"), F.max("verdict").alias("verdict")
    )
    n_rules, max_labels = valid_rules.agg(
        F.count("*"), F.max(F.size(F.split("host", r"\.")))
    ).first()
    n_shards = max(math.ceil(2 * n_rules / shard_keys), 1)

    distribute_library(spark)
    serialized_shards = (
        entries.withColumn("digest", F.xxhash64("key").bitwiseAND(digest_mask))
        .withColumn("shard", F.pmod("digest", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(_serialize_shard, "content binary")
    )
    # Spark's text writer copies the bytes unchanged to any file system. Its trailing newline is harmless because it
    # comes after Arrow's end-of-stream marker.
    shard_dir = files.qualify_path(spark, new_temp_path(spark, "url-rules"))
    serialized_shards.selectExpr("string(content)").write.option(
        "maxRecordsPerFile", 1
    ).text(shard_dir, compression="none")
    part_files = (
        name for name in files.list_dir(spark, shard_dir) if name.startswith("part-")
    )
    shards = tuple(
        name
        for name in part_files
        if files.size_in_bytes(spark, files.join(shard_dir, name))
    )
    for name in shards:
        spark.sparkContext.addFile(files.join(shard_dir, name))
    return RuleIndex(shards, n_shards, max_labels or 1, digest_mask)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Return each page's `page_id`, the `host` and `path` parsed from its `url`, and the matching `rule` and `verdict`.

    The host follows the first `://` and has A-Z lowercased; the path ends before `?` or `#`. Both are empty
    if the URL is null or has no `://`. A rule matches its host and all subdomains when its path is a prefix of
    the URL's path. If no rule matches, `rule` is null and `verdict` is `default`.
    """

    @F.arrow_udf("rule string, verdict string")
    def longest_rule_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return index.longest_rules(hosts, paths)

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return (
        pages.select("page_id", lower_ascii(host).alias("host"), path.alias("path"))
        .withColumn("found", longest_rule_udf("host", "path"))
        .select(
            "page_id",
            "host",
            "path",
            "found.rule",
            F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _serialize_shard(entries: pa.Table) -> pa.Table:
    """Serialize a shard as an uncompressed, single-batch Arrow IPC stream to allow zero-copy reads."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _ENTRY_SCHEMA) as writer:
        writer.write_table(
            entries.select(_ENTRY_SCHEMA.names)
            .cast(_ENTRY_SCHEMA)
            .sort_by("digest")
            .combine_chunks()
        )
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _domain_suffixes(
    hosts: pa.Array, max_labels: int
) -> tuple[np.ndarray, pa.LargeBinaryArray]:
    """Return row indices and each host's domain suffixes of up to `max_labels` labels, longest first per host."""
    host_bytes, offsets = to_bytes_and_offsets(hosts)
    dot_positions = np.flatnonzero(host_bytes == ord("."))
    row_idx = np.concatenate(
        [np.arange(len(hosts)), np.searchsorted(offsets, dot_positions, "right") - 1]
    )
    starts = np.concatenate([offsets[:-1], dot_positions + 1])
    ends = offsets[row_idx + 1]
    within_limit = (
        np.searchsorted(dot_positions, ends) - np.searchsorted(dot_positions, starts)
        < max_labels
    )
    return row_idx[within_limit], _gather_byte_ranges(
        host_bytes, starts[within_limit], (ends - starts)[within_limit]
    )


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.LargeBinaryArray:
    offsets = lengths_to_offsets(lengths)
    gathered = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(gathered)],
    )
