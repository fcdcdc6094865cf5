"""Byte-level BPE as a tree reduction.

Token sequences form a monoid: joining the encodings of two strings gives the encoding of their concatenation.
A string is therefore encoded by recursively splitting it down to single bytes and joining the encoded halves.

A token sequence is a valid encoding if and only if every adjacent pair is stable, meaning that it is unchanged
when re-encoded in isolation. This holds because the first merge across any token boundary would also occur within
that boundary's pair. A join therefore re-encodes only a window around the boundary, doubling the window until the
pairs at both edges are stable.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cohortline.llm.tasks import (
    to_list_array,
    to_bytes_and_offsets,
    share,
    iter_text_slices,
    iter_strings,
)
from cohortline.sources import files

# The published pre-tokenization pattern for byte-level vocabularies. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

Tokens = tuple[int, ...]

# Letters and digits assigned after Unicode 16. Public tokenizers treat them as symbols when splitting.
_RECENT_UNICODE_RANGES = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
    1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F"""
_RECENT_UNICODE_REGEX = re.compile(
    "[{}]".format(
        re.sub(
            r"(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_UNICODE_RANGES
        )
    )
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# A pre-token always ends where whitespace follows non-whitespace, regardless of context.
_SAFE_BOUNDARY_REGEX = regex.compile(r"\S(?=\s)")
_LEAF_SIZE = 1 << 14
_CACHE_MAX_ENTRIES = 1 << 18
_CACHE_MAX_KEY_LENGTH = 64


class _BoundedCache(dict):
    """Memoize a function for short keys, clearing the cache when it is full."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        result = self.function(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = result
        return result


class Tokenizer:
    """Byte-level BPE tokenizer. A token's id is also its merge rank: lower ranks merge first, leftmost on ties."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary holds every single byte")
        self.ranks = dict(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = _BoundedCache(self._encode_piece)
        self._subtrees = _BoundedCache(self.reduce)
        self._windows = _BoundedCache(self._reencode)

    def __reduce__(self):
        return Tokenizer, (self.ranks,)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Load a vocabulary from a local path or URI, defaulting to `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`.

        Each line contains a base64-encoded token and its rank.
        """
        path = path or files.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        content = (
            files.read_text(spark, path)
            if urlsplit(path).scheme
            else Path(path).read_text("ascii")
        )
        if content is None:
            raise FileNotFoundError(path)
        fields = content.split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids. Long texts are split at pre-token boundaries, which does not affect the result."""
        boundary = (
            _SAFE_BOUNDARY_REGEX.search(text, len(text) // 2)
            if len(text) > _LEAF_SIZE
            else None
        )
        if boundary:
            return np.concatenate(
                [
                    self.encode(text[: boundary.end()]),
                    self.encode(text[boundary.end() :]),
                ]
            )
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, _pretokenize(text))), np.int32
        )

    def decode(self, ids: pa.Array) -> bytes:
        """Decode token ids to bytes, splitting long inputs recursively. Null or unknown ids decode to U+FFFD."""
        if len(ids) > _LEAF_SIZE:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        clamped_ids = np.minimum(
            ids.fill_null(-1).to_numpy().astype(np.uint64), len(self._spellings) - 1
        )
        return to_bytes_and_offsets(self._spellings.take(clamped_ids))[0].tobytes()

    def reduce(self, content: bytes) -> Tokens:
        """Encode bytes by recursively splitting them in two and joining the results.

        Splitting at a power of two keeps repetitive input aligned, so cached subtrees can be reused.
        """
        if len(content) <= 1:
            return (self.ranks[content],) if content else ()
        split_index = 1 << ((len(content) - 1).bit_length() - 1)
        return self.join(
            self._subtrees[content[:split_index]], self._subtrees[content[split_index:]]
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = self._windows[left[-n_left:] + right[:n_right]]
            left_stable = n_left >= len(left) or self._stays(
                left[-n_left - 1], window[0]
            )
            right_stable = n_right >= len(right) or self._stays(
                window[-1], right[n_right]
            )
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    @cached_property
    def _spellings(self) -> pa.Array:
        ids = range(max(self.tokens) + 2)
        return pa.array(
            [self.tokens.get(token_id, "\ufffd".encode()) for token_id in ids],
            pa.large_binary(),
        )

    def _stays(self, *pair: int) -> bool:
        return self._windows[pair] == pair

    def _encode_piece(self, pretoken: str) -> bytes:
        content = pretoken.encode()
        return array(
            "i",
            (self.ranks[content],) if content in self.ranks else self.reduce(content),
        ).tobytes()

    def _reencode(self, window: Tokens) -> Tokens:
        """Apply BPE merges to a window's bytes in rank order. `ends` and `starts` form a doubly linked list."""
        content = b"".join(map(self.tokens.__getitem__, window))
        size, get_rank = len(content), self.ranks.get
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        pair_ranks = [get_rank(content[i : i + 2], -1) for i in range(size - 1)]
        heap = [
            (rank, i, i + 1, i + 2) for i, rank in enumerate(pair_ranks) if rank >= 0
        ]
        heapq.heapify(heap)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if ends[start] == boundary and ends[boundary] == end:
                ends[start], ends[boundary], starts[end] = end, 0, start
                for first, middle, last in (
                    (starts[start], start, end),
                    (start, end, ends[end]),
                ):
                    if (
                        first >= 0
                        and last <= size
                        and (rank := get_rank(content[first:last], -1)) >= 0
                    ):
                        heapq.heappush(heap, (rank, first, middle, last))
        return tuple(
            [
                self.ranks[content[start:end]]
                for start, end in enumerate(ends[:size])
                if end
            ]
        )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, *, decode: bool = False
) -> DataFrame:
    """Tokenize each document in full, returning `doc_id` and `token_ids`.

    Null or empty text produces an empty array. There are no special tokens.
    If `decode` is true, the same task also decodes the ids back to bytes in a `decoded` column.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                encodings = [
                    shared_tokenizer.value.encode(text) for text in iter_strings(texts)
                ]
                ids = to_list_array(
                    np.concatenate(encodings), [len(encoding) for encoding in encodings]
                )
                result = pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(offset, len(texts)),
                        "token_ids": ids,
                    }
                )
                yield (
                    result.append_column(
                        "decoded", _decode_batch(ids, shared_tokenizer.value)
                    )
                    if decode
                    else result
                )
                offset += len(texts)

    schema = f"{_doc_id_ddl(docs)}, token_ids array<int>" + (
        ", decoded binary" if decode else ""
    )
    return docs.select("doc_id", "text").mapInArrow(encode_partition, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the `decoded` bytes. A null array gives empty bytes."""
    shared_tokenizer = share(encoded_df.sparkSession, tokenizer)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode_batch(
                        batch["token_ids"], shared_tokenizer.value
                    ),
                }
            )

    return encoded_df.select("doc_id", "token_ids").mapInArrow(
        decode_partition, f"{_doc_id_ddl(encoded_df)}, decoded binary"
    )


def _pretokenize(text: str) -> list[str]:
    if _RECENT_UNICODE_REGEX.search(text):
        return [
            text[slice(*match.span())]
            for match in _SPLIT_REGEX.finditer(_RECENT_UNICODE_REGEX.sub("#", text))
        ]
    return _SPLIT_REGEX.findall(text, concurrent=False)


def _doc_id_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _decode_batch(token_ids: pa.ListArray, tokenizer: Tokenizer) -> pa.Array:
    return pa.array(
        [tokenizer.decode(ids.values) if ids.is_valid else b"" for ids in token_ids],
        pa.binary(),
    )
