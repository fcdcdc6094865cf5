"""Brute-force reference implementations of the corpus operators, independent of Spark and cohortline."""

from __future__ import annotations

import base64
import hashlib
import heapq
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
import xxhash


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def contamination(
    texts: Iterable[str | None], items: Iterable[tuple], window: int = 10
) -> list[tuple]:
    """Return each text's word count, contaminated word positions and matching benchmark item ids."""

    def tokenize_words(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    windows: dict[tuple[str, ...], set[str]] = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            windows.setdefault(words[start : start + window], set()).update(
                [] if item_id is None else [str(item_id)]
            )
    lengths = {len(words) for words in windows}
    results = []
    for words in map(tokenize_words, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in windows:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= windows[words[start : start + length]]
        results.append((len(words), sorted(hit_positions), sorted(matched_ids)))
    return results


def ngram_scores(
    training: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary token count and log10 probability with add-one smoothing."""
    counts = Counter(token for text in training for token in [*split_words(text), None])
    total = counts.total() + len(counts) + 1
    text_freqs = (
        [counts[token] for token in [*split_words(text), None]] for text in texts
    )
    return [
        (
            len(freq),
            np.count_nonzero(freq),
            math.fsum(np.log10(np.add(freq, 1) / total)),
        )
        for freq in text_freqs
    ]


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def simhash(text: str | None, width: int = 3) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).sum(
        0
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in `edges` to the smallest node in its connected component."""
    neighbours: dict[int, list[int]] = {}
    for a, b in edges:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    roots: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def hamming_groups(fingerprints: Sequence[int], radius: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(values ^ value) <= radius).tolist()
        for value in values
    )
    roots = components((i, j) for i, indices in enumerate(neighbours) for j in indices)
    return [roots[i] for i in range(len(values))]


@cache
def library_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_id: int, k: int = 10
) -> list[tuple[int, float]]:
    distances = np.sqrt(
        np.square(vectors.astype(np.float64) - vectors[ids == query_id]).sum(1)
    )
    order = [i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id]
    return [(int(ids[i]), float(distances[i])) for i in order[:k]]


def quantize_vectors(rows: Iterable[tuple]) -> dict[int, tuple]:
    """Index the valid (id, vector, ...) rows by id, quantizing each vector in steps of 1/256."""
    valid_rows = [
        (vec_id, vector, *rest)
        for vec_id, vector, *rest in rows
        if None not in (vec_id, vector, *rest)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return {
        vec_id: ([clamp_to_long(math.floor(256 * x)) for x in vector], *rest)
        for vec_id, vector, *rest in sorted(valid_rows, reverse=True)
    }


def clamp_to_long(value: int) -> int:
    return min(max(value, -(2**63)), 2**63 - 1)


def rank_by_inner_product(
    vectors: dict[int, tuple], query_id: int
) -> list[tuple[int, int]]:
    query_vector = vectors[query_id][0]
    scores = [
        (vec_id, clamp_to_long(sum(a * b for a, b in zip(query_vector, candidate))))
        for vec_id, (candidate, *_) in vectors.items()
        if vec_id != query_id and len(candidate) == len(query_vector)
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))


def top_products(rows: Iterable[tuple], every: int, k: int = 5) -> list[tuple]:
    vectors = quantize_vectors(rows)
    return [
        (query_id, rank, *pair)
        for query_id in sorted(vectors)
        if query_id % every == 0
        for rank, pair in enumerate(rank_by_inner_product(vectors, query_id)[:k], 1)
    ]


def hard_negatives(rows: Iterable[tuple], every: int) -> list[tuple]:
    vectors, triples = quantize_vectors(rows), []
    for anchor in (vec_id for vec_id in vectors if vec_id % every == 0):
        ranked, label = rank_by_inner_product(vectors, anchor), vectors[anchor][1]
        for positive, pos_score in [
            pair for pair in ranked if vectors[pair[0]][1] == label
        ][:5]:
            negatives = (pair for pair in ranked if vectors[pair[0]][1] != label)
            hard = [
                (n, score)
                for n, score in negatives
                if 80 * pos_score <= 100 * score <= 100 * pos_score
            ]
            triples += [
                (anchor, positive, rank, n, pos_score, score)
                for rank, (n, score) in enumerate(hard[:5], 1)
            ]
    return sorted(triples)


def find_min_cost_edits(
    roles: Sequence[str], defects: Sequence[str | None]
) -> tuple[int, str, tuple]:
    """Return the minimum cost, edit script and result, using uniform-cost search with ties broken by edit script.

    The result lists each turn's role and source row index, which is None for inserted turns.
    """
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, initials, result = heapq.heappop(heap)
        if (pos, initials[-1:]) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(roles) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        steps = [(3, "I", role, None) for role in ("user", "assistant")]
        if pos < len(roles):
            heapq.heappush(heap, (cost + 4, f"{audit}D", pos + 1, initials, result))
            if defects[pos] in (None, "truncated"):
                penalty = 3 * (defects[pos] == "truncated")
                steps += [
                    (penalty, "K", roles[pos], pos),
                    (penalty + 3, "R", "user", pos),
                    (penalty + 3, "R", "assistant", pos),
                ]
        for step_cost, edit, role, row_idx in steps:
            next_state = (
                pos + (edit != "I"),
                initials + (role[:1] or "?"),
                (*result, (role, row_idx)),
            )
            heapq.heappush(heap, (cost + step_cost, audit + edit, *next_state))


def repair_conversation(rows: Iterable[tuple[int | None, str, str]]) -> dict:
    """Return the defect counts, edits, repaired turns and digest for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    turn_numbers = {row[0] for row in rows} - {None}
    roles = [row[1] for row in rows]
    defects = []
    for i, (_, role, text) in enumerate(rows):
        stripped = text.strip(" \t\n\x0b\x0c\r")
        is_duplicate = (role, text) in (row[1:] for row in rows[:i])
        checks = {
            "blank": not stripped,
            "duplicate": is_duplicate,
            "truncated": not stripped.endswith(tuple(".!?")),
        }
        defects.append(
            next((defect for defect, applies in checks.items() if applies), None)
        )
    cost, audit, result = find_min_cost_edits(roles, defects)
    turns = [
        (role, "" if row_idx is None else rows[row_idx][2]) for role, row_idx in result
    ]
    return {
        "gaps": (
            clamp_to_long(max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers))
            if turn_numbers
            else 0
        ),
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairwise(roles)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, turns)).encode()
        ).hexdigest(),
        "turns": turns,
    }
