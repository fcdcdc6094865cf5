"""Mine (anchor, positive, hard negative) triplets for contrastive training.

A hard negative has a different label from its anchor but scores nearly as high as one of the anchor's positives.
Scores are exact integer inner products, computed with float32 matrix products in a residue number system, so
results at a window boundary are reproducible across machines. The materialized vectors are scanned twice: first
for the positives among rows with the same label, then for the top negatives in each positive's score window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.residues import ResidueMatrix, exact_inner_products
from cohortline.llm.tasks import to_matrix, lengths_to_offsets, run_ids_and_positions
from cohortline.llm.vectors import (
    BLOCK_BYTES,
    TopKTracker,
    find_top_k_matches,
    quantise_vectors,
    clip_to_int64,
    iter_tiles,
    filter_valid_vectors,
)
from cohortline.sources.scratch import materialize

_ANCHOR_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 1024


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_pct: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the hardest negatives for each anchor and each of its top positives.

    `embeddings` must have `vec_id`, `embedding` and `label` columns. Rows are dropped if the id, label or vector
    is null, or if the vector contains a null or non-finite value. Duplicate ids are resolved by keeping the
    smallest row, ordered by vector and then label. Only vectors of the same dimension are compared; zero and empty
    vectors score 0. Results are ranked by descending score, with ties broken by the smaller id. If there are fewer
    positives or negatives than requested, all are returned; if there are none, no row is emitted. Scores are
    clipped to the int64 range.

    Args:
        is_anchor: Predicate on `vec_id` and `label` that selects the anchors.
        n_positives: Number of positives per anchor, chosen from the other rows with the same label.
        window_pct: Inclusive bounds on a negative's score, as percentages of the positive's score. The window
            is empty if the positive scores below zero.
        scale: Quantisation factor. Each component x is converted to the integer floor(`scale` * x).

    Returns:
        `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score` and `negative_score`.
    """
    quantised = quantise_vectors(
        filter_valid_vectors(embeddings.filter(F.col("label").isNotNull()), "label"),
        scale,
    )
    candidates = materialize(
        quantised.sortWithinPartitions("dimensions", "label", "vec_id"),
        "labelled-vectors",
    )
    anchors = candidates.filter(is_anchor).withColumnRenamed("vec_id", "query_id")

    scan = partial(_scan_for_positives, k=n_positives)
    positives = find_top_k_matches(
        candidates,
        anchors,
        scan,
        "query_id long, vec_id long, score long",
        n_positives,
        block_bytes,
    )
    positives_by_anchor = positives.groupBy("query_id").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives")
    )

    scan = partial(_scan_for_negatives, k=n_negatives, window_pct=window_pct)
    schema = (
        "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    return find_top_k_matches(
        candidates,
        anchors.join(positives_by_anchor, "query_id"),
        scan,
        schema,
        n_negatives,
        block_bytes,
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _Tile(NamedTuple):
    """Pairwise scores of anchors (by block index) against candidates (by id), with a mask of the eligible pairs."""

    anchors: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    wanted: np.ndarray


def _iter_scored_tiles(
    block: pa.Table, batches: Iterator[pa.RecordBatch], same_label: bool
) -> Iterator[_Tile]:
    """Yield each tile with an eligible pair. Both sides are sorted by label, so few tiles have same-label pairs."""
    dimensions = block["dimensions"][0].as_py()
    unique_labels = pc.unique(block["label"]).sort()
    labels = pc.index_in(block["label"], unique_labels).to_numpy()
    vectors = to_matrix(block["vector"], dimensions)
    anchor_batches = [
        (indices, ResidueMatrix(vectors[indices]))
        for indices in iter_tiles(np.argsort(labels), _ANCHOR_BATCH_SIZE)
    ]
    for rows in (
        rows for batch in batches for rows in iter_tiles(batch, _CANDIDATE_BATCH_SIZE)
    ):
        candidate_labels = (
            pc.index_in(rows["label"], unique_labels).fill_null(-1).to_numpy()
        )
        ids = rows["vec_id"].to_numpy()
        candidates = ResidueMatrix(to_matrix(rows["vector"], dimensions))
        for indices, anchors in anchor_batches:
            mask = (labels[indices, None] == candidate_labels) == same_label
            if mask.any():
                yield _Tile(
                    indices, ids, exact_inner_products(anchors, candidates), mask
                )


def _scan_for_positives(
    block: pa.Table, batches: Iterator[pa.RecordBatch], k: int
) -> dict[str, np.ndarray]:
    anchor_ids = block["query_id"].to_numpy()
    top_k = TopKTracker(len(block), k)
    for anchors, ids, scores, mask in _iter_scored_tiles(
        block, batches, same_label=True
    ):
        top_k.offer_matrix(
            anchors, ids, scores, mask & (anchor_ids[anchors, None] != ids)
        )
    anchor_idx, ids, scores = top_k.entries()
    return {"query_id": anchor_ids[anchor_idx], "vec_id": ids, "score": scores}


def _scan_for_negatives(
    block: pa.Table,
    batches: Iterator[pa.RecordBatch],
    k: int,
    window_pct: tuple[int, int],
) -> dict[str, np.ndarray]:
    """Run a top-k search per (anchor, positive) pair. Pairs with the same anchor share one row of scores."""
    positives = pc.list_flatten(block["positives"])
    positive_ids, positive_scores = (
        pc.struct_field(positives, name).to_numpy() for name in ("vec_id", "score")
    )
    n_windows = pc.list_value_length(block["positives"]).to_numpy()
    window_offsets = lengths_to_offsets(n_windows)
    top_k = TopKTracker(len(positive_ids), k)
    exact_scores = positive_scores.astype(object)
    low = clip_to_int64(-(-exact_scores * window_pct[0] // 100))
    high = clip_to_int64(exact_scores * window_pct[1] // 100)
    max_scores = np.maximum.reduceat(high, window_offsets[:-1])
    for anchors, ids, scores, mask in _iter_scored_tiles(
        block, batches, same_label=False
    ):
        row, position = run_ids_and_positions(n_windows[anchors])
        windows = window_offsets[anchors[row]] + position
        # Prefilter on the lowest score that any of the anchor's windows still accepts; few candidates reach it.
        min_scores = np.minimum.reduceat(
            np.maximum(low[windows], top_k.floors[windows]),
            np.flatnonzero(position == 0),
        )
        flat_indices = np.flatnonzero(
            mask
            & (min_scores[:, None] <= scores)
            & (scores <= max_scores[anchors, None])
        )
        row, column = np.divmod(flat_indices, len(ids))
        pair_idx, position = run_ids_and_positions(n_windows[anchors[row]])
        windows = window_offsets[anchors[row[pair_idx]]] + position
        pair_scores = scores.take(flat_indices[pair_idx])
        in_window = (low[windows] <= pair_scores) & (pair_scores <= high[windows])
        top_k.offer(
            windows[in_window], ids[column[pair_idx[in_window]]], pair_scores[in_window]
        )
    window_idx, ids, scores = top_k.entries()
    return {
        "anchor_id": np.repeat(block["query_id"].to_numpy(), n_windows)[window_idx],
        "positive_id": positive_ids[window_idx],
        "positive_score": positive_scores[window_idx],
        "vec_id": ids,
        "score": scores,
    }
