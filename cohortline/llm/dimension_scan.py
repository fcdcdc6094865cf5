"""Nearest-neighbour search within one list of vectors using adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the first `d` of `D` dimensions account for about `d / D` of any squared distance.
Vectors are scanned one block of columns at a time. After each block, a candidate is pruned if its partial
distance is large enough to reject the hypothesis that it is no farther than the current k-th nearest neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 256
# Rotation introduces rounding error, so partial distances are reduced by this fraction of the squared norms to
# avoid pruning exact ties.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RotatedVectors:
    """Vector ids, their `original` vectors, and the rotated vectors split into column `blocks`."""

    ids: np.ndarray
    original: np.ndarray
    blocks: list[np.ndarray]

    def __getitem__(self, rows: slice | np.ndarray) -> RotatedVectors:
        return RotatedVectors(
            self.ids[rows], self.original[rows], [block[rows] for block in self.blocks]
        )

    def first_copies(self, n_copies: int) -> RotatedVectors:
        """Keep at most `n_copies` rows per distinct vector, choosing those with the smallest ids."""
        row_bytes = np.ascontiguousarray(self.original).view(
            f"V{self.original.itemsize * self.original.shape[1]}"
        )
        _, group_ids = np.unique(row_bytes.ravel(), return_inverse=True)
        order = np.lexsort((self.ids, group_ids))
        return self[np.sort(order[_rank_within_groups(group_ids[order]) < n_copies])]


@dataclass(frozen=True)
class DimensionScan:
    """Nearest-neighbour search with a given rotation matrix and number of columns per block.

    `caution` sets how conservative the pruning test is: the false rejection rate decays as exp(-caution²).
    """

    rotation: np.ndarray
    block_width: int = 16
    caution: float = 2.1

    @classmethod
    def random(cls, dimensions: int) -> DimensionScan:
        """Create a scan with a uniformly random rotation, using a fixed seed."""
        rotation, upper_triangular = np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimensions, dimensions))
        )
        return cls(rotation * np.sign(np.diag(upper_triangular)))

    def lay_out(
        self, ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray | None = None
    ) -> RotatedVectors:
        """Rotate the vectors, unless `rotated` is provided, and split them into column blocks."""
        original = vectors.astype(np.float64)
        rotated = original @ self.rotation if rotated is None else rotated
        blocks = np.hsplit(
            rotated, range(self.block_width, len(self.rotation), self.block_width)
        )
        return RotatedVectors(
            ids, original, [np.ascontiguousarray(block) for block in blocks]
        )

    def nearest(
        self, queries: RotatedVectors, radii: np.ndarray, corpus: RotatedVectors, k: int
    ) -> list[np.ndarray]:
        """Find each query's `k` nearest neighbours within its radius, excluding its own id.

        Returns:
            Arrays of query ids, neighbour ids and exact distances.
        """
        # Duplicate vectors tie, so they are never pruned. Keeping k + 1 of each is enough, because ties go to the
        # smaller id and at most one id is the query's own.
        corpus = corpus.first_copies(k + 1)
        batches = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(radii), _QUERY_BATCH_SIZE)
        )
        results = [
            self._nearest(queries[batch], radii[batch].copy(), corpus, k)
            for batch in batches
        ]
        return [np.concatenate(column) for column in zip(*results)]

    def survivors(
        self, queries: RotatedVectors, radii: np.ndarray, candidates: RotatedVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the unpruned pairs. The test after the last block is exact."""
        dimensions = len(self.rotation)
        scanned_dims = np.cumsum([block.shape[1] for block in queries.blocks])
        bounds = (
            np.minimum(
                scanned_dims
                / dimensions
                * (1 + self.caution / np.sqrt(scanned_dims)) ** 2,
                1,
            )[:, None]
            * radii**2
        )
        query_sq_norms, candidate_sq_norms = (
            _squared_norms(side.blocks[0])
            - _ROUNDING_TOLERANCE * _squared_norms(side.original)
            for side in (queries, candidates)
        )
        partial_dist = (
            query_sq_norms[:, None]
            + candidate_sq_norms
            - 2 * queries.blocks[0] @ candidates.blocks[0].T
        )
        query_idx, candidate_idx = np.nonzero(
            (partial_dist <= bounds[0][:, None])
            & (queries.ids[:, None] != candidates.ids)
        )
        partial_dist = partial_dist[query_idx, candidate_idx]
        for query_block, candidate_block, bound in zip(
            queries.blocks[1:], candidates.blocks[1:], bounds[1:]
        ):
            partial_dist += _squared_norms(
                query_block.take(query_idx, 0) - candidate_block.take(candidate_idx, 0)
            )
            in_bound = np.flatnonzero(partial_dist <= bound[query_idx])
            query_idx = query_idx[in_bound]
            candidate_idx = candidate_idx[in_bound]
            partial_dist = partial_dist[in_bound]
        return query_idx, candidate_idx

    def _nearest(
        self, queries: RotatedVectors, radii: np.ndarray, corpus: RotatedVectors, k: int
    ) -> tuple[np.ndarray, ...]:
        query_idx, ids, distances = (
            np.empty(0, np.intp),
            np.empty(0, np.int64),
            np.empty(0),
        )
        for start in range(0, len(corpus.ids), _CANDIDATE_BATCH_SIZE):
            candidates = corpus[start : start + _CANDIDATE_BATCH_SIZE]
            new_query_idx, candidate_idx = self.survivors(queries, radii, candidates)
            new_distances = np.sqrt(
                np.square(
                    queries.original[new_query_idx] - candidates.original[candidate_idx]
                ).sum(1)
            )
            query_idx, ids, distances = (
                np.r_[query_idx, new_query_idx],
                np.r_[ids, candidates.ids[candidate_idx]],
                np.r_[distances, new_distances],
            )
            order = np.lexsort((ids, distances, query_idx))
            rank = _rank_within_groups(query_idx[order])
            radii[query_idx[order[rank == k - 1]]] = distances[order[rank == k - 1]]
            query_idx, ids, distances = (
                column[order[rank < k]] for column in (query_idx, ids, distances)
            )
        return queries.ids[query_idx], ids, distances


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group. `group_ids` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
