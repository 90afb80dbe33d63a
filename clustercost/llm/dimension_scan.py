"""Top-k vector search that scans one block of dimensions at a time. Runs on the executors.

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
a Beta(d / 2, (D - d) / 2) distribution. A hypothesis test uses this to prune candidates whose
partial distance is too large to plausibly enter a query's top k, so their remaining dimensions
are never read.
"""

import math

import numpy as np

from clustercost.llm.batches import run_start_mask

BLOCK_DIMENSIONS = 16
BLOCK_VECTORS = 128
# Allows for rounding error in single-precision distances, so that ties are never pruned.
_TOLERANCE = 1e-5


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize non-zero vectors, returning the unit vectors and the original norms."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return vectors / max_abs / scaled_norms, (scaled_norms * max_abs)[:, 0]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, summing in a fixed order so scores are deterministic."""
    return np.cumsum(left * right, axis=1)[:, -1]


class RotatedVectors:
    """Vectors along with their normalized, rotated form, split into blocks of dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.ids, self.vectors = ids, vectors
        unit_vectors, self.lengths = normalize_vectors(vectors)
        boundaries = range(BLOCK_DIMENSIONS, len(rotation), BLOCK_DIMENSIONS)
        blocks = np.hsplit(unit_vectors @ rotation, boundaries)
        self.blocks = [np.ascontiguousarray(block, np.float32) for block in blocks]


class TopKScan:
    """Tracks the running top ``k`` candidates for each query. Empty slots have a score of -inf."""

    def __init__(
        self, queries: RotatedVectors, candidates: RotatedVectors, k: int, sigmas: float
    ):
        self.queries = queries
        self.candidates = candidates
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        dimensions = queries.vectors.shape[1]
        scanned_fractions = (
            np.cumsum([block.shape[1] for block in queries.blocks]) / dimensions
        )
        self.plausible_shares = [
            min(
                1.0,
                fraction
                + sigmas * math.sqrt(2 * fraction * (1 - fraction) / (dimensions + 2)),
            )
            for fraction in scanned_fractions
        ]

    def probe(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
        """Scan the candidates in one inverted list for the queries that probe it."""
        for start in range(0, len(candidate_rows), BLOCK_VECTORS):
            self._admit(
                *self.survivors(
                    query_rows, candidate_rows[start : start + BLOCK_VECTORS]
                )
            )

    def survivors(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of unpruned pairs, excluding self-matches."""
        queries = self.queries
        candidates = self.candidates
        # A score of s requires unit vectors within a squared distance of 2 - 2 s / (|q| |x|).
        thresholds = self.scores[query_rows, -1] / queries.lengths[query_rows]
        sq_radii = 2 - 2 * thresholds[:, None] / candidates.lengths[candidate_rows]
        q_block = queries.blocks[0][query_rows]
        x_block = candidates.blocks[0][candidate_rows]
        partial_sq_dists = (
            (q_block**2).sum(axis=1)[:, None]
            + (x_block**2).sum(axis=1)
            - 2 * q_block @ x_block.T
        )
        unpruned = np.nonzero(
            partial_sq_dists <= sq_radii * self.plausible_shares[0] + _TOLERANCE
        )
        query_idx = query_rows[unpruned[0]]
        candidate_idx = candidate_rows[unpruned[1]]
        partial_sq_dists = partial_sq_dists[unpruned]
        sq_radii = sq_radii[unpruned]
        for i, max_fraction in enumerate(self.plausible_shares[1:], 1):
            diffs = queries.blocks[i].take(query_idx, 0) - candidates.blocks[i].take(
                candidate_idx, 0
            )
            partial_sq_dists += np.einsum("ij,ij->i", diffs, diffs)
            unpruned = np.flatnonzero(
                partial_sq_dists <= sq_radii * max_fraction + _TOLERANCE
            )
            query_idx = query_idx[unpruned]
            candidate_idx = candidate_idx[unpruned]
            partial_sq_dists = partial_sq_dists[unpruned]
            sq_radii = sq_radii[unpruned]
        is_not_self = queries.ids[query_idx] != candidates.ids[candidate_idx]
        return query_idx[is_not_self], candidate_idx[is_not_self]

    def _admit(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Score unpruned pairs on the original vectors and merge them into each query's top k."""
        k = self.scores.shape[1]
        affected_queries = np.unique(query_idx)
        exact_scores = inner_products(
            self.queries.vectors[query_idx], self.candidates.vectors[candidate_idx]
        )
        query_keys = np.concatenate([affected_queries.repeat(k), query_idx])
        scores = np.concatenate([self.scores[affected_queries].ravel(), exact_scores])
        ids = np.concatenate(
            [self.ids[affected_queries].ravel(), self.candidates.ids[candidate_idx]]
        )
        order = np.lexsort((ids, -scores, query_keys))
        top_k = order[
            np.flatnonzero(run_start_mask(query_keys[order]))[:, None] + np.arange(k)
        ]
        self.scores[affected_queries], self.ids[affected_queries] = (
            scores[top_k],
            ids[top_k],
        )
