"""Pivot table construction and top-k search within a vector block (LAESA; Micó et al., 1994).

Distances from each vector to a set of pivots are precomputed. By the triangle inequality,
``|d(q, p) - d(x, p)| <= d(q, x)`` for each pivot ``p``. The largest of these lower bounds gives an
upper bound on the score, since ``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``. Candidates are scored in
descending order of upper bound until the bound drops below the query's k-th best score, so pruning
never changes the result.
"""

from collections.abc import Iterator

import numpy as np

# Relative tolerance applied to bounds. It exceeds the rounding error of single precision.
ROUNDING_TOLERANCE = 1e-6

_BOUNDS_PER_BATCH = 1 << 16
_CANDIDATES_PER_STEP = 128


def select_farthest_first_pivots(vectors: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` pivots by farthest-first traversal, starting at the origin."""
    pivots = [np.zeros(vectors.shape[1])]
    min_distances = np.full(len(vectors), np.inf)
    while len(pivots) < min(num_pivots, len(vectors)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(vectors - pivots[-1], axis=1)
        )
        pivots.append(vectors[min_distances.argmax()])
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the pivot table: one row per vector with its distance to each pivot."""
    pivots = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
    return np.stack([np.linalg.norm(vectors - p, axis=1) for p in pivots], 1).astype(
        np.float32
    )


class Block:
    """Vectors with their squared norms and pivot distances. Score ties go to the lower index."""

    def __init__(self, vectors: np.ndarray, pivot_table: np.ndarray) -> None:
        self.vectors = vectors
        self.squares = np.square(vectors, dtype=float).sum(axis=1)
        self.by_pivot = np.ascontiguousarray(pivot_table.T)

    def score_caps(self, queries: "Block", batch: slice) -> np.ndarray:
        """Return an upper bound on each vector's score per batched query, allowing for rounding."""
        lower = np.zeros((len(queries.vectors[batch]), len(self.vectors)), np.float32)
        diff = np.empty_like(lower)
        for query_distances, vector_distances in zip(
            queries.by_pivot[:, batch], self.by_pivot
        ):
            np.subtract(query_distances[:, None], vector_distances, out=diff)
            np.maximum(lower, np.abs(diff, out=diff), out=lower)
        max_distance = max(self.by_pivot.max(), queries.by_pivot[:, batch].max())
        lower = np.fmax(lower - ROUNDING_TOLERANCE * max_distance, 0, dtype=float)
        return (
            (queries.squares[batch, None] + self.squares) * (1 + ROUNDING_TOLERANCE)
            - lower**2
        ) / 2

    def search(
        self, queries: "Block", k: int, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield each query's top ``k`` indices, their scores and the number of vectors scored.

        Scores below the query's entry in ``min_scores`` are discarded.
        """
        batch_size = max(_BOUNDS_PER_BATCH // len(self.vectors), 1)
        for start in range(0, len(queries.vectors), batch_size):
            batch = slice(start, start + batch_size)
            upper_bounds = self.score_caps(queries, batch)
            for query, bounds, min_score in zip(
                queries.vectors[batch], upper_bounds, min_scores[batch]
            ):
                yield self._scan(query, bounds, k, min_score)

    def _scan(
        self, query: np.ndarray, upper_bounds: np.ndarray, k: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        order = np.argsort(-upper_bounds)
        indices = order[:0]
        scores = query[:0]
        num_scored = 0
        while (
            num_scored < len(order) and not upper_bounds[order[num_scored]] < min_score
        ):
            batch = order[num_scored : 2 * num_scored + _CANDIDATES_PER_STEP]
            batch_scores = self.vectors[batch] @ query
            num_scored = num_scored + len(batch)
            if (mask := batch_scores >= min_score).any():
                indices = np.append(indices, batch[mask])
                scores = np.append(scores, batch_scores[mask])
                best = np.lexsort((indices, -scores))[:k]
                indices, scores = indices[best], scores[best]
                min_score = scores[-1] if len(best) == k else min_score
        return indices.copy(), scores, num_scored
