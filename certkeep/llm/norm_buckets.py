"""Exact top-k inner products of sparse non-negative integer vectors (Teflioudi et al., 2015).

Vectors are sorted by descending norm and split into buckets of similar norm, so that each query's
k-th best score rises early. Three upper bounds then prune the search, each only when it is strictly
below that score:

1. The product of the norms (Cauchy-Schwarz) prunes a bucket and all buckets with smaller norms.
2. The bucket's per-coordinate maxima determine the focus coordinates. A vector that has none of
   them cannot reach the top k.
3. The partial product over the focus coordinates, plus a bound on the residual, prunes individual
   vectors.

Bounds use floating point with a safety margin; the remaining candidates are scored in integers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from certkeep.llm.arrays import sizes_to_bounds, segment_sums, owners, concat_ranges

_BOUND_MARGIN = 1 + 1e-6
# A bucket ends when the norm drops below this fraction of its maximum, subject to the size limits.
_MIN_NORM_RATIO = 0.8
_BUCKET_SIZES = (256, 4096)


class Vectors(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) layout."""

    coordinates: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], sizes)
        return Vectors(
            self.coordinates[entries], self.values[entries], sizes_to_bounds(sizes)
        )

    def squared_lengths(self) -> np.ndarray:
        return segment_sums(np.square(self.values, dtype=float), self.bounds)


class _NormBucket:
    """Vectors of similar norm, stored by row and in an inverted index by coordinate."""

    def __init__(self, vectors: Vectors, dimensions: int):
        self.vectors = vectors
        self._squares = vectors.squared_lengths()
        order = np.argsort(vectors.coordinates)
        self._rows = owners(vectors.bounds)[order]
        self._values = vectors.values[order] * 1.0
        self._sizes = np.bincount(vectors.coordinates, minlength=dimensions)
        self._starts = sizes_to_bounds(self._sizes)[:-1]
        self._largest, has_entries = np.zeros(dimensions), self._sizes > 0
        self._largest[has_entries] = np.maximum.reduceat(
            self._values, self._starts[has_entries]
        )

    def survivors(
        self, coordinates: np.ndarray, weights: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the rows whose inner product with a query may reach the positive ``threshold``."""
        upper_bounds = weights * self._largest[coordinates]
        order = np.argsort(upper_bounds)
        residual, focus = np.split(
            order, [np.searchsorted(np.cumsum(upper_bounds[order]), threshold)]
        )
        sizes = self._sizes[coordinates[focus]]
        entries = concat_ranges(self._starts[coordinates[focus]], sizes)
        rows = self._rows[entries]
        values = self._values[entries]
        partial_scores = np.bincount(rows, values * np.repeat(weights[focus], sizes))
        candidates = np.flatnonzero(
            partial_scores + upper_bounds[residual].sum() >= threshold
        )
        residual_sq_norms = (
            self._squares[candidates] * _BOUND_MARGIN
            - np.bincount(rows, values * values)[candidates]
        )
        residual_bounds = np.sqrt(
            residual_sq_norms * np.square(weights[residual], dtype=float).sum()
        )
        return candidates[partial_scores[candidates] + residual_bounds >= threshold]


class TopKProducts:
    """Track the top ``k`` positive inner products per query, breaking ties by lowest id."""

    def __init__(self, queries: Vectors, dimensions: int, k: int):
        self._queries, self._k = queries, k
        self._lengths = np.sqrt(queries.squared_lengths())
        self._dense = np.zeros(dimensions, np.int64)
        self._floors = np.full(len(self._lengths), 1 / _BOUND_MARGIN)
        self.ids = [np.zeros(0, np.int64)] * len(self._lengths)
        self.scores = list(self.ids)
        self.rescored = 0

    def add(self, ids: np.ndarray, vectors: Vectors) -> None:
        """Update the top-k results with new vectors, pruning with scores from earlier calls."""
        for max_norm, rows in _bucket_by_norm(np.sqrt(vectors.squared_lengths())):
            active_queries = np.flatnonzero(self._lengths * max_norm >= self._floors)
            if not len(active_queries):
                return
            bucket = _NormBucket(vectors.take(rows), len(self._dense))
            bucket_ids = ids[rows]
            for query in active_queries.tolist():
                self._search(query, bucket, bucket_ids)

    def _search(self, query: int, bucket: _NormBucket, ids: np.ndarray) -> None:
        query_slice = slice(*self._queries.bounds[query : query + 2])
        coordinates = self._queries.coordinates[query_slice]
        weights = self._queries.values[query_slice]
        rows = bucket.survivors(coordinates, weights, self._floors[query])
        if not len(rows):
            return
        self.rescored += len(rows)
        candidates = bucket.vectors.take(rows)
        self._dense[coordinates] = weights
        exact_scores = segment_sums(
            self._dense[candidates.coordinates] * candidates.values, candidates.bounds
        )
        self._dense[coordinates] = 0
        ids = np.append(self.ids[query], ids[rows])
        scores = np.append(self.scores[query], exact_scores)
        top_k = np.lexsort((ids, -scores))[: self._k]
        self.ids[query], self.scores[query] = ids[top_k], scores[top_k]
        if len(top_k) == self._k:
            self._floors[query] = scores[top_k[-1]] / _BOUND_MARGIN


def _bucket_by_norm(norms: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each bucket's maximum norm and row indices, in descending order of norm."""
    order = np.argsort(-norms)
    negated_norms, start, (min_size, max_size) = -norms[order], 0, _BUCKET_SIZES
    while start < len(order):
        cutoff = np.searchsorted(
            negated_norms, negated_norms[start] * _MIN_NORM_RATIO, "right"
        )
        stop = min(max(cutoff, start + min_size), start + max_size)
        yield -negated_norms[start], order[start:stop]
        start = stop
