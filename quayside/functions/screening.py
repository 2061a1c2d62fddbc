"""A float32 prefilter that reduces all pairs from two vector blocks to a few candidates per query."""

from __future__ import annotations

import numpy as np

# Number of entry chunks per requested hit. Each query's threshold is derived from the per-chunk maximum scores.
CHUNKS_PER_HIT = 16

# Dot products of vectors with norms in this range neither underflow nor overflow in float32.
SMALLEST_NORM, LARGEST_NORM = 1e-15, 1e15

# Number of dot products per block: 512 KB of floats, which fits in a CPU core's cache.
_CACHE_BLOCK_ELEMENTS = 1 << 17


class CandidateFilter:
    """Selects candidate entries, scoring each as its dot product with the query plus a per-entry bias."""

    def __init__(self, vectors: np.ndarray, biases: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.most_contenders = CHUNKS_PER_HIT * depth
        self.width = max(1, len(vectors) // (CHUNKS_PER_HIT * depth))
        self.stretches = _split_into_chunks(
            _to_augmented_float32(vectors, biases), self.width
        )
        # Relative to the norms, a dot product of n rounded elements has an error of at most (n + 2) * eps / 2. Two
        # products are compared, and this allows for twice their combined error.
        self.precision = 2 * (vectors.shape[1] + 3) * float(np.finfo(np.float32).eps)

    def contenders(
        self, vectors: np.ndarray, tolerance: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query and entry indices of candidate pairs, and a mask of queries over the candidate limit.

        Candidates include every entry scoring within ``tolerance`` of a query's top ``depth``. No pairs are returned
        for a query with too many candidates, which can happen with near-duplicate entries.
        """
        queries = _to_augmented_float32(vectors, np.ones(len(vectors)))
        batches = _split_into_chunks(
            queries, max(1, _CACHE_BLOCK_ELEMENTS // self.width)
        )
        chunk_maxima = np.block(
            [
                [(chunk @ batch.T).max(axis=0) for batch in batches]
                for chunk in self.stretches
            ]
        )
        thresholds = (
            np.partition(chunk_maxima, -self.depth, axis=0)[-self.depth] - tolerance
        )
        counts = np.zeros(len(queries), int)
        candidate_pairs = []
        for chunk_idx, chunk in enumerate(self.stretches):
            active_idx = np.flatnonzero(
                (chunk_maxima[chunk_idx] >= thresholds)
                & (counts <= self.most_contenders)
            )
            is_candidate = queries[active_idx] @ chunk.T >= thresholds[active_idx, None]
            rows, columns = np.divmod(np.flatnonzero(is_candidate), len(chunk))
            counts[active_idx] += np.bincount(rows, minlength=len(active_idx))
            within_limit = counts[active_idx[rows]] <= self.most_contenders
            candidate_pairs.append(
                (
                    active_idx[rows[within_limit]],
                    chunk_idx * self.width + columns[within_limit],
                )
            )
        rows, columns = map(np.concatenate, zip(*candidate_pairs))
        over_limit = counts > self.most_contenders
        return rows[~over_limit[rows]], columns[~over_limit[rows]], over_limit


def _to_augmented_float32(vectors: np.ndarray, extra_column: np.ndarray) -> np.ndarray:
    """Append ``extra_column`` to ``vectors`` and cast to float32."""
    return np.hstack([vectors, extra_column[:, None]], dtype=np.float32)


def _split_into_chunks(vectors: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return np.split(vectors, range(chunk_size, len(vectors), chunk_size))
