"""Top-k search of a block of query vectors against a block of entry vectors, run within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayside.functions.matrices import to_matrix
from quayside.functions.screening import (
    LARGEST_NORM,
    SMALLEST_NORM,
    CHUNKS_PER_HIT,
    CandidateFilter,
)

INNER_PRODUCT = "inner_product"
SQUARED_DISTANCE = "squared_distance"
HIT_SCHEMA = "query_id bigint, entry_id bigint, score double, cost double"

# Maximum number of elements in a task's intermediate matrix: 16 MB of doubles.
_MAX_MATRIX_ELEMENTS = 1 << 21


class VectorBlock(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> VectorBlock:
        return cls(batch["id"].to_numpy(), to_matrix(batch["vector"]))

    def take(self, indices: np.ndarray | slice) -> VectorBlock:
        return VectorBlock(self.ids[indices], self.vectors[indices])

    def norms(self) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))


@dataclass(frozen=True)
class Ranking:
    """Selects the top ``k`` entries by ``metric``, breaking ties by lowest id.

    If ``decimals`` is set, scores are rounded to that many places for comparison. If ``exclude_self`` is set, the entry
    with the same id as the query is excluded.
    """

    k: int = 3
    metric: str = INNER_PRODUCT
    decimals: int | None = None
    exclude_self: bool = False

    def __post_init__(self) -> None:
        if self.k < 1 or self.metric not in (INNER_PRODUCT, SQUARED_DISTANCE):
            raise ValueError(
                f"k must be at least 1 and metric {INNER_PRODUCT} or {SQUARED_DISTANCE}."
            )

    @property
    def depth(self) -> int:
        """The number of top entries needed per query: ``k``, plus one if self-matches are excluded."""
        return self.k + self.exclude_self

    def search(self, queries: VectorBlock, entries: VectorBlock) -> pa.Table:
        """Return each query's top ``k`` entries as a ``HIT_SCHEMA`` table. Lower ``cost`` is better."""
        entries = self._without_surplus_copies(entries)
        hits, pending = self._screen(queries, entries)
        batch_size = max(1, _MAX_MATRIX_ELEMENTS // len(entries.ids))
        batches = (
            queries.take(pending[start : start + batch_size])
            for start in range(0, len(pending), batch_size)
        )
        hits += [
            self.best(self._score(batch, entries, *self._shortlist(batch, entries)))
            for batch in batches
        ]
        return pa.concat_tables(hits)

    def best(self, hits: pa.Table) -> pa.Table:
        """Return the top ``k`` hits per query, ordered by cost and then entry id."""
        order = np.lexsort(
            [hits[name].to_numpy() for name in ("entry_id", "cost", "query_id")]
        )
        return hits.take(
            order[_first_n_per_key_mask(hits["query_id"].to_numpy()[order], self.k)]
        )

    def _without_surplus_copies(self, entries: VectorBlock) -> VectorBlock:
        """Sort entries by id, keeping the ``depth`` lowest ids per distinct vector. Other duplicates cannot be hits."""
        entries = entries.take(np.argsort(entries.ids))
        vector_bytes = entries.vectors.view(f"V{entries.vectors[0].nbytes}").ravel()
        order = np.argsort(vector_bytes, kind="stable")
        return entries.take(
            np.sort(order[_first_n_per_key_mask(vector_bytes[order], self.depth)])
        )

    def _screen(
        self, queries: VectorBlock, entries: VectorBlock
    ) -> tuple[list[pa.Table], np.ndarray]:
        """Prefilter in float32. Return hits for queries with few candidates, and the remaining queries' indices."""
        hits = []
        pending = np.ones(len(queries.ids), bool)
        if (
            len(entries.ids) < (CHUNKS_PER_HIT * self.depth) ** 2
            or len(entries.ids) * len(pending) < _MAX_MATRIX_ELEMENTS
        ):
            return hits, np.flatnonzero(pending)
        query_norms = queries.norms()
        entry_norms = entries.norms()
        if max(query_norms.max(), entry_norms.max()) > LARGEST_NORM:
            return hits, np.flatnonzero(pending)
        biases = (
            -(entry_norms**2) / 2
            if self.metric == SQUARED_DISTANCE
            else np.zeros_like(entry_norms)
        )
        prefilter = CandidateFilter(entries.vectors, biases, self.depth)
        score_bound = self._magnitude(
            query_norms.clip(SMALLEST_NORM), max(entry_norms.max(), SMALLEST_NORM)
        )
        tolerance = self._slack(prefilter.precision, score_bound)
        # Each query needs memory for its dot products with one chunk and for the vectors of its few candidate pairs.
        batch_size = max(
            1,
            _MAX_MATRIX_ELEMENTS
            // (prefilter.width + 4 * self.depth * entries.vectors.shape[1]),
        )
        for start in range(0, len(pending), batch_size):
            batch = slice(start, start + batch_size)
            query_idx, entry_idx, pending[batch] = prefilter.contenders(
                queries.vectors[batch], tolerance[batch]
            )
            hits.append(
                self.best(
                    self._score(queries.take(batch), entries, query_idx, entry_idx)
                )
            )
        return hits, np.flatnonzero(pending)

    def _magnitude(self, query_norms: np.ndarray, max_entry_norm: float) -> np.ndarray:
        """Return an upper bound on each query's absolute score, given the maximum entry norm."""
        return (
            (query_norms + max_entry_norm) ** 2
            if self.metric == SQUARED_DISTANCE
            else query_norms * max_entry_norm
        )

    def _slack(self, relative_error: float, score_bound: np.ndarray) -> np.ndarray:
        """Return the score tolerance that covers floating-point error and rounding to ``decimals``."""
        return relative_error * score_bound + (
            0 if self.decimals is None else 2 * 10.0**-self.decimals
        )

    def _shortlist(
        self, queries: VectorBlock, entries: VectorBlock
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate (query, entry) indices with a matrix product, allowing for floating-point error."""
        scores = queries.vectors @ entries.vectors.T
        query_norms = queries.norms()
        entry_norms = entries.norms()
        score_bound = self._magnitude(query_norms, entry_norms.max())
        if self.metric == SQUARED_DISTANCE:
            scores -= entry_norms**2 / 2
        # If a query's score bound is zero, all its scores tie exactly, so only the lowest ids are needed.
        scores[score_bound == 0, self.depth :] = -np.inf
        # Per-chunk maxima give a cheap lower bound on the top-k cutoff.
        chunk_starts = np.arange(
            0, scores.shape[1], max(1, scores.shape[1] // (CHUNKS_PER_HIT * self.depth))
        )
        chunk_maxima = np.sort(
            np.maximum.reduceat(scores, chunk_starts, axis=1), axis=1
        )
        threshold = chunk_maxima[:, -min(self.depth, len(chunk_starts))]
        tolerance = self._slack(1e-12, score_bound)
        is_candidate = (
            scores >= np.where(score_bound == 0, 0, threshold - tolerance)[:, None]
        )
        return np.divmod(np.flatnonzero(is_candidate), scores.shape[1])

    def _score(
        self,
        queries: VectorBlock,
        entries: VectorBlock,
        query_idx: np.ndarray,
        entry_idx: np.ndarray,
    ) -> pa.Table:
        """Score pairs element-wise. Unlike a matrix product, this scores equal vectors identically at any position."""
        if self.exclude_self:
            not_self = queries.ids[query_idx] != entries.ids[entry_idx]
            query_idx = query_idx[not_self]
            entry_idx = entry_idx[not_self]
        scores = np.empty(len(query_idx))
        batch_size = _MAX_MATRIX_ELEMENTS // entries.vectors.shape[1]
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            left = queries.vectors[query_idx[batch]]
            right = entries.vectors[entry_idx[batch]]
            scores[batch] = (
                left * right if self.metric == INNER_PRODUCT else (left - right) ** 2
            ).sum(axis=1) + 0.0
        ranking_scores = (
            scores if self.decimals is None else np.round(scores, self.decimals)
        )
        cost = 0.0 - ranking_scores if self.metric == INNER_PRODUCT else ranking_scores
        return pa.table(
            {
                "query_id": queries.ids[query_idx],
                "entry_id": entries.ids[entry_idx],
                "score": scores,
                "cost": cost,
            }
        )


def _first_n_per_key_mask(sorted_keys: np.ndarray, n: int) -> np.ndarray:
    """Return a boolean mask selecting the first ``n`` occurrences of each key."""
    mask = np.ones(len(sorted_keys), bool)
    mask[n:] = sorted_keys[n:] != sorted_keys[:-n]
    return mask
