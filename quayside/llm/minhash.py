"""MinHash signatures of word shingles, and pairwise document comparison within a tile of bounded size."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    value_counts_per_row,
    combine_hashes,
    hash_shingles,
    word_hashes,
)

# Maximum probability that the signature comparison rejects a pair exactly at the similarity threshold.
SIGNATURE_FALSE_NEGATIVE_RATE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the locality-sensitive hashing (LSH) parameters used to find candidates.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With the defaults that is
    one in four million at the threshold, and one in a billion at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 4
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Sizes must be positive and percent in (0, 100]: {self}")

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingles of each text as sorted 64-bit hashes, ignoring ASCII case."""
        shingles, _ = value_counts_per_row(
            hash_shingles(word_hashes(pc.ascii_lower(texts)), self.shingle_words)
        )
        return shingles

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Compute each shingle set's MinHash signature using ``bands * rows`` multiply-add hash functions."""
        rng = np.random.default_rng(self.seed)
        hash_params = rng.integers(
            1 << 32, size=(self.bands * self.rows, 2), dtype=np.uint32
        )
        keys = (shingles.values >> np.uint64(32)).astype(np.uint32)
        non_empty_rows = np.flatnonzero(shingles.lengths())
        starts = shingles.offsets[non_empty_rows]
        hashes = np.empty_like(keys)
        min_hashes = np.zeros((len(shingles.offsets) - 1, len(hash_params)), np.uint32)
        for i, (multiplier, increment) in enumerate(hash_params):
            np.multiply(keys, multiplier | 1, out=hashes)
            hashes += increment
            min_hashes[non_empty_rows, i] = np.minimum.reduceat(hashes, starts)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each signature and band."""
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.rows):
            keys = combine_hashes(keys, signatures[:, row :: self.rows])
        return keys.view(np.int64)

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature values that qualifies a pair for an exact comparison."""
        n, p = self.bands * self.rows, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > SIGNATURE_FALSE_NEGATIVE_RATE
        )


def merge_labels(
    minhash: MinHash,
    min_matches: int,
    labels: np.ndarray,
    block_ids: np.ndarray,
    signatures: np.ndarray,
    shingles: RaggedArray,
) -> np.ndarray:
    """Return a copy of ``labels`` in which each connected component of near duplicates takes its smallest label.

    A single-block tile compares pairs within the block, and a two-block tile compares pairs across blocks. Pairs that
    already share a label are skipped, so a block of mutual near duplicates needs only one pass.
    """
    labels = labels.copy()
    buckets = minhash.buckets(signatures)
    sizes = shingles.lengths()
    vocabulary, codes = np.unique(shingles.values, return_inverse=True)
    encoded_sets = RaggedArray(codes, shingles.offsets)
    in_probe = np.zeros(len(vocabulary), bool)
    probes = np.flatnonzero(block_ids == block_ids.min())
    other_block_rows = np.flatnonzero(block_ids != block_ids.min())
    for i, probe in enumerate(probes):
        candidates = other_block_rows if len(other_block_rows) else probes[i + 1 :]
        candidates = candidates[labels[candidates] != labels[probe]]
        candidates = candidates[(buckets[candidates] == buckets[probe]).any(axis=1)]
        candidates = candidates[
            (signatures[candidates] == signatures[probe]).sum(axis=1) >= min_matches
        ]
        if len(candidates):
            candidate_sets = encoded_sets.take(candidates)
            in_probe[encoded_sets.row(probe)] = True
            overlap = np.add.reduceat(
                in_probe[candidate_sets.values],
                candidate_sets.offsets[:-1],
                dtype=np.int64,
            )
            in_probe[encoded_sets.row(probe)] = False
            duplicates = candidates[
                100 * overlap
                >= minhash.percent * (sizes[probe] + sizes[candidates] - overlap)
            ]
            labels_to_merge = labels[np.append(duplicates, probe)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
