"""Winnowing (Schleimer et al., 2003): sample short seeds so that every repeated window is guaranteed to be detected."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from quayside.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    iter_byte_slices,
    combine_hashes,
)

# Number of windows processed at a time, chosen so that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 14

# The low bits of a seed's rank store its position in the chunk, so ties resolve to the leftmost seed.
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Fragments of a batch of texts. Each spans ``length`` units from ``start``, with its seed at offset ``lead``.

    ``digest`` distinguishes different fragments that share a seed.
    """

    row: np.ndarray
    seed: np.ndarray
    digest: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    length: np.ndarray


@dataclass(frozen=True)
class Winnowing:
    """Select the minimizer of every ``window`` consecutive units: the ``seed``-unit substring with the smallest hash.

    Selection depends only on the window's content, so identical windows select the same seed at the same offset.
    Consecutive windows that select the same seed occurrence form a *fragment*. ``split`` tokenizes texts into units,
    such as bytes or hashed words, of ``unit_bytes`` bytes each.
    """

    split: Callable[[pa.Array], RaggedArray]
    unit_bytes: int
    window: int
    seed: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.window <= int(_POSITION_MASK) - _CHUNK_SIZE:
            raise ValueError(
                f"Cannot winnow windows of {self.window} units with seeds of {self.seed}."
            )

    def anchors(self, texts: pa.Array) -> Anchors:
        units = self.split(texts)
        prefixes = self._heads(units.values)
        change_points, minimizer_positions = self._choices(prefixes)
        window_stops = np.maximum(
            units.offsets[1:] - self.window + 1, units.offsets[:-1]
        )
        boundaries = np.unique(
            np.concatenate((change_points, units.offsets, window_stops))
        )
        row_indices = np.searchsorted(units.offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_stops[row_indices]
        row_indices, starts, stops = (
            row_indices[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds],
        )
        seed_positions = minimizer_positions[
            np.searchsorted(change_points, starts, "right") - 1
        ]
        seed_hashes = np.zeros(len(seed_positions), np.uint64)
        for offset in self._steps():
            seed_hashes = combine_hashes(seed_hashes, prefixes[seed_positions + offset])
        seed_offsets = seed_positions - starts
        lengths = stops - starts + self.window - 1
        contents = iter_byte_slices(units.values, starts, lengths)
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents, seed_offsets.tolist()),
            np.uint64,
            len(row_indices),
        )
        extents = (
            array.astype(np.int32)
            for array in (starts - units.offsets[row_indices], seed_offsets, lengths)
        )
        return Anchors(
            row_indices, seed_hashes.view(np.int64), digests.view(np.int64), *extents
        )

    def _heads(self, units: np.ndarray) -> np.ndarray:
        """Pack the prefix of the seed at each position into a uint64: eight bytes, or the whole seed if shorter."""
        padded = np.concatenate((units.view(np.uint8), np.zeros(8, np.uint8)))
        mask = np.uint64((1 << 8 * min(8, self.seed * self.unit_bytes)) - 1)
        return np.ndarray(len(units), "<u8", padded, strides=self.unit_bytes) & mask

    def _steps(self) -> list[int]:
        """Return the offsets of the packed prefixes that together cover a seed."""
        units_per_prefix = 8 // self.unit_bytes
        last_offset = max(self.seed - units_per_prefix, 0)
        return [*range(0, last_offset, units_per_prefix), last_offset]

    def _choices(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the windows where the selected seed changes, and the start positions of those seeds."""
        seeds_per_window = self.window - self.seed + 1
        last_offset = self._steps()[-1]
        change_chunks = [np.zeros(0, np.int64)]
        position_chunks = [np.zeros(0, np.int64)]
        for start in range(0, len(prefixes) - self.window + 1, _CHUNK_SIZE):
            stop = min(
                start + _CHUNK_SIZE + seeds_per_window - 1,
                len(prefixes) - self.seed + 1,
            )
            ranks = (
                prefixes[start:stop] * GOLDEN_RATIO_64
                ^ prefixes[start + last_offset : stop + last_offset]
            ) * GOLDEN_RATIO_64
            ranks = ranks & ~_POSITION_MASK | np.arange(stop - start, dtype=np.uint64)
            covered = 1
            while covered < seeds_per_window:
                stride = min(covered, seeds_per_window - covered)
                ranks = np.minimum(ranks[:-stride], ranks[stride:])
                covered += stride
            change_points = np.concatenate(
                ([0], np.flatnonzero(ranks[1:] != ranks[:-1]) + 1)
            )
            change_chunks.append(start + change_points)
            position_chunks.append(
                start + (ranks[change_points] & _POSITION_MASK).astype(np.int64)
            )
        minimizer_positions = np.concatenate(position_chunks)
        is_new = np.diff(minimizer_positions, prepend=-1) != 0
        return np.concatenate(change_chunks)[is_new], minimizer_positions[is_new]
