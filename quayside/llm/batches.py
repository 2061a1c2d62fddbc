"""Flat NumPy views of the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2 ** 64 divided by the golden ratio: an odd multiplier that mixes its input into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        return RaggedArray(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.offsets) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def iter_byte_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[memoryview]:
    """Iterate over zero-copy byte slices of ``values``. ``starts`` and ``lengths`` are measured in elements."""
    bounds = (starts * values.itemsize).tolist(), (
        (starts + lengths) * values.itemsize
    ).tolist()
    return map(memoryview(values.view(np.uint8)).__getitem__, map(slice, *bounds))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``target_bytes`` of ``column`` each, to bound working memory."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 64
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(row_sizes)[:-1] // target_bytes, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def deduplicate_partition(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by ``key`` across all batches of a partition, so that a task emits each key only once."""
    seen: set[tuple] = set()
    for batch in batches:
        index_by_key = {
            row_key: i
            for i, row_key in enumerate(zip(*(batch[name].to_pylist() for name in key)))
        }
        yield batch.take(
            pa.array(
                [i for row_key, i in index_by_key.items() if row_key not in seen],
                pa.int64(),
            )
        )
        seen.update(index_by_key)


def raw_values(strings: pa.Array, dtype: type = np.uint8) -> RaggedArray:
    """Reinterpret the bytes of a string or binary array as ``dtype``. The array must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return RaggedArray(values, (bounds - bounds[0]) // values.itemsize)


def hash_tokens(token_lists: pa.Array) -> RaggedArray:
    """Compute a 64-bit hash of each non-empty token in a list array. Each distinct token is hashed once."""
    tokens = token_lists.flatten().cast(pa.large_binary())
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    rows = RaggedArray(
        hashes[encoded.indices.to_numpy()],
        lengths_to_offsets(token_lists.value_lengths().to_numpy()),
    )
    return rows.where(pc.binary_length(tokens).to_numpy() > 0)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Split texts on ASCII whitespace and compute a 64-bit hash of each word."""
    return hash_tokens(pc.ascii_split_whitespace(texts))


def combine_hashes(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix ``value`` into the 64-bit hashes in ``state``. The result depends on the order of the values."""
    state = (state ^ value) * GOLDEN_RATIO_64
    state ^= state >> np.uint64(29)
    return state


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. A shorter row yields one hash of all its words, and an empty row none."""
    lengths = words.lengths()
    count = len(words.values)
    remaining = np.repeat(words.offsets[1:], lengths) - np.arange(count)
    padded = np.concatenate((words.values, np.zeros(width, np.uint64)))
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes = combine_hashes(
            hashes, padded[offset : offset + count] * (remaining > offset)
        )
    return RaggedArray(hashes, words.offsets).where(
        remaining >= np.repeat(np.minimum(lengths, width), lengths)
    )


def value_counts_per_row(rows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with their counts within that row."""
    values = rows.values.copy()
    for start, stop in pairwise(rows.offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[rows.offsets] = True
    return RaggedArray(values, rows.offsets).where(is_first[:-1]), np.diff(
        np.flatnonzero(is_first)
    )
