"""Vectorized conversions between Arrow columns of equal-length vectors and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of non-null vectors to a float64 matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    n_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dimension, matrix.ravel()
    )
