"""Vector arithmetic on array columns, in double precision.

Spark interprets array lambdas element by element, which is about 20x slower than NumPy on Arrow batches. Only vector
validation, which needs no lambda, therefore runs in the JVM.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def get_vector_error(vector: Column | str, dimension: int) -> Column:
    """Return the validation error (``no_vector``, ``wrong_dimension``, ``bad_value``), or null for a valid vector."""
    # array_contains returns null, not false, for an array that contains a null.
    all_numbers = ~F.array_contains(vector, float("nan"))
    all_finite = (
        all_numbers
        & (F.array_max(vector) < float("inf"))
        & (F.array_min(vector) > -float("inf"))
    )
    return (
        F.when(F.isnull(vector), "no_vector")
        .when(F.size(vector) != dimension, "wrong_dimension")
        .when(all_finite, None)
        .otherwise("bad_value")
    )


def normalize_with_norm(vector: Column | str) -> Column:
    """Return a struct of the vector's Euclidean ``norm`` and its ``unit`` vector. Zero vectors stay zero.

    Both fields are null if the vector is null or contains a null, NaN or infinite element.
    """

    @F.arrow_udf("norm double, unit array<double>")
    def normalize_udf(vectors: pa.Array) -> pa.Array:
        sizes, values = _flatten(vectors)
        norms = np.sqrt(_segment_sums(values**2, sizes))
        invalid = _is_null(vectors) | ~np.isfinite(norms)
        scaled = values / np.repeat(np.where(invalid | (norms == 0), 1, norms), sizes)
        units = pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum()).astype(np.int32),
            scaled,
            mask=pa.array(invalid),
        )
        return pa.StructArray.from_arrays(
            [pa.array(norms, mask=invalid), units], ["norm", "unit"]
        )

    return normalize_udf(vector)


def unit(vector: Column | str) -> Column:
    """Return the L2-normalized vector. See :func:`normalize_with_norm`."""
    return normalize_with_norm(vector)["unit"]


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two vectors, truncating the longer one to the length of the shorter.

    Return 0 if either truncated vector has zero norm, and null if a vector is null or a compared element is not finite.
    """

    @F.arrow_udf("double")
    def cosine_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        flattened = _flatten(left_batch), _flatten(right_batch)
        min_sizes = np.minimum(flattened[0][0], flattened[1][0])
        x, y = (
            values[
                np.arange(len(values))
                < np.repeat(sizes.cumsum() - sizes + min_sizes, sizes)
            ]
            for sizes, values in flattened
        )
        with np.errstate(invalid="ignore"):
            norm_product = np.sqrt(_segment_sums(x * x, min_sizes)) * np.sqrt(
                _segment_sums(y * y, min_sizes)
            )
            result = _segment_sums(x * y, min_sizes) / np.where(
                norm_product == 0, 1, norm_product
            )
        return pa.array(
            result,
            mask=_is_null(left_batch)
            | _is_null(right_batch)
            | ~np.isfinite(norm_product),
        )

    return cosine_udf(left, right)


def _flatten(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each vector and a flat array of all elements, with nulls converted to NaN."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    return sizes, vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.repeat(np.arange(len(sizes)), sizes), values, minlength=len(sizes)
    )


def _is_null(vectors: pa.Array) -> np.ndarray:
    return vectors.is_null().to_numpy(zero_copy_only=False)
