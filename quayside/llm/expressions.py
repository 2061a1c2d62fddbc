"""Array expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column | str, separators: str) -> Column:
    """Split ``text`` on the regex character class ``separators`` and drop empty tokens."""
    return F.array_remove(F.split(text, f"[{separators}]"), "")


def places(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def shingle_hash(words: Column | str, start: Column, shingle_size: int) -> Column:
    """Return a 64-bit hash of the ``shingle_size`` words beginning at ``start``."""
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(shingle_size)))


def count_covered(
    ranges: Column | str, get_bounds: Callable[[Column], tuple[Column, Column]]
) -> Column:
    """Count the positions in the union of ``ranges``, which must be sorted by ascending start.

    ``get_bounds`` returns the start and stop of a range.
    """

    def merge_range(acc: Column, interval: Column) -> Column:
        start, stop = get_bounds(interval)
        max_stop = F.greatest(stop, acc["reached"])
        covered = acc["covered"] + max_stop - F.greatest(start, acc["reached"])
        return F.struct(covered.alias("covered"), max_stop.alias("reached"))

    initial_state = F.struct(
        F.lit(0).cast("long").alias("covered"), F.lit(0).alias("reached")
    )
    return F.aggregate(ranges, initial_state, merge_range)["covered"]
