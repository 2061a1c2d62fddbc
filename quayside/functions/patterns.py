"""Find regex match offsets in a batch of texts. Spark has no built-in function for this.

Patterns run on Arrow's RE2 engine, which never backtracks. Only patterns that RE2 does not support, such as lookarounds
and backreferences, fall back to Python's ``re``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Delimits both ends of each match. This byte never occurs in valid UTF-8.
_MATCH_MARKER = b"\xff"


class Matches(NamedTuple):
    """Ordered matches, including empty ones: the input ``row`` index, code point offsets and matched text."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    matched: pa.Array


def is_valid(pattern: str | None) -> bool:
    try:
        return bool(pattern and re.compile(pattern, re.ASCII))
    except (re.error, OverflowError):
        return False


def find_matches(texts: pa.Array, pattern: str) -> Matches:
    """Find all non-overlapping matches, left to right. ``pattern`` must be valid and ``texts`` must have no nulls."""
    try:
        marked = pc.replace_substring_regex(
            texts, pattern, _MATCH_MARKER + rb"\0" + _MATCH_MARKER
        )
    except pa.ArrowInvalid:
        marked = _mark_matches_with_backtracking(texts, pattern)
    parts = pc.split_pattern(marked, _MATCH_MARKER)
    rows = pc.list_parent_indices(parts).to_numpy()
    segments = parts.flatten()
    offsets = np.concatenate(([0], np.cumsum(pc.utf8_length(segments))))
    first_segment_idx = parts.offsets.to_numpy()[rows]
    match_idx = np.flatnonzero((np.arange(len(rows)) - first_segment_idx) % 2)
    base = offsets[first_segment_idx[match_idx]]
    return Matches(
        rows[match_idx],
        offsets[match_idx] - base,
        offsets[match_idx + 1] - base,
        segments.take(match_idx),
    )


def _mark_matches_with_backtracking(texts: pa.Array, pattern: str) -> pa.Array:
    regex = re.compile(pattern, re.ASCII)
    if regex.match(""):
        # Use an atomic group to match RE2's behavior: after an empty match, Python would retry for a longer one.
        regex = re.compile(f"(?>{pattern})", re.ASCII)
    marker = _MATCH_MARKER.decode(errors="surrogateescape")
    marked = (
        regex.sub(rf"{marker}\g<0>{marker}", text).encode(errors="surrogateescape")
        for text in texts.to_pylist()
    )
    return pa.array(marked, pa.binary()).view(pa.string())
