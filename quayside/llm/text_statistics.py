"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import (
    RaggedArray,
    value_counts_per_row,
    raw_values,
    hash_shingles,
    hash_tokens,
    word_hashes,
)

# Classes of UTF-8 bytes. Unlisted bytes count as symbols.
_BYTE_CLASSES = {
    "symbols": b"",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\v\f\r",
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "beyond_ascii": bytes(range(128, 256)),
}

STATISTIC_NAMES = (
    *("log_words", "log_word_length", "log_line_length"),
    *_BYTE_CLASSES,
    *(
        "repeated_words",
        "word_concentration",
        "repeated_pairs",
        "repeated_phrases",
        "repeated_lines",
    ),
)


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text, in ``STATISTIC_NAMES`` order. Ratios are square-rooted to stabilize their variance."""
    text_bytes = raw_values(texts)
    words = word_hashes(texts)
    lines = hash_tokens(pc.split_pattern(texts, "\n"))
    n_bytes, n_words, n_lines = (
        np.maximum(array.lengths(), 1) for array in (text_bytes, words, lines)
    )
    vocabulary, counts = value_counts_per_row(words)
    length_stats = [
        words.lengths(),
        text_bytes.lengths() / n_words,
        words.lengths() / n_lines,
    ]
    ratios = [
        *(_count_byte_classes(text_bytes).T / n_bytes),
        (words.lengths() - vocabulary.lengths()) / n_words,
        np.bincount(vocabulary.owners(), counts * (counts - 1.0), len(texts))
        / n_words**2,
        *map(
            _duplicate_ratio, (hash_shingles(words, 2), hash_shingles(words, 4), lines)
        ),
    ]
    return np.column_stack([*np.log1p(length_stats), *np.sqrt(ratios)]).astype(
        np.float32
    )


def _count_byte_classes(text_bytes: RaggedArray) -> np.ndarray:
    byte_to_class = np.zeros(256, np.int64)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    byte_counts = np.array(
        [
            np.bincount(text_bytes.row(i), minlength=256)
            for i in range(len(text_bytes.offsets) - 1)
        ]
    )
    return byte_counts @ np.eye(len(_BYTE_CLASSES))[byte_to_class]


def _duplicate_ratio(rows: RaggedArray) -> np.ndarray:
    distinct, _ = value_counts_per_row(rows)
    return (rows.lengths() - distinct.lengths()) / np.maximum(rows.lengths(), 1)
