"""SentencePiece vocabulary with piece scores that are additive over a segmentation."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from quayside.llm.batches import RaggedArray, lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# Scores are fixed-point integers with this many units per nat. Sums are exact, so equally good paths tie exactly.
SCORE_UNITS = 1 << 20

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` maps the text of each normal piece to its ID. ``scores`` and ``spellings`` are indexed by ID."""

    pieces: dict[str, int]
    scores: list[int]
    spellings: list[bytes]
    byte_ids: np.ndarray
    unknown_score: int

    def with_bytes(self, paths: RaggedArray) -> RaggedArray:
        """Apply byte fallback: replace each unknown character, encoded as ``~code_point``, with its byte piece IDs."""
        is_unknown = paths.values < 0
        code_points = ~paths.values[is_unknown]
        token_counts = np.ones(len(is_unknown), np.int64)
        token_counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(paths.values, token_counts)
        ids[ids < 0] = self.byte_ids[
            list(code_points.astype("<u4").tobytes().decode("utf-32-le").encode())
        ]
        return RaggedArray(ids, lengths_to_offsets(token_counts)[paths.offsets])

    def ids_of(self, path: list[int]) -> list[int]:
        """Apply :meth:`with_bytes` to a single segmentation path."""
        if min(path) >= 0:
            return path
        return self.with_bytes(
            RaggedArray(np.array(path), np.array([0, len(path)]))
        ).values.tolist()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of IDs to text. Null IDs, out-of-range IDs and invalid UTF-8 decode to U+FFFD."""
        piece_bytes = pa.array([*self.spellings, "�".encode()], pa.binary())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.spellings)), ids, len(self.spellings)
        )
        offsets = pa.array(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes.take(ids)), b""
        )
        return pa.array(
            [
                data.decode(errors="replace").removeprefix(" ")
                for data in joined.to_pylist()
            ],
            pa.string(),
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary of a model with byte fallback, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram scores are log probabilities and are used as is. BPE scores are merge ranks, which cannot be meaningfully
    summed, so they are converted to log probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids = range(model.get_piece_size())
    texts = [model.id_to_piece(piece_id).replace(_SPACE_MARK, " ") for piece_id in ids]
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    if not all(map(model.is_byte, byte_ids)) or any(
        " " in texts[piece_id].lstrip(" ") for piece_id in normal_ids
    ):
        raise ValueError(
            "The model must have byte fallback, and no piece that spans two words."
        )

    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores[normal_ids] = np.log(weights / weights.sum())
    piece_bytes = {piece_id: texts[piece_id].encode() for piece_id in normal_ids}
    piece_bytes |= {piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)}
    return Vocabulary(
        pieces={texts[piece_id]: piece_id for piece_id in normal_ids},
        scores=[round(score * SCORE_UNITS) for score in scores],
        spellings=[
            piece_bytes.get(piece_id) or model.decode([piece_id]).encode()
            for piece_id in ids
        ],
        byte_ids=np.array(byte_ids, np.int32),
        unknown_score=round(
            (scores[normal_ids].min() - _UNKNOWN_PENALTY) * SCORE_UNITS
        ),
    )
