"""Subword lattice search: a vectorized forward Viterbi pass, and a backward A* search for the n-best paths.

A path is a list of piece ids. An out-of-vocabulary character is encoded as the bitwise complement of its code point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pandas as pd

from quayside.llm.batches import RaggedArray, lengths_to_offsets
from quayside.llm.vocabulary import Vocabulary

# Sentinel score for a path that does not exist.
UNREACHABLE_SCORE = -(1 << 62)

# The vectorized pass advances all words one character at a time, so the few longer words are faster to search singly.
_LONG_WORD_THRESHOLD = 96

_CODE_POINT_BITS = 21


class Lattice:
    """Vocabulary pieces, indexed by prefix for the forward pass and by suffix for the backward pass."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        pieces = vocabulary.pieces
        self._endings = {
            piece[i:]: None for piece in pieces for i in range(len(piece))
        } | pieces
        prefixes = list(
            {piece[:i] for piece in pieces for i in range(1, len(piece) + 1)}
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [
                nodes[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._piece_at = np.array(
            [pieces.get(prefix, -1) for prefix in prefixes] + [-1], np.int32
        )
        self._scores = np.array([*vocabulary.scores, vocabulary.unknown_score])

    def best_paths(
        self, words: Sequence[str]
    ) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the best path, best score and second-best score for each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<i4")
        offsets = lengths_to_offsets(lengths + 1)
        word_starts = offsets[:-1]
        word_ends = offsets[1:] - 1
        is_short = lengths <= _LONG_WORD_THRESHOLD
        best, second_best, piece_ids, backpointers = self._forward(
            code_points, word_starts[is_short], word_ends[is_short]
        )

        on_path = np.zeros(len(code_points), bool)
        positions = word_ends[is_short]
        while len(positions := positions[backpointers[positions] >= 0]):
            on_path[positions] = True
            positions = backpointers[positions]
        for i in np.flatnonzero(~is_short):
            (score, [path]), *runner_up = self.search([words[i]], 2)
            best[word_ends[i]], second_best[word_ends[i]] = score, (
                runner_up[0][0] if runner_up else UNREACHABLE_SCORE
            )
            span = slice(word_starts[i], word_starts[i] + len(path))
            piece_ids[span], on_path[span] = path, True
        return (
            RaggedArray(piece_ids, offsets).where(on_path),
            best[word_ends],
            second_best[word_ends],
        )

    def search(
        self, words: Sequence[str], n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the top ``n_best`` segmentations of a word sequence, best first, as a score and one path per word.

        A* searches backward from the end. A state's estimate is its suffix score plus the Viterbi score of its prefix.
        This heuristic is exact, so no expansion is wasted and the agenda needs only one state per remaining result.
        """
        forward_scores, total_score = [], 0
        for word in words:
            scores = [total_score]
            for stop in range(1, len(word) + 1):
                scores.append(
                    max(
                        scores[start] + score
                        for start, _, score in self._edges_into(word, stop)
                    )
                )
            forward_scores.append(scores)
            total_score = scores[-1]

        agenda = [(total_score, len(words), 0, 0, None)]
        while agenda and n_best:
            estimate, word_idx, stop, suffix_score, tail = agenda.pop()
            if stop == 0 and word_idx == 0:
                n_best -= 1
                yield estimate, _backtrack_paths(tail, len(words))
                continue
            if stop == 0:
                word_idx, stop = word_idx - 1, len(words[word_idx - 1])
            for start, piece_id, score in self._edges_into(words[word_idx], stop):
                new_score = suffix_score + score
                agenda.append(
                    (
                        forward_scores[word_idx][start] + new_score,
                        word_idx,
                        start,
                        new_score,
                        (word_idx, piece_id, tail),
                    )
                )
            agenda.sort(key=itemgetter(0))
            del agenda[:-n_best]

    def _edges_into(self, word: str, stop: int) -> Iterator[tuple[int, int, int]]:
        """Yield the start, id and score of every piece that ends at ``stop``."""
        if self._endings.get(word[stop - 1]) is None:
            yield stop - 1, ~ord(word[stop - 1]), self.vocabulary.unknown_score
        for start in range(stop - 1, -1, -1):
            piece_id = self._endings.get(word[start:stop], -1)
            if piece_id == -1:
                return
            if piece_id is not None:
                yield start, piece_id, self.vocabulary.scores[piece_id]

    def _forward(
        self, code_points: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run Viterbi, returning each position's top two scores and its best path's last piece id and backpointer."""
        best, second_best = np.full((2, len(code_points)), UNREACHABLE_SCORE)
        piece_ids, backpointers = np.full((2, len(code_points)), -1, np.int32)
        best[word_starts] = 0
        for start, stop, ids in self._edges_in_step(
            code_points, word_starts, word_ends
        ):
            score = self._scores[np.maximum(ids, -1)]
            current = best[stop]
            candidate = best[start] + score
            second_best[stop] = np.maximum(
                np.maximum(second_best[stop], second_best[start] + score),
                np.minimum(current, candidate),
            )
            improved = np.flatnonzero(candidate > current)
            stop = stop[improved]
            best[stop], piece_ids[stop], backpointers[stop] = (
                candidate[improved],
                ids[improved],
                start[improved],
            )
        return best, second_best, piece_ids, backpointers

    def _edges_in_step(
        self, code_points: np.ndarray, positions: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the edges of all words as start, stop and id arrays, ordered by start and then by length."""
        in_word = np.ones(len(code_points), bool)
        in_word[word_ends] = False
        while len(positions := positions[in_word[positions]]):
            start = positions
            nodes = np.full(len(positions), -1)
            length = 0
            while len(start):
                nodes = self._trie.get_indexer(
                    nodes << _CODE_POINT_BITS | code_points[start + length]
                )
                ids, length = self._piece_at[nodes], length + 1
                if length == 1:
                    yield start, start + 1, np.where(ids < 0, ~code_points[start], ids)
                else:
                    matched = start[ids >= 0]
                    yield matched, matched + length, ids[ids >= 0]
                active = np.flatnonzero((nodes >= 0) & in_word[start + length])
                start, nodes = start[active], nodes[active]
            positions = positions + 1


def _backtrack_paths(tail: tuple | None, num_words: int) -> list[list[int]]:
    paths: list[list[int]] = [[] for _ in range(num_words)]
    while tail:
        word_idx, piece_id, tail = tail
        paths[word_idx].append(piece_id)
    return paths
