"""SentencePiece encoding and decoding, with N-best segmentation of full texts.

No piece spans two words, so a text's lattice is a chain of word lattices, and the forward pass runs once per distinct
word in a batch. The N best paths can differ from the best path only in the N - 1 words with the smallest score gap
between their best and second-best paths: those N - 1 alternatives already outscore any other deviation. The backward
A* search therefore runs only over these words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.binding import let
from quayside.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    raw_values,
    split_batches_by_size,
)
from quayside.llm.corpus import select_texts
from quayside.llm.lattice import UNREACHABLE_SCORE, Lattice
from quayside.llm.vocabulary import SCORE_UNITS, Vocabulary
from quayside.runtime import repartition_if_small

_ENCODED_SCHEMA = (
    "doc_id long, ids array<int>, score double, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, stop: int, ids: array<int>>>>>, "
    "round_trip boolean"
)


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Encode each row of ``docs`` as ``doc_id``, the best segmentation's ``ids`` and ``score``, and ``alternatives``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations in descending score order. Each is stored as
    edits to ``ids``, which :func:`nth_best` applies. ``round_trip`` indicates whether decoding ``ids`` reproduces the
    text. This holds for every text, since no normalization is applied and unknown characters use byte fallback.

    Null and empty texts have no ids and score 0, invalid UTF-8 is replaced with U+FFFD, and texts are never truncated.
    Ties are broken consistently for identical texts, regardless of id. Other columns are ignored, and empty input
    returns an empty result.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive.")
    schema = StructType.fromDDL(_ENCODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None
        for batch in split_batches_by_size(batches, "text", 1 << 21):
            lattice = lattice or Lattice(vocabulary)
            ids, scores, alternatives = _segment_texts(lattice, batch["text"], n_best)
            round_trip = pc.equal(vocabulary.decode(ids), batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], ids, scores, alternatives, round_trip],
                schema=arrow_schema,
            )

    texts = repartition_if_small(select_texts(docs), "doc_id").withColumn(
        "text", F.make_valid_utf8("text")
    )
    return texts.mapInArrow(encode_partition, schema)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text. Control pieces and null arrays decode to an empty string, and unknown ids to U+FFFD."""

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_batch(ids)


def nth_best(rank: Column | int) -> Column:
    """Return the ids of the segmentation at 1-based ``rank`` in an :func:`encode` row, or null if there is none."""
    rank = F.lit(rank)

    def apply_edits(edits: Column) -> Column:
        def get_unchanged_ids(edit_index: Column, stop: Column) -> Column:
            start = F.zeroifnull(F.get(edits, edit_index - 1)["stop"])
            return F.slice("ids", start + 1, stop - start)

        segments = F.transform(
            edits,
            lambda edit, i: F.concat(get_unchanged_ids(i, edit["start"]), edit["ids"]),
        )
        return F.concat(
            F.flatten(segments), get_unchanged_ids(F.size(edits), F.size("ids"))
        )

    return F.when(rank == 1, F.col("ids")).otherwise(
        let(F.get("alternatives", rank - 2)["edits"], apply_edits)
    )


def _segment_texts(
    lattice: Lattice, texts: pa.Array, n_best: int
) -> tuple[pa.Array, np.ndarray, list[list[dict]]]:
    words, codes = _split_before_spaces(texts)
    paths, best_scores, second_scores = lattice.best_paths(words)
    ids = lattice.vocabulary.with_bytes(paths).take(codes.values)
    scores = np.diff(lengths_to_offsets(best_scores[codes.values])[codes.offsets])
    score_gaps = (best_scores - second_scores)[codes.values]
    has_alternative = second_scores > UNREACHABLE_SCORE

    def find_alternatives(start: int, stop: int, score: int) -> list[dict]:
        candidate_positions = start + _bottom_k_indices(
            score_gaps[start:stop], n_best - 1
        )
        candidate_positions = candidate_positions[
            has_alternative[codes.values[candidate_positions]]
        ]
        candidate_codes = codes.values[candidate_positions].tolist()
        token_spans = (
            ids.offsets[np.add.outer(candidate_positions, [0, 1])] - ids.offsets[start]
        ).tolist()
        best_paths = [paths.row(code).tolist() for code in candidate_codes]
        base_score = score - int(best_scores[candidate_codes].sum())
        results = []
        for path_score, word_paths in lattice.search(
            [words[code] for code in candidate_codes], n_best
        ):
            changes = [
                (span, path)
                for span, path, best_path in zip(token_spans, word_paths, best_paths)
                if path != best_path
            ]
            if edits := [
                (*span, lattice.vocabulary.ids_of(path)) for span, path in changes
            ]:
                results.append(
                    {"score": (base_score + path_score) / SCORE_UNITS, "edits": edits}
                )
        return results[: n_best - 1]

    offsets = codes.offsets.tolist()
    alternatives = list(map(find_alternatives, offsets, offsets[1:], scores.tolist()))
    return (
        RaggedArray(ids.values, ids.offsets[codes.offsets]).to_lists(),
        scores / SCORE_UNITS,
        alternatives,
    )


def _split_before_spaces(texts: pa.Array) -> tuple[list[str], RaggedArray]:
    """Return the distinct words, including their leading spaces, and each text as dictionary codes for those words.

    A space is prepended to each non-empty text before splitting.
    """
    texts = texts.cast(pa.string())
    data = raw_values(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    is_space = data.values == ord(" ")
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[data.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = (
        RaggedArray(data.values, word_offsets)
        .to_binary()
        .view(pa.string())
        .dictionary_encode()
    )
    words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return words, RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(word_offsets, data.offsets)
    )


def _bottom_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    indices = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(indices[np.argsort(values[indices], kind="stable")[:k]])
