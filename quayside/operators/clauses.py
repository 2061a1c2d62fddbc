"""Split documents (an id column and ``text``) into clauses and prepare them for text-to-speech."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.arrays import prefix_sums
from quayside.functions.binding import let, evaluate_once, without_codegen
from quayside.functions.spans import locate_phrases
from quayside.functions.strings import percent_encode
from quayside.runtime import repartition_if_small

# Clauses end at a line feed, comma, full stop, full-width comma, ideographic full stop or ideographic space.
DELIMITERS = "\n,.，。\N{IDEOGRAPHIC SPACE}"

DEFAULT_LANG = "zh-TW"


def split_clauses(docs: DataFrame, key: str) -> DataFrame:
    """Return one row per non-empty, untrimmed ``clause``, with its ``clause_no`` and text offset ``span_start``."""

    def build_span(segment: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(segment) - 1).alias("span_start"), segment.alias("clause")
        )

    def add_offsets(segments: Column) -> Column:
        return F.zip_with(
            segments,
            prefix_sums(F.transform(segments, lambda segment: F.length(segment) + 1)),
            build_span,
        )

    clauses = F.filter(
        let(_split_on_delimiters(), add_offsets), lambda span: span["clause"] != ""
    )
    exploded = repartition_if_small(docs, key).select(
        key, F.posexplode(clauses).alias("clause_no", "placed")
    )
    return exploded.select(key, "clause_no", "placed.*")


def speech_manifest(docs: DataFrame, key: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """Return one speech request per distinct clause, with its total ``occurrences`` and distinct ``doc_count``."""
    # Sorting a document's clauses makes duplicates adjacent, which avoids the second shuffle of a distinct count.
    sorted_clauses = repartition_if_small(docs, key).select(
        evaluate_once(F.sort_array(_non_empty_clauses())).alias("clauses")
    )
    flagged = sorted_clauses.selectExpr(
        "inline(transform(clauses, (c, i) -> (c AS clause, c <=> get(clauses, i - 1) AS again)))"
    )
    counts = flagged.groupBy("clause").agg(
        F.count("*").alias("occurrences"), F.expr("count_if(NOT again) AS doc_count")
    )
    return _with_audio_request(counts, lang)


def playlist(docs: DataFrame, key: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """Return each document's distinct clauses with their speech request and their positions, ``clause_nos``.

    ``mark_starts`` lists the offsets of all case-insensitive matches of the clause in the document. Use this format
    for storage, because it holds that list only once no matter how often the clause repeats.
    """
    clause_positions = F.inline(locate_phrases("text", _non_empty_clauses())).alias(
        "clause", "clause_nos", "mark_starts"
    )
    return _with_audio_request(
        repartition_if_small(docs, key).select(key, clause_positions), lang
    )


def build_playlist_tracks(playlist: DataFrame, key: str) -> DataFrame:
    """Explode a :func:`playlist` into one row per ``clause_no``."""
    clause_no = F.explode(without_codegen("clause_nos")).alias("clause_no")
    return playlist.select(
        key, clause_no, "clause", "lang", "encoded", "mark_starts", "file_name"
    )


def _split_on_delimiters() -> Column:
    return F.split("text", f"[{DELIMITERS}]")


def _non_empty_clauses() -> Column:
    return F.array_remove(_split_on_delimiters(), "")


def _with_audio_request(clauses: DataFrame, lang: str) -> DataFrame:
    """Add the speech request columns. File names are hashes, because a clause may be too long or contain a slash."""
    file_name = F.concat(
        F.sha2(F.concat(F.lit(f"{lang}\n"), "clause"), 256), F.lit(".mp3")
    )
    return clauses.withColumns(
        {
            "lang": F.lit(lang),
            "encoded": percent_encode("clause"),
            "file_name": file_name,
        }
    )
