"""Jobs that prepare books for text-to-speech and highlighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import clauses, highlights
from quayside.operators.clauses import DEFAULT_LANG
from quayside.sources.store import Store
from quayside.sources.tables import read_table

KEY = "book_id"


def split_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every book into numbered clauses with their positions in the text."""
    return clauses.split_clauses(read_table(spark, data_dir, "books"), KEY)


def speech_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lang: str = DEFAULT_LANG,
) -> DataFrame:
    """Store one speech request and audio file name per distinct clause, so that no clause is synthesized twice."""
    manifest = clauses.speech_manifest(read_table(spark, data_dir, "books"), KEY, lang)
    commit = Store(spark, out_dir).replace(
        manifest=manifest.withColumnRenamed("doc_count", "book_count")
    )
    return commit.read("manifest")


def read_aloud_playlist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lang: str = DEFAULT_LANG,
) -> DataFrame:
    """Store every book's clauses in order, each with its audio file and the spans to highlight during playback."""
    playlist = clauses.playlist(read_table(spark, data_dir, "books"), KEY, lang)
    stored_playlist = Store(spark, out_dir).replace(playlist=playlist).read("playlist")
    return clauses.build_playlist_tracks(stored_playlist, KEY).drop("file_name")


def literal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of each literal highlight term in every book, ignoring case."""
    return _find_spans(spark, data_dir, "literal")


def regex_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matches of each highlight pattern in every book."""
    return _find_spans(spark, data_dir, "regex")


def resolve_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the spans to keep across all rules. A span that partly overlaps an earlier kept span cannot be marked up."""
    books = read_table(spark, data_dir, "books")
    rules = read_table(spark, data_dir, "highlight_rules")
    spans = highlights.resolve_rule_spans(books, KEY, rules)
    return spans.select(KEY, "rule_id", "span_start", "span_stop", "kept", "css_class")


def highlight_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every book as HTML, with the retained spans of all rules marked up."""
    books = read_table(spark, data_dir, "books")
    rules = read_table(spark, data_dir, "highlight_rules")
    return (
        Store(spark, out_dir)
        .replace(pages=highlights.highlight(books, KEY, rules))
        .read("pages")
    )


def _find_spans(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rules = read_table(spark, data_dir, "highlight_rules").where(F.col("kind") == kind)
    return highlights.rule_spans(read_table(spark, data_dir, "books"), KEY, rules).drop(
        "css_class"
    )
