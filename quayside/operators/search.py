"""Substring search for a single term or a table of search requests.

In a term, ``%`` matches any sequence of characters and ``_`` matches one code point; a backslash is a literal. Matching
is case-insensitive for ASCII letters only. A null or empty term matches every row.

Terms are never cross joined with rows. Each distinct term gets an anchor, a literal substring that all its matches must
contain. Row substrings are joined to the anchors, and only the resulting candidate pairs are tested. A wildcard-only
term just requires a minimum length, so that length is its join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.binding import evaluate_once
from quayside.functions.strings import ascii_lower
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import explode_range, range_slices
from quayside.operators.paging import DEFAULT_PER_PAGE, page_count
from quayside.runtime import fits_broadcast, materialize, repartition_if_small

# Anchor widths in bytes. Using only a few keeps the work linear in text length; doubling keeps anchors selective.
ANCHOR_WIDTHS = "array(0, 1, 2, 4, 8, 16)"

# Size, in 64-bit words, of the prefilter bitmap used when the patterns are too large to broadcast.
BITMAP_WORDS = 1 << 22


def search(df: DataFrame, column: str, term: str | None) -> DataFrame:
    """Return the rows whose ``column`` contains ``term``."""
    return (
        df.where(F.rlike(ascii_lower(column), _regex(_normalize_term(F.lit(term)))))
        if term
        else df
    )


def count_matches(
    df: DataFrame, column: str, key: str, requests: DataFrame
) -> DataFrame:
    """Return each request (``seq``, ``term``, ``per_page``) with its ``total`` match count and ``page_count``."""
    normalized_requests = _with_defaults(requests)
    matches = _find_matches(
        repartition_if_small(df.select(key, column), key),
        column,
        key,
        _anchored_patterns(normalized_requests),
    )
    totals = matches.groupBy("pattern").agg(F.count("*").alias("total"))
    request_totals = lookup_join(
        normalized_requests, totals, ["pattern"], salt_by="seq"
    ).fillna({"total": 0})
    return request_totals.select(
        *requests.columns,
        "total",
        page_count(F.col("total"), F.col("per_page")).alias("page_count"),
    )


def search_pages(
    df: DataFrame, column: str, key: str, requests: DataFrame
) -> DataFrame:
    """Return the page of matches, in key order, for each request (``seq``, ``term``, ``page_no``, ``per_page``).

    Rows are matched once, using only ``key`` and ``column``, and counted per term and key range. Only the ranges that
    the requested pages span are shuffled and ranked, and the other columns are joined back for the rows on those pages.
    """
    normalized_requests = (
        _with_defaults(requests)
        .where("per_page >= 1")
        .withColumn("page_no", F.expr("greatest(page_no, 1)"))
    )
    matches = _find_matches(
        repartition_if_small(df.select(key, column), key),
        column,
        key,
        _anchored_patterns(normalized_requests),
    )
    sliced_matches = materialize(matches.select("pattern", key)).transform(
        range_slices(df, key)
    )
    ranges = _count_by_range(sliced_matches)

    totals = ranges.where("before = 0").select("pattern", "total")
    pages = materialize(
        lookup_join(
            normalized_requests, totals, ["pattern"], salt_by="seq", how="inner"
        )
        .withColumn("start", F.expr("(page_no - 1L) * per_page"))
        .withColumn("stop", F.expr("least(start + per_page, total)"))
        .where("start < stop")
    )

    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("pattern", "_slice").orderBy(key))
        - 1
    )
    pruned_matches = sliced_matches.join(
        _prune_ranges(ranges, pages), ["pattern", "_slice"]
    )
    ranked = pruned_matches.select("pattern", rank.alias("rank"), key)
    requested_ranks = explode_range(pages, F.col("start"), F.col("stop"), "rank")
    page_keys = lookup_join(
        requested_ranks, ranked, ["pattern", "rank"], salt_by="seq", how="inner"
    )
    page_keys = materialize(
        page_keys.selectExpr(
            "seq", "page_no", "per_page", "total", "int(rank - start + 1) AS pos", key
        )
    )
    full_rows = df.select(key, F.struct(*df.columns).alias("row"))
    results = lookup_join(page_keys, full_rows, [key], salt_by="seq", how="inner")
    return results.select(*page_keys.drop(key).columns, "row.*")


def _count_by_range(matches: DataFrame) -> DataFrame:
    """Count matches per pattern and key range: in the range (``size``), ``before`` it, and in ``total``."""
    pattern_window = Window.partitionBy("pattern")
    return materialize(
        matches.groupBy("pattern", "_slice")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "before",
            F.sum("size").over(pattern_window.orderBy("_slice")) - F.col("size"),
        )
        .withColumn("total", F.sum("size").over(pattern_window))
    )


def _prune_ranges(ranges: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep the ranges between each pattern's first and last requested page. Pruning may enable a broadcast join."""
    page_bounds = (
        pages.groupBy("pattern")
        .agg(F.min("start"), F.max("stop"))
        .toDF("asked", "start", "stop")
    )
    overlaps = F.expr("pattern = asked AND before < stop AND start < before + size")
    pruned = ranges.join(page_bounds, overlaps, "left_semi").select(
        "pattern", "_slice", "before"
    )
    return pruned if fits_broadcast(pruned) else materialize(pruned)


def _normalize_term(term: Column | str) -> Column:
    """Convert a term to canonical form, so that equivalent terms are searched only once."""
    return F.btrim(
        F.regexp_replace(ascii_lower(F.coalesce(term, F.lit(""))), "%+", "%"),
        F.lit("%"),
    )


def _regex(pattern: Column | str) -> Column:
    """Convert a pattern to a regex that uses atomic groups to match the first occurrence of each segment.

    ``LIKE`` backtracks instead, so a single term with a dozen ``%`` wildcards could stall the whole job.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = F.replace(F.translate(escaped, "_", "."), F.lit("%"), F.lit(")(?>.*?"))
    return F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(")"))


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.fillna({"per_page": DEFAULT_PER_PAGE}).withColumn(
        "pattern", _normalize_term("term")
    )


def _anchored_patterns(requests: DataFrame) -> DataFrame:
    """Return the distinct patterns and their anchors, materialized so that they are broadcast exactly when they fit."""
    longest_literal = "array_max(transform(split(pattern, '[%_]'), piece -> (octet_length(piece) AS size, piece AS text))).text"
    width = (
        f"array_max(filter({ANCHOR_WIDTHS}, width -> width <= octet_length(_piece)))"
    )
    patterns = (
        requests.select("pattern")
        .distinct()
        .withColumns({"_regex": _regex("pattern"), "_piece": F.expr(longest_literal)})
    )
    anchor = F.expr(
        "if(_width = 0, length(replace(pattern, '%')), xxhash64(substring(binary(_piece), -_width)))"
    )
    return materialize(
        patterns.withColumn("_width", F.expr(width)).withColumn("_anchor", anchor)
    )


def _find_matches(
    df: DataFrame, column: str, key: str, patterns: DataFrame
) -> DataFrame:
    """Return one row per matching (row, ``pattern``) pair. Joining on hashed anchors is several times faster."""
    agg_exprs = (
        "array_sort(collect_set(_width))",
        "array_sort(collect_set(if(_width = 0, int(_anchor), NULL)))",
    )
    widths, min_lengths = (
        F.lit(values).cast("array<int>")
        for values in patterns.selectExpr(*agg_exprs).collect()[0]
    )
    satisfied_lengths = F.filter(
        min_lengths, lambda min_length: min_length <= F.length("_text")
    )
    end_positions = F.when(F.col("_size") == 0, F.col("_reached")).otherwise(
        F.sequence("_size", F.octet_length("_text"))
    )
    anchor = F.expr(
        "if(_size = 0, _end, xxhash64(substring(binary(_text), _end - _size + 1, _size)))"
    )
    substrings = (
        df.withColumn(
            "_text", evaluate_once(ascii_lower(F.coalesce(column, F.lit(""))))
        )
        .withColumn("_reached", satisfied_lengths)
        .withColumn("_size", F.explode(widths))
        .where("_size <= octet_length(_text)")
        .withColumn("_end", F.explode(end_positions))
        .withColumn("_anchor", anchor)
    )
    if not fits_broadcast(patterns):
        substrings = _prefilter_substrings(substrings, patterns)
    candidates = lookup_join(
        substrings, patterns, ["_anchor"], salt_by=key, how="inner"
    )
    # The join yields one candidate per occurrence of the anchor. Keeping only the one at the end of the first
    # occurrence of the full literal deduplicates them without a shuffle.
    first_end = "octet_length(substring_index(_text, _piece, 1) || _piece)"
    is_first = F.expr(f"_size = _width AND (_width = 0 OR _end = {first_end})")
    is_match = F.expr("_width = 0 OR pattern = _piece OR _text RLIKE _regex")
    return candidates.where(is_first & is_match).select(*df.columns, "pattern")


def _prefilter_substrings(substrings: DataFrame, patterns: DataFrame) -> DataFrame:
    """Drop most non-anchor substrings before the shuffle, using a bitmap of bounded size."""
    word_index = F.expr(f"pmod(_anchor >> 6, {BITMAP_WORDS})")
    bit_mask = F.expr("shiftleft(1L, int(_anchor & 63))")
    bitmap = patterns.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return substrings.join(F.broadcast(bitmap), is_set, "left_semi")
