"""Benchmark decontamination as a prefix-filtered set join, using only Spark SQL expressions.

Each window of a benchmark item is a set of word shingles, sorted by ascending corpus frequency. A text can share ``t``
of a set's ``n`` shingles only if it contains one of the first ``n - t + 1``. Containment requires all ``n``, so the
prefix is just the rarest shingle, and frequent phrases never drive the join. Candidates then pass length and position
filters, which check that the whole window fits around the shingle, and are verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.binding import evaluate_once
from quayside.functions.strings import ascii_lower
from quayside.llm.corpus import (
    TEXT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    never_broadcast,
)
from quayside.llm.expressions import count_covered, places, shingle_hash, split_words
from quayside.runtime import materialize, scratch, repartition_if_small

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
) -> DataFrame:
    """Find where ``docs`` share ``window_words`` consecutive words with a ``benchmark`` item (``item_id``, ``text``).

    Return one row per row of ``docs``, with ``doc_id``, ``n_words``, ``hits`` (the matching word ranges), ``n_hit``
    (the number of words they cover) and the sorted ``item_ids``. ASCII letters are compared case-insensitively, and
    ASCII punctuation separates words. An item shorter than ``window_words`` forms a single window. Null and blank texts
    have no words, and texts are never truncated. Documents with a null id are still searched, duplicate rows get
    identical results, and items with a null id produce hits but are omitted from ``item_ids``. Extra columns are
    ignored. An empty benchmark produces no hits, and empty ``docs`` produce an empty result. ``shingle_words`` only
    affects the number of candidates.
    """
    if min(window_words, shingle_words) < 1:
        raise ValueError("Windows and shingles need at least one word.")
    texts = repartition_if_small(select_keyed_texts(docs), "doc_id")
    with scratch(docs.sparkSession) as keep:
        windows = materialize(
            _build_benchmark_windows(benchmark, window_words, shingle_words)
        )
        candidates = keep(_find_candidates(texts, windows))

    empty_array = F.array().cast(candidates.schema["candidates"].dataType)
    joined = texts.alias("own").join(
        never_broadcast(candidates).alias("found"),
        _text_key_join_condition("own", "found"),
        "left",
    )
    tokenized = joined.select(
        "own.doc_id",
        F.coalesce("candidates", empty_array).alias("candidates"),
        _tokenize_text(),
    )
    verified = evaluate_once(F.flatten(F.transform("candidates", _verify_candidate)))
    matches = tokenized.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), verified.alias("found")
    )
    hits = F.sort_array(F.flatten(F.col("found.ranges")))
    return matches.select(
        "doc_id",
        "n_words",
        hits.alias("hits"),
        count_covered(hits, lambda hit: (hit["start"], hit["stop"])).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.col("found.item_ids")))).alias(
            "item_ids"
        ),
    )


def _tokenize_text() -> Column:
    return evaluate_once(split_words(ascii_lower("text"), _SEPARATORS)).alias("words")


def _text_key_join_condition(left: str, right: str) -> list[Column]:
    return [
        F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        for name in TEXT_KEY
    ]


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the benchmark's distinct sliding windows, each with its ``item_ids`` and shingle ``width``."""
    items = benchmark.select("item_id", _tokenize_text()).where("size(words) > 0")
    starts = places(F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    slices = F.transform(
        starts, lambda start: F.slice("words", start + 1, window_words)
    )
    windows = items.select("item_id", F.explode(slices).alias("window")).groupBy(
        "window"
    )
    width = F.least(F.size("window"), F.lit(shingle_words))
    return windows.agg(F.collect_set("item_id").alias("item_ids")).withColumn(
        "width", width
    )


def _explode_shingles(
    tokenized: DataFrame, widths: list[int], *passthrough_cols: Column | str
) -> DataFrame:
    """Explode ``words`` into one ``shingle`` hash per position (``place``) and width in ``widths``."""
    position = F.col("place")
    n_words = F.size("words")
    exploded = tokenized.select("*", F.explode(places(n_words)).alias("place"))
    hashes = [
        F.when(position + width <= n_words, shingle_hash("words", position, width))
        for width in widths
    ]
    return exploded.select(
        *passthrough_cols,
        position,
        F.posexplode(F.array(*hashes)).alias("kind", "shingle"),
    )


def _find_candidates(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the candidate windows for each text, along with their possible start positions."""
    widths = sorted(
        width for (width,) in windows.select("width").distinct().collect()
    ) or [1]
    window_shingles = _explode_shingles(
        windows.withColumn("words", F.col("window")), widths, *windows.columns
    )
    window_shingles = window_shingles.where(
        F.col("shingle").isNotNull() & (F.get(F.lit(widths), "kind") == F.col("width"))
    )
    distinct_shingles = broadcast_if_small(
        materialize(window_shingles.select("shingle").distinct())
    )

    corpus_shingles = _explode_shingles(
        texts.select(*TEXT_KEY, _tokenize_text()),
        widths,
        *TEXT_KEY,
        F.size("words").alias("n_words"),
    )
    postings = materialize(
        corpus_shingles.join(distinct_shingles, "shingle", "left_semi").drop("kind")
    )
    with_counts = window_shingles.join(
        postings.groupBy("shingle").count(), "shingle", "left"
    )
    rarest = F.min(
        F.struct(
            F.zeroifnull("count").alias("count"),
            "shingle",
            F.col("place").alias("offset"),
        )
    )
    prefixes = (
        with_counts.groupBy("window", "item_ids")
        .agg(rarest.alias("rarest"))
        .select("window", "item_ids", "rarest.*")
    )

    start = F.col("place") - F.col("offset")
    in_bounds = (F.col("n_words") >= F.size("window")) & start.between(
        0, F.col("n_words") - F.size("window")
    )
    joined = postings.join(materialize(prefixes.where("count > 0")), "shingle").where(
        in_bounds
    )
    by_window = joined.groupBy(*TEXT_KEY, "window", "item_ids").agg(
        F.collect_set(start).alias("starts")
    )
    candidate = F.struct("window", "item_ids", "starts")
    return by_window.groupBy(*TEXT_KEY).agg(
        F.collect_list(candidate).alias("candidates")
    )


def _verify_candidate(candidate: Column) -> Column:
    """Return a one-element array of the candidate's item ids and matching word ranges, or an empty one if no match."""
    size = F.size(candidate["window"])
    starts = F.filter(
        candidate["starts"],
        lambda start: F.slice("words", start + 1, size) == candidate["window"],
    )
    ranges = F.transform(
        starts,
        lambda start: F.struct(start.alias("start"), (start + size).alias("stop")),
    )
    result = F.struct(candidate["item_ids"].alias("item_ids"), ranges.alias("ranges"))
    return F.filter(F.array(result), lambda x: F.size(x["ranges"]) > 0)
