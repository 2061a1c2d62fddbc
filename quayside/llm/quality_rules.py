"""Quality rules based on distribution divergence, implemented entirely in Spark SQL expressions.

Prose in a given language has a stable distribution of character classes and of common words. Both reference histograms
are computed per language from all of its documents, weighted equally. The character histogram uses median shares, which
are robust to junk in the corpus. A document fails if either of its histograms is too far from the reference by
Jensen-Shannon distance, which ranges from 0 to 1. Languages with too few documents for their own references fall back
to the corpus-wide character class distribution.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.binding import let, evaluate_once
from quayside.llm.corpus import select_texts
from quayside.llm.expressions import count_covered, split_words
from quayside.operators.joins import lookup_join
from quayside.runtime import materialize, scratch, repartition_if_small

_SPACE = r"\s"
_SYMBOLS = r"#*$%&|<>"

# Lowercase and caseless letters, whitespace, uppercase letters, digits and prose punctuation. All other characters
# fall into an implicit final class.
_CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    _SPACE,
    r"\p{L}",
    r"\p{N}",
    r""".,;:'"()\-\p{Pi}\p{Pf}，。、""",
)

_REPEAT_WORDS = 3

# Fixed-point scales for shares. Quantizing bounds the distinct values in a median and makes sums order-independent.
_CHARACTER_UNITS = 1 << 12
_WORD_UNITS = 1 << 24

# Words longer than this are pre-aggregated by hash bucket. Both settings only affect performance, never the result.
_SHORT_WORD_CHARS = 4
_WORD_BUCKETS = 1 << 11


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the minimum data required for per-language references.

    A histogram from a small sample deviates from its reference due to sampling noise alone, so each distance threshold
    is relaxed by ``noise_allowance`` times the expected divergence of a true sample of the document's size. Common
    words are the most frequent alphabetic words. References are built only from documents that are long enough.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.3
    max_word_distance: float = 0.2
    noise_allowance: float = 1.5
    common_words: int = 16
    min_reference_documents: int = 10
    min_reference_chars: int = 300


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the rules independently on the full text of each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` flags texts that are too short or too repetitive,
    which always includes null and empty texts. ``kept`` also requires ``character_distance`` and ``word_distance`` to
    be within their thresholds. Both are null for texts that are too short. For languages without their own references,
    characters are compared with the whole corpus, and ``word_distance`` is null and passes the check. A null language
    is treated as a separate language. Duplicate rows get identical results, other columns are ignored, and empty input
    returns an empty result. By default, ``references`` are built from ``docs``.
    """
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    texts = lookup_join(
        _prepare_texts(docs),
        references.drop("corpus_shares"),
        ["lang"],
        salt_by="doc_id",
    )
    if (corpus_row := references.select("corpus_shares").first()) is not None:
        texts = texts.withColumn(
            "character_shares",
            F.coalesce("character_shares", F.lit(corpus_row.corpus_shares)),
        )
    metrics = _compute_text_metrics(_with_character_counts(_with_words(texts)))

    n_words = F.col("n_words")
    is_long_enough = F.col("n_words") >= rules.min_words
    with_distances = metrics.withColumns(
        {
            "base_failed": ~is_long_enough
            | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words),
            "character_distance": F.when(
                is_long_enough,
                jensen_shannon_distance("character_counts", "character_shares"),
            ),
            "word_distance": F.when(
                is_long_enough,
                jensen_shannon_distance(
                    _append_remainder("word_counts", n_words), "word_shares"
                ),
            ),
        }
    )

    def is_within_threshold(
        distance_col: str, threshold: float, n_bins: int, sample_size: Column
    ) -> Column:
        sampling_noise = F.try_divide(F.lit(n_bins / (8 * math.log(2))), sample_size)
        return F.coalesce(
            F.col(distance_col) ** 2
            <= threshold**2 + rules.noise_allowance * sampling_noise,
            F.lit(True),
        )

    is_kept = (
        ~F.col("base_failed")
        & is_within_threshold(
            "character_distance",
            rules.max_character_distance,
            len(_CHARACTER_CLASSES),
            F.col("word_chars"),
        )
        & is_within_threshold(
            "word_distance", rules.max_word_distance, rules.common_words, n_words
        )
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return with_distances.select(
        "doc_id",
        *count_cols,
        "base_failed",
        is_kept.alias("kept"),
        "character_distance",
        "word_distance",
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``character_shares``, ``common_words`` and ``word_shares`` (all other words last) for each ``lang``.

    Languages with too few long documents are omitted. As a fallback for them, every row has the same
    ``corpus_shares``: the character shares of all texts long enough to contain ``min_words`` words. If no language
    qualifies, the fallback is returned in a single row with a null ``lang``.

    Duplicates are counted every time they occur. If one text dominates a language, deduplicate first.
    """
    texts = _prepare_texts(docs)
    min_language_chars = max(rules.min_reference_chars, 1)
    min_corpus_chars = min(max(2 * rules.min_words - 1, 1), min_language_chars)

    def median_share(class_index: int) -> Column:
        return F.median(
            F.floor(
                F.col("character_counts")[class_index]
                / F.col("length")
                * _CHARACTER_UNITS
            )
        )

    medians = F.array(*map(median_share, range(len(_CHARACTER_CLASSES) + 1)))
    # Aggregate per language and corpus-wide in one scan. The corpus uses a null key; language keys are never null.
    corpus_key = F.lit(None).cast("string")
    group_keys = F.when(
        F.col("length") >= min_language_chars, F.array(corpus_key, "lang")
    ).otherwise(F.array(corpus_key))
    char_counts = _with_character_counts(
        texts.where(F.length("text") >= min_corpus_chars)
    )
    char_stats = char_counts.withColumn("lang", F.explode(group_keys)).groupBy("lang")
    char_stats = char_stats.agg(
        F.count("*").alias("documents"),
        _normalize_counts(medians).alias("character_shares"),
    )

    word_shares = _append_remainder(
        F.transform("common.share", lambda share: share / F.col("documents")),
        F.lit(1.0),
    )
    histograms = (
        "character_shares",
        F.col("common.word").alias("common_words"),
        word_shares.alias("word_shares"),
    )
    with scratch(docs.sparkSession) as keep:
        char_stats = materialize(char_stats)
        corpus_row = char_stats.where("lang IS NULL").first()
        corpus_shares = (
            F.lit(corpus_row and corpus_row.character_shares)
            .cast("array<double>")
            .alias("corpus_shares")
        )
        eligible_langs = char_stats.where(
            F.col("lang").isNotNull()
            & (F.col("documents") >= rules.min_reference_documents)
        )
        char_references = (
            char_stats.where("lang IS NULL")
            if eligible_langs.isEmpty()
            else eligible_langs
        )
        common_words = _find_common_words(
            texts.where(F.length("text") >= min_language_chars), rules.common_words
        ).groupBy("lang")
        common_words = common_words.agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "share"))).alias(
                "common"
            )
        )
        return keep(
            char_references.join(common_words, "lang", "left").select(
                "lang", *histograms, corpus_shares
            )
        )


def jensen_shannon_distance(counts: Column | str, shares: Column | str) -> Column:
    """Return the base-2 Jensen-Shannon distance between a histogram of ``counts`` and a distribution of ``shares``."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)

    terms = F.zip_with(
        _normalize_counts(counts),
        shares,
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)))


def _find_common_words(texts: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` alphabetic words of any length for each ``lang``, ranked by total ``share``.

    Most distinct words are long and rare, so the first pass aggregates short words individually and long words by hash
    bucket. A bucket's total is an upper bound for each of its words. The second pass therefore counts only buckets
    whose total reaches that of the k-th short word, and tokenizes only texts in languages that have such buckets.
    """

    def sum_shares(words: DataFrame) -> DataFrame:
        share = F.sum(F.floor(_WORD_UNITS / F.col("n_words"))) / _WORD_UNITS
        is_eligible = F.isnull("word") | F.col("word").rlike(r"^[\p{L}\p{M}]+\z")
        return words.groupBy("lang", "bucket", "word").agg(
            F.when(is_eligible, share).alias("share")
        )

    def select_top_k(words: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("share"), "word")
        )
        return (
            words.where("share > 0").withColumn("rank", rank).where(F.col("rank") <= k)
        )

    short_word = F.when(F.isnull("bucket"), F.col("word"))
    totals = materialize(
        sum_shares(_explode_bucketed_words(texts).withColumn("word", short_word)).where(
            "share > 0"
        )
    )
    top_short_words = select_top_k(totals.where("bucket IS NULL"))
    cutoffs = top_short_words.where(F.col("rank") == k).select(
        "lang", F.col("share").alias("needed")
    )
    heavy_buckets = (
        totals.where("bucket IS NOT NULL")
        .join(cutoffs, "lang", "left")
        .where("needed IS NULL OR share >= needed")
    )
    heavy_buckets = materialize(
        heavy_buckets.groupBy("lang").agg(
            F.collect_list("bucket").alias("heavy_buckets")
        )
    )
    if heavy_buckets.isEmpty():
        return top_short_words
    words = _explode_bucketed_words(
        lookup_join(texts, heavy_buckets, ["lang"], salt_by="doc_id", how="inner")
    )
    long_words = sum_shares(
        words.where(F.array_contains("heavy_buckets", F.col("bucket")))
    )
    return select_top_k(top_short_words.drop("rank").unionByName(long_words))


def _explode_bucketed_words(texts: DataFrame) -> DataFrame:
    """Return one row per ``word``, with its text's ``n_words`` and a hash ``bucket`` (null for short words)."""
    words = (
        _with_words(texts)
        .withColumn("n_words", F.size("words"))
        .withColumn("word", F.explode("words"))
    )
    bucket = F.pmod(F.hash("word"), F.lit(_WORD_BUCKETS))
    return words.withColumn(
        "bucket", F.when(F.length("word") > _SHORT_WORD_CHARS, bucket)
    )


def _normalize_counts(counts: Column | str) -> Column:
    def normalize(values: Column) -> Column:
        return let(
            _array_sum(values),
            lambda total: F.transform(values, lambda count: F.try_divide(count, total)),
        )

    return let(counts, normalize)


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _append_remainder(parts: Column | str, total: Column) -> Column:
    """Append ``total`` minus the sum of ``parts`` to the array, floored at zero."""
    return let(
        parts,
        lambda values: F.concat(
            values, F.array(F.greatest(total - _array_sum(values), F.lit(0.0)))
        ),
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return repartition_if_small(
        select_texts(
            docs, F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
        ),
        "doc_id",
    )


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.select("*", evaluate_once(split_words("text", _SPACE)).alias("words"))


def _with_character_counts(texts: DataFrame) -> DataFrame:
    """Count characters per class by stripping each class in turn.

    Lowercase ASCII letters and spaces are stripped first, so the Unicode patterns have little text to scan.
    """
    n_spaces = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" ")))
    remaining = F.regexp_replace("text", "[a-z ]+", "")
    stripped = texts.withColumns(
        {"length": F.length("text"), "spaces": n_spaces, "rest": remaining}
    )
    lengths = []
    for i, char_class in enumerate(_CHARACTER_CLASSES):
        stripped = stripped.withColumn(f"length_{i}", F.length("rest"))
        stripped = stripped.withColumn(
            "rest", F.regexp_replace("rest", f"[{char_class}]+", "")
        )
        lengths.append(F.col(f"length_{i}"))
    n_letters, n_whitespace, *other_counts = (
        before - after for before, after in pairwise([*lengths, F.length("rest"), 0])
    )
    counts = (
        n_letters + F.col("length") - lengths[0] - F.col("spaces"),
        n_whitespace + F.col("spaces"),
        *other_counts,
    )
    return stripped.select(
        *texts.columns, "length", "rest", F.array(*counts).alias("character_counts")
    )


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Compute word, character, symbol and repetition counts for each text."""

    def filter_words_by_length(max_bytes: Column) -> Column:
        return F.filter("words", lambda word: F.octet_length(word) <= max_bytes)

    def count_occurrences(word: Column) -> Column:
        remaining = F.replace("spaced", F.concat(F.lit(" "), word, F.lit(" ")))
        return (F.octet_length("spaced") - F.octet_length(remaining)) / (
            F.octet_length(word) + 2
        )

    short_words = let(
        F.array_max(F.transform("common_words", F.octet_length)), filter_words_by_length
    )
    prepared = _with_repeats(texts).withColumns(
        {
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
            "spaced": F.concat(F.lit(" "), F.concat_ws("  ", short_words), F.lit(" ")),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("length")
        - F.col("character_counts")[_CHARACTER_CLASSES.index(_SPACE)],
        "n_symbols": F.length(F.regexp_replace("rest", f"[^{_SYMBOLS}]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": count_covered(
            "repeats", lambda position: (position, position + _REPEAT_WORDS)
        ),
    }
    metrics = [count.cast("long").alias(name) for name, count in counts.items()]
    metrics = F.struct(
        *metrics, F.transform("common_words", count_occurrences).alias("word_counts")
    )
    return prepared.select(
        "doc_id",
        "character_counts",
        "character_shares",
        "word_shares",
        F.inline(F.array(metrics)),
    )


def _with_repeats(texts: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted positions of n-grams that occur more than once in a text.

    Each tag packs an n-gram's hash into the high 32 bits and its position into the low 32 bits. Sorting these integers
    finds the candidates with matching hashes, so only those need a string comparison.
    """

    def pack_tag(word: Column, position: Column) -> Column:
        ngram_hash = F.xxhash64(
            word,
            *(F.get("words", position + offset) for offset in range(1, _REPEAT_WORDS)),
        )
        return F.shiftleft(ngram_hash, 32).bitwiseOR(position.cast("long"))

    def resolve_ngram(tag: Column) -> Column:
        position = tag.bitwiseAND((1 << 32) - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(F.get("words", position + offset) for offset in range(_REPEAT_WORDS))
        )
        return F.struct(ngram.alias("phrase"), position.alias("place"))

    tagged = texts.withColumn(
        "tags", evaluate_once(F.transform("words", pack_tag))
    ).withColumn("tags", F.sort_array("tags"))
    candidates = _filter_adjacent_matches(
        "tags", lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0, lambda x: x
    )
    with_candidates = tagged.withColumn(
        "suspects", evaluate_once(F.transform(candidates, resolve_ngram))
    ).drop("tags")
    with_candidates = with_candidates.withColumn("suspects", F.sort_array("suspects"))
    repeats = _filter_adjacent_matches(
        "suspects", lambda a, b: a["phrase"] == b["phrase"], lambda x: x["place"]
    )
    return with_candidates.withColumn("repeats", F.sort_array(repeats)).drop("suspects")


def _filter_adjacent_matches(
    sorted_col: str,
    is_match: Callable[[Column, Column], Column],
    get_value: Callable[[Column], Column],
) -> Column:
    """Return the distinct ``get_value`` results for elements of a sorted array that match an adjacent element."""
    shifted = F.slice(sorted_col, 2, F.size(sorted_col))
    pairs = F.zip_with(
        sorted_col,
        shifted,
        lambda a, b: F.when(is_match(a, b), F.array(get_value(a), get_value(b))),
    )
    return F.array_distinct(F.flatten(F.array_compact(pairs)))
