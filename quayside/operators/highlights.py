"""Highlight documents (an id column and ``text``) using a table of rules.

A rule has a unique ``rule_id`` that sets its priority, ``class_names``, and a ``kind``: a case-insensitive ``literal``
``term``, a ``regex`` ``term`` that marks its first match or ``all_matches``, or a ``range`` from ``range_start`` to
``range_stop``. Each document's spans are held in one array column, so the whole job runs without a shuffle.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quayside.functions.binding import evaluate_once
from quayside.functions.spans import (
    resolve_span_overlaps,
    literal_spans,
    pattern_spans,
    range_spans,
)
from quayside.functions.strings import fold_case
from quayside.operators.joins import lookup_join
from quayside.runtime import repartition_if_small

# Rule tables up to about this size are inlined in the query plan. Larger ones are joined to the documents in blocks.
RULE_BLOCK_BYTES = 1 << 22

_SPAN_FINDERS = {"literal": literal_spans, "range": range_spans, "regex": pattern_spans}


def rule_spans(
    docs_df: DataFrame,
    key: str,
    rules_df: DataFrame,
    block_bytes: int = RULE_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per span that a rule matches in a document, with its ``css_class`` and ``matched`` text."""
    return _with_rule_spans(docs_df, key, rules_df, block_bytes).select(
        key, F.inline("spans")
    )


def resolve_rule_spans(
    docs_df: DataFrame,
    key: str,
    rules_df: DataFrame,
    block_bytes: int = RULE_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matched span, flagged ``kept`` unless it partially overlaps an earlier rule's kept span."""
    return _with_rule_spans(docs_df, key, rules_df, block_bytes).select(
        key, F.inline(resolve_span_overlaps("spans"))
    )


def highlight(
    docs_df: DataFrame,
    key: str,
    rules_df: DataFrame,
    block_bytes: int = RULE_BLOCK_BYTES,
) -> DataFrame:
    """Render each document as ``html`` with the kept spans of all rules marked up, and count them in ``mark_count``."""
    return _render_html(_with_rule_spans(docs_df, key, rules_df, block_bytes), key)


def resolve_spans(spans_df: DataFrame, key: str) -> DataFrame:
    """Resolve overlaps in a table of ``rule_id``, ``span_start``, ``span_stop`` and ``css_class``, adding ``kept``."""
    return _collect_spans(spans_df, key).select(
        key, F.inline(resolve_span_overlaps("spans"))
    )


def annotate(docs_df: DataFrame, key: str, spans_df: DataFrame) -> DataFrame:
    """Render documents like :func:`highlight`, from precomputed spans in the schema :func:`resolve_spans` accepts."""
    return _render_html(docs_df.join(_collect_spans(spans_df, key), key, "left"), key)


def _collect_spans(spans_df: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    span = F.struct(
        F.col("rule_id").cast("bigint").alias("rule_id"),
        "span_start",
        "span_stop",
        "css_class",
        *extra_cols,
    )
    return spans_df.groupBy(key).agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _with_rule_spans(
    docs_df: DataFrame, key: str, rules_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Add a ``spans`` array to each document, sorted in overlap resolution order."""
    css_class = F.expr(
        "nullif(array_join(array_remove(class_names, ''), ' '), '') AS css_class"
    )
    term = (
        F.when(F.col("kind") == "literal", fold_case("term"))
        .otherwise(F.col("term"))
        .alias("term")
    )
    valid_rules_df = rules_df.where(
        "if(kind = 'range', range_start < range_stop, term != '')"
    )
    rules_df = valid_rules_df.select(
        "rule_id", "kind", term, "all_matches", "range_start", "range_stop", css_class
    )
    [(size_bytes,)] = rules_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).collect()
    docs_df = repartition_if_small(docs_df.select(key, "text"), key)
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    if (size_bytes or 0) <= block_bytes:
        local_rules = [rule.asDict() for rule in rules_df.collect()]

        def inline_rules(kind: str) -> list[dict] | Column:
            kind_rules = [rule for rule in local_rules if rule["kind"] == kind]
            return (
                kind_rules
                if kind == "regex"
                else F.from_json(
                    F.lit(json.dumps(kind_rules)), ArrayType(rules_df.schema)
                )
            )

        kinds = [
            kind
            for kind in _SPAN_FINDERS
            if any(rule["kind"] == kind for rule in local_rules)
        ] or ["range"]
        spans = F.sort_array(
            F.concat(*(_SPAN_FINDERS[kind](text, inline_rules(kind)) for kind in kinds))
        )
        return docs_df.withColumn("spans", evaluate_once(spans))

    block_count = math.ceil(size_bytes / block_bytes)
    rule_arrays = [
        F.collect_list(
            F.when(F.col("kind") == kind, F.struct(*rules_df.columns))
        ).alias(kind)
        for kind in _SPAN_FINDERS
    ]
    blocks_df = rules_df.groupBy(
        F.expr(f"pmod(xxhash64(rule_id), {block_count}) AS block")
    ).agg(*rule_arrays)
    doc_blocks_df = docs_df.withColumn(
        "block", F.expr(f"explode(sequence(0L, {block_count - 1}))")
    )
    doc_blocks_df = lookup_join(
        doc_blocks_df, blocks_df, ["block"], salt_by=key, how="inner"
    )
    spans = doc_blocks_df.select(
        key,
        F.inline(
            F.concat(
                *(
                    find_spans(text, F.col(kind))
                    for kind, find_spans in _SPAN_FINDERS.items()
                )
            )
        ),
    )
    return docs_df.join(_collect_spans(spans, key, "matched"), key, "left")


def _render_html(docs_df: DataFrame, key: str) -> DataFrame:
    # At the same offset, closing tags sort first. Then longer spans open before shorter, and later rules before earlier.
    tags_sql = """sort_array(concat(
        transform(marks, s -> (s.span_stop AS at, 0 AS opens, 0 AS reach, 0L AS rule, '</mark>' AS tag)),
        transform(marks, s -> (s.span_start AS at, 1 AS opens, -s.span_stop AS reach, ~s.rule_id AS rule,
                               coalesce('<mark class="' || s.css_class || '">', '<mark>') AS tag)),
        array((length(text) AS at, 1 AS opens, 0 AS reach, 0L AS rule, '' AS tag))))"""
    # Slicing UTF-8 at a code point requires a linear scan, whereas fixed-width UTF-32 allows direct indexing. Prepend
    # a byte order mark so that the decoder does not strip one that belongs to the text.
    start_sql = "coalesce(get(tags, i - 1).at, 0)"
    segment_sql = f"decode(X'0000FEFF' || substring(points, 4 * {start_sql} + 1, 4 * (t.at - {start_sql})), 'UTF-32')"
    fragments_sql = f"transform(tags, (t, i) -> replace(replace({segment_sql}, '<', '&lt;'), '>', '&gt;') || t.tag)"
    html_sql = f"transform(array(encode(text, 'UTF-32')), points -> array_join({fragments_sql}, ''))[0]"
    return (
        docs_df.withColumn(
            "marks",
            evaluate_once(
                F.filter(resolve_span_overlaps("spans"), lambda span: span["kept"])
            ),
        )
        .withColumn("tags", evaluate_once(F.expr(tags_sql)))
        .select(
            key,
            F.size("marks").alias("mark_count"),
            F.expr(f"if(text IS NULL, NULL, {html_sql}) AS html"),
        )
    )
