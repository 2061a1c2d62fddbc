"""Column functions for text spans: zero-based, half-open ranges of code points.

Literal and range spans are computed in the JVM. Regex matching and overlap resolution run on Arrow batches, because
Spark has no function that returns all match offsets, and keeping a span depends on which earlier spans were kept.
Both steps need many times their input size in memory, so they process each batch in slices and stream the results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quayside.functions.arrays import prefix_sums
from quayside.functions.binding import let
from quayside.functions.patterns import find_matches, is_valid
from quayside.functions.strings import fold_case, fold_case_str

SPAN_FIELDS = "rule_id bigint, span_start int, span_stop int, css_class string"

_SPANS_SCHEMA = f"array<struct<{SPAN_FIELDS}, matched string>>"

# A pattern that matches at every offset needs over 100 bytes of working memory per byte of text.
_SLICE_BYTES = 1 << 18
_SLICE_SPANS = 1 << 14

Rule = Mapping[str, Any]


def literal_spans(text: Column | str, rules: Column) -> Column:
    """Return a span, including the ``matched`` text, for each occurrence of a rule's non-empty, case-folded ``term``.

    Offsets are computed by splitting the text on the term and taking prefix sums of the segment and term lengths.
    """

    def find_spans(folded: Column, utf32: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            length = F.length(rule["term"])
            escaped = F.regexp_replace(rule["term"], r"\p{Punct}", r"\\$0")
            stops = prefix_sums(
                F.transform(
                    F.split(folded, escaped), lambda segment: F.length(segment) + length
                )
            )

            def to_span(stop: Column) -> Column:
                # UTF-32 can be sliced without a scan. Prepend a BOM so the decoder does not strip one from the text.
                encoded = F.concat(
                    F.unhex(F.lit("0000FEFF")),
                    F.substring(utf32, 4 * (stop - length) + 1, 4 * length),
                )
                return _build_span(
                    rule, stop - length, stop, F.decode(encoded, "UTF-32")
                )

            return let(
                stops,
                lambda offsets: F.transform(
                    F.slice(offsets, 1, F.size(offsets) - 1), to_span
                ),
            )

        return F.flatten(
            F.transform(
                F.filter(rules, lambda rule: folded.contains(rule["term"])), match_rule
            )
        )

    return let(
        fold_case(text),
        lambda folded: let(
            F.encode(text, "UTF-32"), lambda utf32: find_spans(folded, utf32)
        ),
    )


def range_spans(text: Column | str, rules: Column) -> Column:
    """Return each rule's span from ``range_start`` to ``range_stop``, clipped to the text. Empty spans are dropped."""

    def build_spans(length: Column) -> Column:
        def clip_range(rule: Column) -> Column:
            start, stop = (
                F.least(F.greatest(rule[key], F.lit(0)), length)
                for key in ("range_start", "range_stop")
            )
            return F.when(
                start < stop,
                _build_span(rule, start, stop, F.substr(text, start + 1, stop - start)),
            )

        return F.array_compact(F.transform(rules, clip_range))

    return let(F.length(text), build_spans)


def pattern_spans(text: Column | str, rules: Sequence[Rule] | Column) -> Column:
    """Return the non-empty spans matching each rule's regex ``term``. Invalid patterns are skipped.

    Only the first match is used unless the rule sets ``all_matches``. ``rules`` is either a list shared by all rows or
    an array column of per-row rules. Arrays with the same first ``rule_id`` are assumed to be identical.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))

    def match_shared_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in _slice_by_size(pc.binary_length(texts), _SLICE_BYTES):
                yield _pattern_spans(texts[rows], rules, arrow_type)

    def match_per_row_rules(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, rule_lists in batches:
            for rows in _slice_by_size(pc.binary_length(texts), _SLICE_BYTES):
                yield _find_per_row_pattern_spans(
                    texts[rows], rule_lists[rows], arrow_type
                )

    if isinstance(rules, Column):
        return F.arrow_udf(match_per_row_rules, _SPANS_SCHEMA)(text, rules)
    return F.arrow_udf(match_shared_rules, _SPANS_SCHEMA)(text)


def resolve_span_overlaps(spans: Column | str) -> Column:
    """Add a ``kept`` flag to each of a text's spans, processing them in input order.

    The flag is false if exactly one of the span's endpoints lies strictly inside a previously kept span.
    """

    @F.arrow_udf(f"array<struct<{SPAN_FIELDS}, kept boolean>>")
    def flag_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for span_lists in batches:
            for rows in _slice_by_size(span_lists.value_lengths(), _SLICE_SPANS):
                yield _flagged(span_lists[rows])

    # Avoid sending the matched text to Python, since each span may hold a copy of the entire text.
    return flag_spans(F.transform(spans, lambda span: span.dropFields("matched")))


def locate_phrases(text: Column | str, phrases: Column | str) -> Column:
    """Return each distinct ``phrase`` with its indices in ``phrases`` (``places``) and its match offsets (``starts``).

    Matching is case-insensitive, and matches of the same phrase do not overlap. An Aho-Corasick automaton finds all
    phrases in a single pass.
    """
    schema = "array<struct<phrase string, places array<int>, starts array<int>>>"
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    @F.arrow_udf(schema)
    def locate(texts: pa.Array, phrase_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), phrase_lists.to_pylist())
        return pa.array(
            [
                _find_phrase_occurrences(doc, terms) if terms else []
                for doc, terms in pairs
            ],
            arrow_type,
        )

    return locate(text, phrases)


def _build_span(rule: Column, start: Column, stop: Column, matched: Column) -> Column:
    fields = {
        "rule_id": rule["rule_id"],
        "span_start": start,
        "span_stop": stop,
        "css_class": rule["css_class"],
    }
    return F.struct(
        *(value.alias(name) for name, value in fields.items()), matched.alias("matched")
    )


def _slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is less than ``limit``."""
    row_sizes = sizes.fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // limit, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(row_sizes)])
    )


def _find_per_row_pattern_spans(
    texts: pa.Array, rule_lists: pa.Array, kind: pa.ListType
) -> pa.Array:
    group_keys = [
        rules[0]["rule_id"] if rules else 0.5
        for rules in pc.list_slice(rule_lists, 0, 1).to_pylist()
    ]
    order = sorted(range(len(group_keys)), key=group_keys.__getitem__)
    groups = (list(rows) for _, rows in groupby(order, group_keys.__getitem__))
    spans_by_group = [
        _pattern_spans(texts.take(rows), rule_lists[rows[0]].as_py(), kind)
        for rows in groups
    ]
    return pa.concat_arrays(spans_by_group).take(np.argsort(order))


def _pattern_spans(
    texts: pa.Array, rules: Sequence[Rule], kind: pa.ListType
) -> pa.Array:
    row_indices = [np.zeros(0, np.int64)]
    spans = [pa.array([], kind.value_type)]
    for rule in (rule for rule in rules if is_valid(rule["term"])):
        rows, starts, stops, matched = find_matches(texts, rule["term"])
        mask = (starts < stops) & (
            bool(rule["all_matches"]) | (np.diff(rows, prepend=-1) > 0)
        )
        rule_id, css_class = (
            pa.repeat(rule[name], mask.sum()) for name in ("rule_id", "css_class")
        )
        columns = (
            rule_id,
            pa.array(starts[mask]),
            pa.array(stops[mask]),
            css_class,
            matched.filter(mask),
        )
        row_indices.append(rows[mask])
        spans.append(
            pa.StructArray.from_arrays(columns, kind.value_type.names).cast(
                kind.value_type
            )
        )
    rows = np.concatenate(row_indices)
    offsets = np.concatenate(
        ([0], np.cumsum(np.bincount(rows, minlength=len(texts))))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(spans).take(np.argsort(rows, kind="stable")), kind
    )


def _flagged(span_lists: pa.Array) -> pa.Array:
    spans = span_lists.flatten()
    offsets = np.concatenate([[0], np.cumsum(span_lists.value_lengths().fill_null(0))])
    endpoints = np.column_stack([spans.field("span_start"), spans.field("span_stop")])
    flags = [
        flag
        for row_spans in np.split(endpoints, offsets[1:-1])
        for flag in _kept(row_spans)
    ]
    fields = {
        name: spans.field(name)
        for name in ("rule_id", "span_start", "span_stop", "css_class")
    }
    flagged_spans = pa.StructArray.from_arrays(
        [*fields.values(), pa.array(flags, pa.bool_())], [*fields, "kept"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flagged_spans)


def _kept(spans: np.ndarray) -> list[bool]:
    """Return whether to keep each span.

    Kept spans are always nested or disjoint, so a span crosses none of them if and only if both its endpoints have the
    same innermost enclosing span.
    """
    offsets, endpoint_indices = np.unique(spans.ravel(), return_inverse=True)
    innermost = np.full(len(offsets), -1)
    flags = []
    for span_idx, (start, stop) in enumerate(endpoint_indices.reshape(-1, 2).tolist()):
        parent_idx = innermost[start]
        flags.append(bool(parent_idx == innermost[stop]))
        if flags[-1] and stop > start + 1:
            interior = innermost[start + 1 : stop]
            interior[interior == parent_idx] = span_idx
    return flags


def _find_phrase_occurrences(
    text: str, phrases: list[str], prefix_length: int = 256
) -> list[tuple]:
    import ahocorasick

    indices_by_phrase = defaultdict(list)
    terms_by_prefix = defaultdict(list)
    for index, phrase in enumerate(phrases):
        indices_by_phrase[phrase].append(index)
    occurrences = [
        (phrase, indices, []) for phrase, indices in indices_by_phrase.items()
    ]
    for phrase, _, starts in occurrences:
        term = fold_case_str(phrase)
        terms_by_prefix[term[:prefix_length]].append((term, starts))
    # Index only phrase prefixes to limit the automaton's depth, then verify each match against the full phrase.
    automaton = ahocorasick.Automaton()
    for prefix, terms in terms_by_prefix.items():
        automaton.add_word(prefix, (len(prefix) - 1, terms))
    automaton.make_automaton()
    folded = fold_case_str(text)
    for end, (last_char_offset, terms) in automaton.iter(folded):
        start = end - last_char_offset
        for term, starts in terms:
            if (not starts or starts[-1] + len(term) <= start) and folded.startswith(
                term, start
            ):
                starts.append(start)
    return occurrences
