"""Test highlights and playlists against naive, quadratic-time reference implementations."""

import re
import time
import tracemalloc
from urllib.parse import quote

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.functions import spans as span_functions
from quayside.functions.patterns import find_matches
from quayside.operators import highlights
from quayside.plans import books
from quayside.sources.store import Store
from quayside.sources.tables import SCHEMAS, read_table
from tests.support import assert_same_rows, read_rows

SPAN_SCHEMA = "doc int, rule_id int, span_start int, span_stop int, css_class string"


def lower(text):
    return "".join(character.lower()[0] for character in text)


def occurrences(text, term):
    return [match.span() for match in re.finditer(re.escape(lower(term)), lower(text))]


def find_rule_matches(text, rule):
    try:
        pattern = re.compile(rule["term"])
    except re.error:
        return []
    matches, offset = [], 0
    while offset <= len(text) and (match := pattern.search(text, offset)):
        matches.append(match.span())
        offset = max(match.end(), match.start() + 1)
    return matches if rule["all_matches"] else matches[:1]


def compute_expected_spans(text, rules):
    """Return (rule, start, stop, kept) tuples in processing order: by rule ID, then by position."""
    spans = []
    for rule in sorted(rules, key=lambda row: row["rule_id"]) if text else []:
        if rule["kind"] == "range":
            bounds = rule["range_start"], rule["range_stop"]
            matches = (
                []
                if None in bounds
                else [(max(bounds[0], 0), min(bounds[1], len(text)))]
            )
        elif not rule["term"]:
            matches = []
        else:
            matches = (
                find_rule_matches(text, rule)
                if rule["kind"] == "regex"
                else occurrences(text, rule["term"])
            )
        for start, stop in matches:
            if start < stop:
                has_conflict = any(
                    kept and (low < start < high) != (low < stop < high)
                    for _, low, high, kept in spans
                )
                spans.append((rule, start, stop, not has_conflict))
    return spans


def css_class(rule):
    return " ".join(filter(None, rule["class_names"] or [])) or None


def compute_spans_by_book(data_dir):
    rules = read_rows(data_dir, "highlight_rules")
    return [
        (book, compute_expected_spans(book["text"], rules))
        for book in read_rows(data_dir, "books")
    ]


def make_span_row(book, rule, start, stop):
    return {
        "book_id": book["book_id"],
        "rule_id": rule["rule_id"],
        "span_start": start,
        "span_stop": stop,
    }


def render_expected_pages(data_dir):
    for book, spans in compute_spans_by_book(data_dir):
        kept_spans = sorted(
            (span for span in spans if span[3]),
            key=lambda span: (-span[2], -span[0]["rule_id"]),
        )
        characters = [
            {"<": "&lt;", ">": "&gt;"}.get(char, char) for char in book["text"] or ""
        ] + [""]
        tags = [""] * len(characters)
        for rule, start, stop, _ in kept_spans:
            tags[start] += (
                f'<mark class="{css_class(rule)}">' if css_class(rule) else "<mark>"
            )
            tags[stop] = "</mark>" + tags[stop]
        html = (
            None
            if book["text"] is None
            else "".join(tag + character for tag, character in zip(tags, characters))
        )
        yield {"book_id": book["book_id"], "mark_count": len(kept_spans), "html": html}


def limit_memory(monkeypatch, function_name, max_bytes):
    """Patch the named span function to fail any task where a single call's peak memory exceeds ``max_bytes``."""
    original_fn = getattr(span_functions, function_name)

    def call_with_memory_limit(*args):
        # Warm up first so that lazy imports do not count towards the peak.
        original_fn(*args)
        tracemalloc.start()
        try:
            result, (_, peak_bytes) = (
                original_fn(*args),
                tracemalloc.get_traced_memory(),
            )
        finally:
            tracemalloc.stop()
        if peak_bytes > max_bytes:
            raise MemoryError(f"{function_name} took {peak_bytes} bytes.")
        return result

    monkeypatch.setattr(span_functions, function_name, call_with_memory_limit)


@pytest.mark.parametrize(
    ("job", "kind"), [(books.literal_spans, "literal"), (books.regex_spans, "regex")]
)
def test_spans_match_reference(spark, data_dir, job, kind):
    expected = [
        make_span_row(book, rule, start, stop) | {"matched": book["text"][start:stop]}
        for book, spans in compute_spans_by_book(data_dir)
        for rule, start, stop, _ in spans
        if rule["kind"] == kind
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_regex_avoids_backtracking_on_long_word():
    start = time.process_time()
    matches = find_matches(pa.array(["a" * 1_000_000 + " 🍵fifth"]), "[a-z]+th")
    assert (matches.start.tolist(), matches.matched.to_pylist()) == (
        [1_000_002],
        ["fifth"],
    )
    assert time.process_time() - start < 5


@pytest.mark.parametrize("as_column", [False, True])
def test_pattern_spans_memory_is_bounded_for_large_batch(spark, monkeypatch, as_column):
    limit_memory(monkeypatch, "_pattern_spans", 50 << 20)
    rule = {"rule_id": 1, "term": "#*", "all_matches": True, "css_class": "tag"}
    rules = (
        F.array(F.struct(*(F.lit(value).alias(name) for name, value in rule.items())))
        if as_column
        else [rule]
    )
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "id", "repeat('é', int(id)) || '##.' AS text"
    )
    spans_df = texts_df.select(
        "id", F.inline(span_functions.pattern_spans("text", rules))
    )
    assert spans_df.collect() == [
        (start, 1, start, start + 2, "tag", "##") for start in range(2000)
    ]


def test_regex_supports_lookarounds():
    matches = find_matches(pa.array(["ab", "é ab cb"]), "(?<=a)b")
    assert (matches.row.tolist(), matches.start.tolist(), matches.stop.tolist()) == (
        [0, 1],
        [1, 3],
        [2, 4],
    )


def test_resolved_spans_match_reference(spark, data_dir):
    expected = [
        make_span_row(book, rule, start, stop)
        | {"kept": kept, "css_class": css_class(rule)}
        for book, spans in compute_spans_by_book(data_dir)
        for rule, start, stop, kept in spans
    ]
    assert_same_rows(books.resolve_spans(spark, data_dir), expected)


def test_highlighted_books_match_reference(spark, data_dir):
    assert_same_rows(
        books.highlight_books(spark, data_dir), list(render_expected_pages(data_dir))
    )


def make_dense_span_batch(spark):
    """Return a single batch of 200 texts of 1,000 characters each, and a rule that matches every character."""
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "0 * id AS doc", "repeat(chr(97 + id % 26), 1000) AS text"
    )
    return texts_df, spark.createDataFrame(
        [(1, "regex", ".", True, None, None, None)], SCHEMAS["highlight_rules"]
    )


def test_highlight_memory_is_bounded_for_large_batch(spark, monkeypatch):
    limit_memory(monkeypatch, "_flagged", 2 << 20)
    texts_df, rules_df = make_dense_span_batch(spark)
    pages_df = highlights.highlight(texts_df, "doc", rules_df).select(
        "mark_count", F.length("html")
    )
    assert pages_df.collect() == [(1000, 1000 * len("<mark>a</mark>"))] * 200


def test_span_resolution_memory_is_bounded_for_large_batch(spark, monkeypatch):
    limit_memory(monkeypatch, "_pattern_spans", 50 << 20)
    texts_df, rules_df = make_dense_span_batch(spark)
    long_texts_df = texts_df.withColumn("text", F.expr("repeat(text, 10) || '#'"))
    spans_df = highlights.resolve_rule_spans(
        long_texts_df, "doc", rules_df.withColumn("term", F.lit("#*"))
    )
    assert (
        spans_df.select("span_start", "span_stop", "kept").collect()
        == [(10_000, 10_001, True)] * 200
    )


def test_span_resolution_does_not_copy_matched_text(spark, monkeypatch):
    original_fn = span_functions._flagged

    def call_with_size_limit(span_lists):
        if span_lists.nbytes > 100_000:
            raise MemoryError(f"The spans took {span_lists.nbytes} bytes.")
        return original_fn(span_lists)

    monkeypatch.setattr(span_functions, "_flagged", call_with_size_limit)
    texts_df = spark.createDataFrame([(1, "a" * 100_000)], "doc int, text string")
    range_rules = [
        (rule_id, "range", None, None, 0, 100_000, None) for rule_id in range(50)
    ]
    spans_df = highlights.resolve_rule_spans(
        texts_df, "doc", spark.createDataFrame(range_rules, SCHEMAS["highlight_rules"])
    )
    assert spans_df.select("rule_id", "span_stop", "kept").collect() == [
        (rule_id, 100_000, True) for rule_id in range(50)
    ]


def test_oversized_rule_set_is_joined_in_blocks(spark, odd_dir):
    texts_df = read_table(spark, odd_dir, "books")
    rules_df = read_table(spark, odd_dir, "highlight_rules")
    assert_same_rows(
        highlights.highlight(texts_df, "book_id", rules_df, block_bytes=500),
        list(render_expected_pages(odd_dir)),
    )
    block_joined_df = highlights.rule_spans(
        texts_df, "book_id", rules_df, block_bytes=500
    )
    assert_same_rows(
        block_joined_df, highlights.rule_spans(texts_df, "book_id", rules_df)
    )


def test_overlapping_input_spans_are_resolved_in_rule_order(spark):
    spans_by_doc = {
        1: [(0, 5), (3, 8), (6, 9)],
        2: [(0, 10), (0, 5)],
        3: [(0, 5), (0, 10)],
        4: [(2, 4), (2, 4), (4, 6)],
    }
    rows = [
        (doc, rule_id, *span, None)
        for doc, spans in spans_by_doc.items()
        for rule_id, span in enumerate(spans)
    ]
    spans = spark.createDataFrame(rows[::-1], SPAN_SCHEMA)
    dropped_df = (
        highlights.resolve_spans(spans, "doc")
        .where("NOT kept")
        .select("doc", "rule_id")
    )
    assert sorted(dropped_df.collect()) == [(1, 1), (2, 1)]

    docs_df = spark.createDataFrame(
        [(3, "🍵<cdefghij&"), (5, "a>b")], "doc int, text string"
    )
    assert sorted(highlights.annotate(docs_df, "doc", spans).collect()) == [
        (3, 2, "<mark><mark>🍵&lt;cde</mark>fghij</mark>&"),
        (5, 0, "a&gt;b"),
    ]


def test_playlist_matches_reference_and_manifest(spark, data_dir, store):
    expected = []
    for book in read_rows(data_dir, "books"):
        text = book["text"] or ""
        clauses, lowercase_text = filter(
            None, re.split("[\n,.，。\N{IDEOGRAPHIC SPACE}]", text)
        ), lower(text)
        for clause_no, clause in enumerate(clauses):
            starts = [
                match.start()
                for match in re.finditer(re.escape(lower(clause)), lowercase_text)
            ]
            request = {
                "clause": clause,
                "lang": "zh-TW",
                "encoded": quote(clause),
                "mark_starts": starts,
            }
            expected.append(
                {"book_id": book["book_id"], "clause_no": clause_no} | request
            )
    assert_same_rows(books.read_aloud_playlist(spark, data_dir, store.path), expected)

    manifest_df = books.speech_manifest(spark, data_dir, Store(spark).path).select(
        "clause", "file_name"
    )
    assert_same_rows(
        store.read("playlist").select("clause", "file_name").distinct(), manifest_df
    )
