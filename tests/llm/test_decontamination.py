import re

import pytest

from quayside.llm.decontamination import find_contamination
from tests.llm.support import documents, sort_rows, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def extract_normalized_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = extract_normalized_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words = extract_normalized_words(text)
        spans = (
            (start, start + size)
            for size in set(map(len, ngram_index))
            for start in range(len(words) - size + 1)
        )
        hits = sorted(
            (start, stop) for start, stop in spans if words[start:stop] in ngram_index
        )
        matched_ids = {
            matched_id
            for start, stop in hits
            for matched_id in ngram_index[words[start:stop]]
        } - {None}
        yield doc_id, len(words), hits, len(
            {position for hit in hits for position in range(*hit)}
        ), sorted(matched_ids)


def check(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [tuple(hit) for hit in row.hits],
            row.n_hit,
            row.item_ids,
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(compute_expected_contamination(rows, items))


def test_edge_cases(spark):
    question = generate_text(1, 25)
    words = question.split()
    items = [
        (1, question),
        (1, question),
        (2, " ".join(words[5:17])),
        (10, "École, du soir"),
        (3, "solo"),
        (4, "?!"),
    ]
    items += [(5, None), (6, ""), (None, "plain"), (7, "a b c d e f"), (7, "ha " * 12)]
    rows = [
        (1, None),
        (2, ""),
        (3, question.upper().replace(" ", ",\n")),
        (4, " ".join(words[:9])),
        (None, question),
    ]
    rows += [
        (5, " ".join(words[15:])),
        (5, " ".join(words[15:])),
        (5, "plain"),
        (6, " ".join(reversed(words))),
    ]
    rows += [
        (7, "école du soir"),
        (8, "l'École DU_soir solo"),
        (9, "b c d e f a b c d e"),
        (10, "ha " * 30),
    ]
    check(
        spark,
        [
            *rows,
            (11, f"{generate_text(2, 100_000)} {question} a b c d e f"),
            (12, "solos"),
        ],
        items,
    )


def test_frequent_phrases_without_broadcasts(spark, no_broadcasts):
    rows = [(doc_id, generate_text(doc_id, 200, vocabulary=2)) for doc_id in range(40)]
    check(
        spark,
        rows,
        [
            (item_id, generate_text(100 + item_id, 8 + item_id, vocabulary=2))
            for item_id in range(8)
        ],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], []), ([], [])]
)
def test_empty_tables(spark, rows, items):
    check(spark, rows, items)
