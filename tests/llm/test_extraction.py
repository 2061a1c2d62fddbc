"""Tests for main text extraction. The handwritten test pages are independent of the classifier's training data."""

import time

import numpy as np
import pytest

from quayside.llm.block_features import block_features
from quayside.llm.decision_tree import classify, fit_tree
from quayside.llm.example_pages import generate_example_pages
from quayside.llm.extraction import extract_main_text, fit_block_classifier
from quayside.llm.html_blocks import Page
from tests.llm.support import documents, sort_rows, generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 40)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><h2>More</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE_TEXT = "\n\n".join(["A title", FIRST, "Short.", "More", "one", "two", SECOND])
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Contact</a></ul>"

PAGE_LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}<footer>Filed under x</footer></article>"
    f"<section id=comments><article><p>{OTHER} {OTHER} {OTHER}</p></article></section></main><aside><p>{OTHER}</aside>",
    f"<div class=cookieBanner><p>{OTHER}</p></div><div id=nav>{NAV_LINKS_HTML}</div><div class='page with-sidebar'>"
    f"<div class=entry-content>{ARTICLE_HTML}<div class='ad-slot'>Buy now</div></div><div class=sidebar>{OTHER}</div></div>",
    f"<div class=a1>{NAV_LINKS_HTML}</div><div class=b2>{ARTICLE_HTML}</div><div class=c3><h3>Replies</h3>"
    f"<div><b>Sam</b><p>{OTHER}</p></div><div><b>Kim</b><p>{OTHER}</p></div></div><div>All rights reserved.</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><p>{OTHER}</p>{NAV_LINKS_HTML}</table><center>Made by hand</center>",
    f"<body class=comments-open><form>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}<form><p>Sign up today</p></form></article></form>",
    f"<div>{NAV_LINKS_HTML}</div>{ARTICLE_HTML}<hr><p>© Somebody, all rights reserved</p>",
    f"<article>{ARTICLE_HTML}</article><div><article><h3><a href=/b>Next story</a></h3><p>{OTHER}</p></article></div>",
    f"<div>{NAV_LINKS_HTML}</div><div><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section></div><p>Imprint",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_classifier(generate_example_pages(spark))


def extract_texts(spark, tree, html_pages):
    pages_df = documents(
        spark, list(enumerate(html_pages)), "page_id long, html string"
    )
    return [row.text for row in sorted(extract_main_text(pages_df, tree).collect())]


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, PAGE_LAYOUTS) == [ARTICLE_TEXT] * len(
        PAGE_LAYOUTS
    )


def test_extracts_very_short_articles(spark, tree):
    pages = [
        "<div class=ad>Buy</div><article>Yes.</article><p>Imprint",
        "<main><p>Cut<p>off",
        "Just text",
    ]
    assert extract_texts(spark, tree, pages) == ["Yes.", "Cut\n\noff", "Just text"]


def test_extraction_accuracy_on_held_out_pages(spark, tree):
    pages_df = generate_example_pages(spark, 150, seed=2).withColumnRenamed(
        "text", "expected"
    )
    rows = extract_main_text(pages_df, tree).collect()
    blocks = [
        (set(row.text.split("\n\n")), set(row.expected.split("\n\n"))) for row in rows
    ]
    assert sum(len(actual & expected) for actual, expected in blocks) > 0.97 * sum(
        len(a | b) for a, b in blocks
    )


def test_extraction_handles_edge_case_rows(spark, tree):
    long_html = f"<article>{f'<p>{FIRST}</p>' * 5000}"
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (1, "", "old"),
        (2, f"<nav>{NAV_LINKS_HTML}</nav>", None),
        (3, long_html, "old"),
    ]
    schema = "page_id long, html string, text string"
    result = extract_main_text(documents(spark, rows, schema), tree).select(
        "page_id", "text", "score"
    )
    expected = [(None, ""), (1, ""), (1, ""), (2, ""), (3, "\n\n".join([FIRST] * 5000))]
    assert sort_rows(result.collect()) == sort_rows((*row, "clash") for row in expected)
    assert extract_main_text(documents(spark, [], schema), tree).isEmpty()


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600;&#233; &am</p>", ["a &lt; b 😀é &am"]),
        ("<P> un<B>bro</B>ken\n<br/>line <p>1 < 2", ["unbroken line", "1 < 2"]),
        (
            "<script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='a>b'>z",
            ["z"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span><svg><text>e</text></svg><svg/>f<button>g</button>",
            ["af"],
        ),
        ("<div style='display: none'><p>a</div>b</div></p>c<a href='", ["b", "c"]),
        (f"<p>&#{'9' * 5000};", ["�"]),
    ],
)
def test_html_parsing_matches_browser_behavior(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<a b='", '<a b=">', "<!--", "<script>", "</div>", "<", "<h1><ul>x"],
)
def test_malformed_html_is_processed_in_linear_time(piece):
    start = time.process_time()
    block_features(Page(piece * 50_000))
    assert time.process_time() - start < 10


def test_decision_tree_learns_feature_interaction():
    features = np.random.default_rng(1).random((500, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    assert np.array_equal(
        classify(fit_tree(features, labels, max_depth=3, min_leaf=1), features), labels
    )
