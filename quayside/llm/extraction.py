"""Main text extraction: parse web pages into blocks and keep those that a decision tree classifies as content."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import matrix_to_ragged, split_batches_by_size
from quayside.llm.block_features import FEATURE_NAMES, block_features
from quayside.llm.decision_tree import Tree, classify, fit_tree_by_feature
from quayside.llm.example_pages import generate_example_pages
from quayside.llm.html_blocks import Page
from quayside.runtime import repartition_if_small

BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages_df: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Replace ``html`` and any existing ``text`` with a ``text`` column of the main content blocks, in page order.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Pages of any length or nesting depth are parsed in full, and unclosed tags are tolerated. Null pages, empty pages
    and pages without an article produce an empty string. Rows are processed independently, all other columns are
    preserved, and empty input gives empty output. If ``tree`` is omitted, one is trained on the built-in example pages.
    """
    tree = (
        fit_block_classifier(generate_example_pages(pages_df.sparkSession))
        if tree is None
        else tree
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html"):
            pages, features = _parse_and_featurize(batch["html"])
            predictions = iter(classify(tree, features).tolist())
            texts = [
                BLOCK_SEPARATOR.join(
                    [block.text for block in page.blocks if next(predictions)]
                )
                for page in pages
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = repartition_if_small(
        pages_df.drop("text").withColumn("html", _to_valid_utf8("html")), "html"
    )
    return input_df.mapInArrow(
        extract_partition, input_df.drop("html").withColumn("text", F.lit("")).schema
    )


def fit_block_classifier(
    train_df: DataFrame,
    max_blocks: int = 50_000,
    max_depth: int = 8,
    min_leaf: int = 10,
) -> Tree:
    """Train a block classifier on pages with ``html`` and expected main ``text``, formatted like extraction output.

    Blocks are labelled in Spark, and the tree is fit on a hash-based sample of at most ``max_blocks``. It splits on
    the block's zone first, since the same counts mean different things inside an article and on an unstructured page.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html"):
            pages, features = _parse_and_featurize(batch["html"])
            content_sets = (
                set(text.split(BLOCK_SEPARATOR)) for text in batch["text"].to_pylist()
            )
            labels = [
                block.text in content
                for page, content in zip(pages, content_sets)
                for block in page.blocks
            ]
            yield pa.record_batch(
                {
                    "features": matrix_to_ragged(features).to_lists(),
                    "label": pa.array(labels, pa.bool_()),
                }
            )

    pages_df = train_df.select(
        _to_valid_utf8("html").alias("html"), _to_valid_utf8("text").alias("text")
    )
    blocks_df = pages_df.mapInArrow(
        label_blocks, "features array<double>, label boolean"
    )
    sample = (
        blocks_df.orderBy(F.xxhash64("features", "label")).limit(max_blocks).collect()
    )
    features = np.array([row.features for row in sample]).reshape(
        len(sample), len(FEATURE_NAMES)
    )
    labels = np.array([row.label for row in sample], bool)
    return fit_tree_by_feature(
        FEATURE_NAMES.index("zone"), features, labels, max_depth, min_leaf
    )


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def _parse_and_featurize(html_strings: pa.Array) -> tuple[list[Page], np.ndarray]:
    pages = [Page(html) for html in html_strings.to_pylist()]
    features = np.array(
        list(chain.from_iterable(map(block_features, pages))), np.float64
    )
    return pages, features.reshape(-1, len(FEATURE_NAMES))
