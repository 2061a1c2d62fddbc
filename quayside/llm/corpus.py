"""Corpus table schemas and DataFrame transformations shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.runtime import materialize, session_settings
from quayside.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "chat_log": "conv_id bigint, seq bigint, turn bigint, message_id bigint, kind string, role string, text string",
}

# Composite key of a text in intermediate tables. ``version`` distinguishes different texts with the same id.
TEXT_KEY = ["doc_id", "version"]

# Broadcast threshold for narrow tables. With a few numeric columns, this is tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions. Null texts become empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply :func:`select_texts` and add the ``version`` column of ``TEXT_KEY``."""
    return select_texts(docs, *extra_cols).withColumn("version", F.hash("text"))


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Run :func:`materialize` with a reduced Arrow batch size.

    Use this for steps that send full texts to Python, since workers retain the memory of their largest batch.
    """
    with session_settings(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 22)}
    ):
        return materialize(df)


def broadcast_if_small(df: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small enough and broadcast joins are enabled.

    For a table of collected lists, pass the unaggregated rows as ``entries`` so that they are counted instead.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    rows_to_count = df if entries is None else entries
    return (
        F.broadcast(df)
        if broadcast_enabled and rows_to_count.count() <= MAX_BROADCAST_ROWS
        else df
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus and whose disk size poorly predicts memory use."""
    return df.hint("merge")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, preserving all columns. Rows with a null id are kept."""
    rejected_ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge adjacent or overlapping half-open intervals ``[start, stop)``, grouped by ``group_cols``."""
    window = Window.partitionBy(*group_cols).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = spans.withColumn(
        "opening",
        F.when(
            prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
        ),
    )
    grouped = with_starts.withColumn("opening", F.max("opening").over(window)).groupBy(
        *group_cols, "opening"
    )
    return grouped.agg(F.max("stop").alias("stop"), *aggregates).withColumnRenamed(
        "opening", "start"
    )
