"""Streaming jobs. Each reads its log in micro-batches and returns the stored table once all input is processed.

Rerunning a job with the same ``out_dir`` resumes where it stopped. The results match those of the batch jobs,
regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.vector_index import VectorIndex
from quayside.plans.feeds import CAFE_FIELDS
from quayside.plans.passenger_table import (
    PASSENGERS,
    PREDICTION_FIELDS,
    read_passengers,
)
from quayside.plans.questions import DIMENSION
from quayside.plans.survival_model import load_or_train_forest
from quayside.sources.store import Store
from quayside.sources.tables import read_table
from quayside.streaming import changes, chats, feeds, scoring, vectors
from quayside.streaming.source import read_table_stream


def stream_passenger_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a stream of inserts, updates and deletes into the passenger table."""
    store = Store(spark, out_dir)
    requests = read_table_stream(data_dir, "api_requests", store.child("staging"))
    return changes.stream_changes(
        read_passengers(spark, data_dir), requests, PASSENGERS, store
    )


def stream_predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score a stream of prediction requests with the saved model, training one first if none exists."""
    store = Store(spark, out_dir)
    model = load_or_train_forest(
        read_passengers(spark, data_dir), store.child("models")
    )
    requests = read_table_stream(
        data_dir, "api_requests", store.child("staging")
    ).where("op = 'predict'")
    return scoring.stream_predictions(requests, PREDICTION_FIELDS, model, store)


def stream_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Buffer reply chunks as they arrive and store each reply once, when it is complete."""
    store = Store(spark, out_dir)
    return chats.stream_replies(
        read_table_stream(data_dir, "chat_events", store.child("staging")), store
    )


def stream_chat_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored chat histories from a stream of prompts, reply chunks and clear events."""
    store = Store(spark, out_dir)
    events = read_table_stream(data_dir, "chat_events", store.child("staging"))
    return chats.stream_history(
        read_table(spark, data_dir, "chat_turns"), events, store
    )


def stream_cafe_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the cafe table as feed responses arrive. Each newer valid response overwrites all rows for its city."""
    store = Store(spark, out_dir)
    responses = read_table_stream(
        data_dir, "feed_responses", store.child("staging")
    ).where("feed = 'cafes'")
    return feeds.stream_keyed_feed(responses, CAFE_FIELDS, store)


def stream_index_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append question vectors to the stored index as entries arrive, and return each entry's indexing status."""
    index = VectorIndex(Store(spark, out_dir))
    entries = read_table_stream(data_dir, "qa_entries", index.store.child("staging"))
    vectors.stream_into_index(entries.select("doc_id", "embedding"), index, DIMENSION)
    indexed = index.entries().selectExpr("doc_id", "'indexed' AS status", "embedding")
    return indexed.unionByName(
        index.quarantine().withColumnRenamed("problem", "status"),
        allowMissingColumns=True,
    )


def stream_answer_questions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the corpus, then answer questions from that index as they arrive."""
    store = Store(spark, out_dir)
    text_columns = ["question", "answer"]
    index = VectorIndex(store.child("index"))
    index.append(
        read_table(spark, data_dir, "qa_entries").select(
            "doc_id", "embedding", *text_columns
        ),
        DIMENSION,
    )
    queries = read_table_stream(data_dir, "qa_queries", store.child("staging"))
    return vectors.stream_search_results(queries, index, text_columns, store)
