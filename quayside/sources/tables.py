"""Schemas and readers for the input tables of the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.filesystem import FileSystem

SCHEMAS = {
    "passengers": (
        "passenger_id bigint, survived int, pclass int, name string, sex string, age double, sibsp int, parch int, "
        "ticket string, fare double, cabin string, embarked string"
    ),
    "csv_files": "file_id bigint, kind string, uploaded_at timestamp, csv_text string",
    "api_requests": (
        "seq bigint, sent_at timestamp, op string, passenger_id bigint, term string, page_no int, per_page int, "
        "body string"
    ),
    "scored_cases": "run_id bigint, candidate int, case_id bigint, actual int, probability double",
    "cv_cases": "run_id bigint, candidate int, combo_no int, case_id bigint, fold int, actual int, probability double",
    "qa_entries": (
        "doc_id bigint, added_at timestamp, question string, answer string, background string, see_also_id bigint, "
        "embedding array<float>"
    ),
    "qa_queries": "query_id bigint, asked_at timestamp, text string, embedding array<float>",
    "chat_turns": "conv_id bigint, turn bigint, role string, text string",
    "chat_events": (
        "conv_id bigint, request_id bigint, seq int, kind string, text string, done boolean, sent_at timestamp"
    ),
    "feed_responses": (
        "response_id bigint, feed string, feed_key string, fetched_at timestamp, http_status int, body string, "
        "page_offset bigint, page_limit int"
    ),
    "books": "book_id bigint, saved_at timestamp, text string",
    "highlight_rules": (
        "rule_id bigint, kind string, term string, all_matches boolean, range_start int, range_stop int, "
        "class_names array<string>"
    ),
    "stored_files": "file_id bigint, folder string, file_name string, modified_at timestamp, content binary",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint for detecting whether a table has changed between runs."""
    return FileSystem(spark, data_dir).fingerprint(table_path(data_dir, name))


def read_stored_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the ``stored_files`` table, filtered to ``folder``."""
    files = read_table(spark, data_dir, "stored_files")
    return files.where(files["folder"] == folder)
