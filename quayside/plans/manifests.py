"""Jobs that read, validate and load passenger CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import try_parse_text
from quayside.operators.constraints import find_duplicate_keys
from quayside.operators.loading import validate_records, load_csv, load_csv_per_file
from quayside.plans.passenger_table import (
    KEY,
    PASSENGERS,
    PREDICTION_FIELDS,
    read_csv_texts,
)
from quayside.sources.csv_files import missing_columns, read_records, split_files
from quayside.sources.store import Store
from quayside.sources.tables import read_table


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the records of all CSV files as raw strings, regardless of each file's column order and quoting."""
    return read_records(
        read_table(spark, data_dir, "csv_files"), PASSENGERS.fields
    ).drop("header", "cells")


def csv_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invalid manifest field with its raw value and the rule it violates, so that senders can fix it."""
    records = validate_records(read_csv_texts(spark, data_dir, "manifest"), PASSENGERS)
    return records.select("file_id", "record_no", F.inline("violations"))


def csv_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate passenger ids across the manifest records."""
    records = read_records(
        read_csv_texts(spark, data_dir, "manifest"), [PASSENGERS.key]
    )
    return find_duplicate_keys(
        records.withColumn(KEY, try_parse_text(KEY, PASSENGERS.key.type)), KEY
    )


def check_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file has all the model's input columns, and list any that are missing."""
    uploads = read_csv_texts(spark, data_dir, "upload")
    files = split_files(uploads).withColumn(
        "absent", missing_columns(PREDICTION_FIELDS)
    )
    return files.selectExpr(
        "file_id",
        "size(absent) = 0 AS accepted",
        "array_join(absent, ', ') AS missing_columns",
        "bigint(size(records)) AS records",
    )


def load_passenger_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Build the passenger table from the manifests, quarantining invalid and duplicate records.

    If ``folder`` is set, load its CSV files instead of the manifests in the ``csv_files`` table.
    """
    source = folder or read_csv_texts(spark, data_dir, "manifest")
    return load_csv(source, PASSENGERS, Store(spark, out_dir)).read("rows")


def load_manifests_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load each manifest atomically, and report the status and row counts per file."""
    source = folder or read_csv_texts(spark, data_dir, "manifest")
    commit = load_csv_per_file(source, PASSENGERS, Store(spark, out_dir))
    row_counts = (
        commit.read("rows").groupBy("file_id").agg(F.count("*").alias("rows_written"))
    )
    files = commit.read("files").select(
        "file_id", "records", "invalid_records", "duplicate_records", "status"
    )
    return files.join(row_counts, "file_id", "left").fillna({"rows_written": 0})
