"""Jobs that search, paginate, export and modify the passenger table.

They read the input table or, if ``table_dir`` is set, the table written there by another job. Jobs that modify the
table write an updated copy to ``out_dir``, except :func:`change_stored_table`, which works in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import changes, paging, search
from quayside.operators.changes import WRITE_OPS, MergeResult
from quayside.operators.joins import lookup
from quayside.operators.stored_table import StoredTable
from quayside.plans.passenger_table import (
    KEY,
    PASSENGERS,
    read_changes,
    read_passengers,
    read_requests,
)
from quayside.sources.store import Commit, Store


def search_passenger_pages(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Return the requested page of passengers and the total match count for each name search."""
    requests = read_requests(spark, data_dir, ("list",), "term", "page_no", "per_page")
    return search.search_pages(
        read_passengers(spark, data_dir, table_dir), "name", KEY, requests
    )


def search_page_counts(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Count the matches and pages for each name search, including searches with no matches."""
    requests = read_requests(spark, data_dir, ("list",), "term", "per_page")
    return search.count_matches(
        read_passengers(spark, data_dir, table_dir), "name", KEY, requests
    )


def paginate_passengers(
    spark: SparkSession,
    data_dir: str,
    per_page: int = paging.DEFAULT_PER_PAGE,
    table_dir: str | None = None,
) -> DataFrame:
    """Assign a page number to every passenger in key order."""
    return paging.with_page_numbers(
        read_passengers(spark, data_dir, table_dir).select(KEY, "name"), KEY, per_page
    )


def lookup_passengers(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Look up the passenger for each get request, reporting keys that are not found."""
    requests = read_requests(spark, data_dir, ("get",), KEY)
    results = lookup(
        requests, read_passengers(spark, data_dir, table_dir), KEY, request_id="seq"
    )
    return results.select("seq", "outcome", *PASSENGERS.columns)


def lookups_between_changes(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Look up the passenger for each get request as of that request's position in the change log."""
    requests = read_requests(spark, data_dir, ("get",), KEY)
    change_log = read_changes(spark, data_dir, WRITE_OPS)
    return changes.read_as_of(
        read_passengers(spark, data_dir, table_dir), change_log, requests, PASSENGERS
    )


def export_passengers_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Export the table as JSON records with explicit nulls, and read it back with each record's field count."""
    records = read_passengers(spark, data_dir, table_dir).toDF(
        *[field.external for field in PASSENGERS.fields]
    )
    with Store(spark, out_dir).commit() as commit:
        commit.write("records", records, "json")
    parsed = spark.read.text(commit.folder("records")).select(
        F.from_json("value", records.schema).alias("record"),
        F.size(F.json_object_keys("value")).alias("field_count"),
    )
    return parsed.select("record.*", "field_count").toDF(
        *PASSENGERS.columns, "field_count"
    )


def insert_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Apply the valid insert requests with auto-incremented ids, and return the outcome of each request."""
    inserts = read_changes(spark, data_dir, ("insert",))
    merge_result = changes.insert_rows(
        read_passengers(spark, data_dir, table_dir), inserts, PASSENGERS
    )
    return _commit_changes(spark, out_dir, merge_result).read("outcomes").drop("reason")


def update_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Apply the update requests and return the updated table. Unknown keys are reported, never inserted."""
    updates = read_changes(spark, data_dir, ("update",))
    merge_result = changes.update_rows(
        read_passengers(spark, data_dir, table_dir), updates, PASSENGERS
    )
    return _commit_changes(spark, out_dir, merge_result).read("rows")


def delete_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Apply the delete requests, and return the outcome of each one along with the remaining row count."""
    deletes = read_requests(spark, data_dir, ("delete",), KEY)
    commit = _commit_changes(
        spark,
        out_dir,
        changes.delete_rows(read_passengers(spark, data_dir, table_dir), deletes, KEY),
    )
    return commit.read("outcomes").withColumn(
        "rows_left", F.lit(commit.read("rows").count()).cast("bigint")
    )


def apply_passenger_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Merge the ordered log of inserts, updates and deletes into the table, and return the merged table."""
    change_log = read_changes(spark, data_dir, WRITE_OPS)
    merge_result = changes.apply_changes(
        read_passengers(spark, data_dir, table_dir), change_log, PASSENGERS
    )
    return _commit_changes(spark, out_dir, merge_result).read("rows")


def change_stored_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ops: Sequence[str] = WRITE_OPS,
) -> DataFrame:
    """Apply unprocessed change requests in place to the table in ``out_dir``, one operation type at a time.

    Each of ``ops`` is one batch, and inserts get auto-incremented ids. An empty store is seeded from the input table.
    """
    table = StoredTable(Store(spark, out_dir), PASSENGERS)
    if table.store.latest() is None:
        table.store.replace(rows=read_passengers(spark, data_dir))
    change_log = read_changes(spark, data_dir, tuple(ops))
    handlers = {"insert": table.insert, "update": table.update, "delete": table.delete}
    outcomes = [
        handlers[op](change_log.where(F.col("op") == op)).withColumn("op", F.lit(op))
        for op in ops
    ]
    return reduce(DataFrame.union, outcomes).select(
        "seq", "op", KEY, "outcome", "reason"
    )


def passenger_change_outcomes(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Compute the outcome of each change in the log without writing the table."""
    change_log = read_changes(spark, data_dir, WRITE_OPS)
    outcomes = changes.compute_change_outcomes(
        read_passengers(spark, data_dir, table_dir), change_log, PASSENGERS
    )
    return outcomes.select("seq", "op", KEY, "outcome")


def _commit_changes(
    spark: SparkSession, out_dir: str | None, changed: MergeResult
) -> Commit:
    return Store(spark, out_dir).replace(rows=changed.table, outcomes=changed.outcomes)
