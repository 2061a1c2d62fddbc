"""End-to-end job that runs load, insert, search and training steps on one stored passenger table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.logistic import Logistic
from quayside.models.registry import ModelRegistry
from quayside.models.training import train
from quayside.operators.changes import parse_changes
from quayside.operators.joins import lookup_join
from quayside.operators.loading import load_csv
from quayside.operators.search import search_pages
from quayside.operators.stored_table import StoredTable
from quayside.plans.passenger_table import (
    KEY,
    PASSENGERS,
    read_csv_texts,
    read_requests,
)
from quayside.plans.survival_model import LOGISTIC_PARAMS, SURVIVAL, has_both_classes
from quayside.runtime import materialize
from quayside.sources.store import Store
from quayside.sources.tables import table_fingerprint

SECOND_BATCH_FROM = datetime(2025, 3, 16, tzinfo=timezone.utc)


def work_on_stored_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_batch_from: datetime = SECOND_BATCH_FROM,
) -> DataFrame:
    """Load the manifests, insert two batches of new passengers, and return name search results with survival scores.

    Each step reads the stored output of the previous one. Reruns skip the load and any inserts already completed.
    """
    store = Store(spark, out_dir)
    table = StoredTable(store.child("table"), PASSENGERS)
    fingerprint = table_fingerprint(spark, data_dir, "csv_files")
    if not table.store.made_with(made_from=fingerprint):
        load_csv(
            read_csv_texts(spark, data_dir, "manifest"),
            PASSENGERS,
            table.store,
            made_from=fingerprint,
        )

    inserts = read_requests(spark, data_dir, ("insert",), "op", KEY, "body", "sent_at")
    is_first_batch = F.col("sent_at") < second_batch_from

    def insert_batch(batch_no: int, batch: DataFrame) -> DataFrame:
        outcomes = table.insert(materialize(parse_changes(batch, PASSENGERS)))
        return outcomes.where("outcome = 'created'").select(
            KEY, F.lit(batch_no).alias("batch_no")
        )

    inserted = insert_batch(1, inserts.where(is_first_batch)).union(
        insert_batch(2, inserts.where(~is_first_batch))
    )
    passengers = table.rows()
    searches = read_requests(spark, data_dir, ("list",), "term", "page_no", "per_page")
    pages = search_pages(passengers, "name", KEY, searches)
    if has_both_classes(passengers):
        model = train(
            passengers,
            SURVIVAL,
            Logistic(),
            LOGISTIC_PARAMS,
            ModelRegistry(store.child("models")),
        )
        pages = model.with_probability(pages, "probability")
    else:
        pages = pages.withColumn("probability", F.lit(None).cast("double"))
    pages = materialize(pages.select("seq", "total", "pos", KEY, "name", "probability"))
    extra_columns = (
        "zeroifnull(batch_no) AS batch_no",
        f"{passengers.count()}L AS trained_on",
    )
    results = lookup_join(pages, inserted, [KEY], salt_by="seq")
    return results.selectExpr(
        "seq", "total", "pos", KEY, "name", *extra_columns, "probability"
    )
