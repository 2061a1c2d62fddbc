"""Parse JSON feed responses into tables.

A response has a unique ``response_id``, the requested ``feed_key``, ``fetched_at``, ``http_status`` and ``body``. A
keyed feed returns one array of records per key. A paged feed returns ``{"result": {"count", "results"}}``, and its
responses also have ``page_offset`` and ``page_limit``, where a limit of 1 denotes a count request.

Successful responses to the same request are deduplicated, keeping the latest. Bodies are parsed once, and only the
latest successful responses and the failed responses are retained for downstream steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quayside.functions.binding import evaluate_once
from quayside.functions.numbers import try_parse_text
from quayside.functions.strict_json import (
    parse_json,
    build_string_schema,
    reject_null_elements,
)
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import bit_slices, next_value, with_running_aggregates
from quayside.operators.paging import clamp_page, page_count
from quayside.runtime import materialize, repartition_if_small
from quayside.schema import Field

PAGE_SIZE = 1000


class Feed:
    """A feed's latest successful response per request, plus all of its failed responses."""

    fields: Sequence[Field]
    _kept: DataFrame

    def followed_by(self, other: Self) -> Self:
        """Union this feed with ``other``, which holds later responses to requests that have not yet succeeded."""
        combined = copy(self)
        combined._kept = self._kept.unionByName(other._kept)
        return combined

    def requests(self) -> DataFrame:
        """Summarize each request of a fetched feed: ``attempts``, any successful response, and its records' first field.

        ``page_no`` is 0 for a request that does not specify a page. Count requests list no records.
        """
        id_field = self.fields[0]
        is_success = F.isnull("problem")
        ids = F.transform(
            "records",
            lambda record: try_parse_text(
                record[id_field.external], id_field.type
            ).cast("string"),
        )
        grouped_requests = self._kept.select(
            "feed_key",
            (
                F.col("page_no")
                if "page_no" in self._kept.columns
                else F.lit(0).alias("page_no")
            ),
            "attempt",
            F.when(is_success, F.col("response_id")).alias("response_id"),
            F.when(is_success & ~F.col("page_limit").eqNullSafe(1), ids).alias("ids"),
        ).groupBy("feed_key", "page_no")
        summary_df = grouped_requests.agg(
            F.max("attempt"), F.max("response_id"), F.first("ids", ignorenulls=True)
        )
        return summary_df.toDF(
            "feed_key", "page_no", "attempts", "response_id", "record_ids"
        )


class KeyedFeed(Feed):
    """The latest list of records for each key of a feed."""

    def __init__(self, responses_df: DataFrame, fields: Sequence[Field]) -> None:
        self.fields = fields
        records = reject_null_elements(parse_json("body", _records_schema(fields)))
        parsed_df = repartition_if_small(responses_df, "response_id").withColumn(
            "records", evaluate_once(records)
        )
        self._kept = _latest_and_failed(
            _with_failure_reason(parsed_df, "records IS NULL"), "feed_key"
        )

    def lists(self) -> DataFrame:
        """Return the latest successful response for each key, with its ``records`` array."""
        return self._kept.where("problem IS NULL").select(
            "feed_key", "fetched_at", "response_id", "records"
        )

    def records(self, lists_df: DataFrame | None = None) -> DataFrame:
        """Explode ``lists_df``, which defaults to :meth:`lists`, into one row per record."""
        return _explode_records(
            self.lists() if lists_df is None else lists_df,
            self.fields,
            "feed_key",
            "response_id",
        )

    def quarantine(self) -> DataFrame:
        """Return the failed or unparseable responses, with the reason in ``problem``."""
        return self._kept.where("problem IS NOT NULL").drop("records")

    def failed_keys(self) -> DataFrame:
        """Return the keys that have no successful response."""
        return (
            self.quarantine()
            .select("feed_key")
            .distinct()
            .join(self.lists(), "feed_key", "left_anti")
        )


class PagedFeed(Feed):
    """The latest record count and pages for each dataset of a feed. Records are dropped if ``fields`` is empty."""

    def __init__(
        self,
        responses_df: DataFrame,
        fields: Sequence[Field] = (),
        page_size: int = PAGE_SIZE,
    ) -> None:
        self.fields = fields
        self.page_size = page_size
        schema = StructType().add(
            "result",
            build_string_schema(["count"]).add("results", _records_schema(fields)),
        )
        # page_no is 0 for a count request, and null for a request for neither the count nor a valid page.
        page_no_sql = f"""
            CASE WHEN page_limit = 1 THEN 0
                 WHEN page_limit = {page_size} AND page_offset >= 0 AND page_offset % {page_size} = 0
                 THEN try_cast(page_offset div {page_size} + 1 AS int)
            END"""
        parsed_df = (
            repartition_if_small(responses_df, "response_id")
            .withColumn("result", evaluate_once(parse_json("body", schema)["result"]))
            .withColumn("record_count", try_parse_text("result.count", "bigint"))
            .withColumn("records", reject_null_elements(F.col("result.results")))
            .withColumn("page_no", F.expr(page_no_sql))
        )
        validated_df = _with_failure_reason(
            parsed_df.drop("result"),
            "records IS NULL OR (record_count >= 0) IS NOT TRUE",
        )
        self._kept = _latest_and_failed(
            validated_df if fields else validated_df.drop("records"),
            "feed_key",
            "page_no",
        )

    def counts(self) -> DataFrame:
        """Return ``record_count`` and ``page_count`` for each dataset with a successful count response."""
        num_pages = page_count(F.col("record_count"), self.page_size).alias(
            "page_count"
        )
        return self._kept.where("problem IS NULL AND page_no = 0").select(
            "feed_key", "record_count", num_pages
        )

    def records(self) -> DataFrame:
        """Return the records of all pages within each dataset's page count."""
        return _explode_records(
            self._counted().where("page_no > 0"), self.fields, "feed_key", "page_no"
        )

    def serve(self, pages: Sequence[int]) -> DataFrame:
        """Return the records on the given pages of each dataset, clamping out-of-range page numbers."""
        pages_df = (
            self.counts()
            .where("page_count > 0")
            .withColumn("asked_page", F.explode(F.lit(sorted(set(pages)))))
            .withColumn(
                "page_no",
                clamp_page(F.col("asked_page"), F.col("page_count")).cast("int"),
            )
            .join(self._good(), ["feed_key", "page_no"])
        )
        return _explode_records(
            pages_df, self.fields, "feed_key", "asked_page", "page_no"
        )

    def coverage(self) -> DataFrame:
        """Return each dataset's ``record_count``, ``page_count``, ``pages_found`` and ``complete`` flag."""
        responses_df = self._kept.selectExpr(
            "feed_key", "response_id", "if(problem IS NULL, page_no, NULL) AS page_no"
        )
        return (
            lookup_join(
                responses_df, self.counts(), ["feed_key"], salt_by="response_id"
            )
            .groupBy("feed_key", "record_count", "page_count")
            .agg(F.expr("count_if(page_no BETWEEN 1 AND page_count) AS pages_found"))
            .withColumn("complete", F.expr("pages_found <=> page_count"))
        )

    def quarantine(self) -> DataFrame:
        """Return the failed or unparseable responses, with the reason in ``problem``."""
        return self._kept.where("problem IS NOT NULL").drop(
            "records", "record_count", "page_no"
        )

    def keys_without_count(self) -> DataFrame:
        return (
            self._kept.select("feed_key")
            .distinct()
            .join(self.counts(), "feed_key", "left_anti")
        )

    def missing_pages(self) -> DataFrame:
        """Return the page ranges (``first_page`` to ``last_page``) that have no successful response.

        Each gap is a single row, even if the reported count is implausibly large.
        """
        fetched_df = with_running_aggregates(
            self._counted().select("feed_key", "page_no", "page_count"),
            by=["feed_key"],
            order="page_no",
            slices=bit_slices("page_no", 16),
            following=next_value("page_no"),
        )
        gap_bounds = [
            "page_no + 1L AS first_page",
            "coalesce(following - 1, page_count) AS last_page",
        ]
        return fetched_df.selectExpr("feed_key", *gap_bounds).where(
            "first_page <= last_page"
        )

    def _good(self) -> DataFrame:
        return self._kept.where("problem IS NULL").drop("record_count")

    def _counted(self) -> DataFrame:
        """Return the successful count responses and the successful pages within each page count."""
        pages_df = lookup_join(
            self._good(), self.counts(), ["feed_key"], salt_by="page_no", how="inner"
        )
        return pages_df.where("page_no <= page_count")


def _records_schema(fields: Sequence[Field]) -> ArrayType:
    return ArrayType(build_string_schema(field.external for field in fields))


def _with_failure_reason(parsed_df: DataFrame, unreadable_condition: str) -> DataFrame:
    reason_sql = f"""
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status != 200 THEN 'http_error'
             WHEN {unreadable_condition} THEN 'unreadable_body'
        END"""
    return parsed_df.withColumn("problem", F.expr(reason_sql))


def _latest_and_failed(validated_df: DataFrame, *request_keys: str) -> DataFrame:
    """Materialize the latest successful response per ``request_keys``, and every failed response with its body.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles only one successful response
    per task.
    """
    failure_id = F.expr("if(problem IS NULL, NULL, response_id)")
    latest_first = Window.partitionBy(*request_keys, failure_id).orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    pruned_df = validated_df.withColumn(
        "body", F.expr("if(problem IS NULL, NULL, body)")
    )
    return materialize(
        pruned_df.withColumn("_age", F.row_number().over(latest_first))
        .where("_age = 1")
        .drop("_age")
    )


def _explode_records(
    df: DataFrame, fields: Sequence[Field], *keep_cols: str
) -> DataFrame:
    """Explode ``records`` into one row per element, with ``keep_cols``, a zero-based ``pos`` and the typed fields."""
    exploded_df = df.select(*keep_cols, F.posexplode("records").alias("pos", "record"))
    typed_cols = [
        try_parse_text(exploded_df["record"][field.external], field.type).alias(
            field.name
        )
        for field in fields
    ]
    return exploded_df.select(*keep_cols, "pos", *typed_cols)
