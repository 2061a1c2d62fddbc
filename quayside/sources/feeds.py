"""Parallel fetching of JSON feeds, with retries.

Each request is a row. Every attempt sends the requests that have not yet succeeded and stores the responses, so
rereading a feed never calls its source again. Failed attempts stay quarantined with their ``url`` and ``attempt``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.strings import decode_utf8, percent_encode
from quayside.operators.feeds import PAGE_SIZE, Feed, KeyedFeed, PagedFeed
from quayside.operators.ordering import explode_range
from quayside.runtime import materialize, task_slots
from quayside.schema import Field
from quayside.sources.http import HttpClient, Response

# Takes requests with a ``url`` column and an attempt number, and returns them with ``RESPONSE_COLUMNS`` added.
Transport = Callable[[DataFrame, int], DataFrame]

SomeFeed = TypeVar("SomeFeed", bound=Feed)

REQUEST_COLUMNS = ["feed_key", "page_offset", "page_limit"]
RESPONSE_COLUMNS = ["response_id", "fetched_at", "http_status", "body"]
DEFAULT_ATTEMPTS = 3


@dataclass(frozen=True)
class HttpTransport:
    """Fetches URLs on the executors, with exponential backoff between attempts."""

    fetch: Callable[[str], Response] = HttpClient(timeout_seconds=60, attempts=1)
    connections_per_task: int = 4
    pause_seconds: float = 2

    def __call__(self, requests: DataFrame, attempt: int) -> DataFrame:
        fetch = self.fetch
        max_connections = self.connections_per_task

        @F.arrow_udf("http_status int, content binary")
        def fetch_urls(urls: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(max_connections) as pool:
                responses = [
                    tuple(response) for response in pool.map(fetch, urls.to_pylist())
                ]
            return pa.array(
                responses,
                pa.struct({"http_status": pa.int32(), "content": pa.binary()}),
            )

        time.sleep(self.pause_seconds * (2 ** (attempt - 1) - 1))
        repartitioned = requests.repartition(task_slots(requests.sparkSession), "url")
        fetched = repartitioned.withColumn(
            "response", fetch_urls.asNondeterministic()("url")
        ).select(
            *requests.columns,
            F.xxhash64("url", F.lit(attempt), F.current_timestamp()).alias(
                "response_id"
            ),
            F.current_timestamp().alias("fetched_at"),
            "response.http_status",
            decode_utf8("response.content").alias("body"),
        )
        return materialize(fetched)


class ReplayTransport:
    """Replays ``responses``: the nth attempt for a URL gets its nth recorded response, or times out if none exists."""

    def __init__(
        self, responses: DataFrame, url_template: str, attempts: int = DEFAULT_ATTEMPTS
    ) -> None:
        attempt_no = F.row_number().over(
            Window.partitionBy("url").orderBy("fetched_at", "response_id")
        )
        with_urls = responses.select(
            _build_url(url_template).alias("url"), *RESPONSE_COLUMNS
        )
        self._turns = materialize(
            with_urls.withColumn("turn", attempt_no).where(F.col("turn") <= attempts)
        )

    def __call__(self, requests: DataFrame, attempt: int) -> DataFrame:
        return requests.join(
            self._turns.where(F.col("turn") == attempt).drop("turn"), "url", "left"
        )


def fetch_keyed_feed(
    keys: DataFrame,
    url_template: str,
    fields: Sequence[Field],
    attempts: int = DEFAULT_ATTEMPTS,
    transport: Transport = HttpTransport(),
) -> KeyedFeed:
    """Fetch the records for each distinct ``feed_key``, substituting it for ``{key}`` in the URL template."""
    requests = keys.selectExpr(
        "feed_key", "bigint(NULL) AS page_offset", "int(NULL) AS page_limit"
    ).distinct()
    return _fetch(
        requests, url_template, partial(KeyedFeed, fields=fields), attempts, transport
    )


def fetch_paged_feed(
    keys: DataFrame,
    url_template: str,
    fields: Sequence[Field],
    attempts: int = DEFAULT_ATTEMPTS,
    transport: Transport = HttpTransport(),
    page_size: int = PAGE_SIZE,
) -> PagedFeed:
    """Fetch each dataset's count, then all its pages. The URL template takes ``{key}``, ``{offset}`` and ``{limit}``."""
    make_feed = partial(PagedFeed, fields=fields, page_size=page_size)
    count_requests = keys.selectExpr(
        "feed_key", "0L AS page_offset", "1 AS page_limit"
    ).distinct()
    count_feed = _fetch(count_requests, url_template, make_feed, attempts, transport)
    pages = explode_range(
        count_feed.counts(), F.lit(0).cast("bigint"), F.col("page_count"), "page"
    )
    requests = pages.selectExpr(
        "feed_key", f"page * {page_size} AS page_offset", f"{page_size} AS page_limit"
    )
    return count_feed.followed_by(
        _fetch(requests, url_template, make_feed, attempts, transport)
    )


def _fetch(
    requests: DataFrame,
    url_template: str,
    make_feed: Callable[[DataFrame], SomeFeed],
    attempts: int,
    transport: Transport,
) -> SomeFeed:
    def send_requests(df: DataFrame, attempt: int) -> SomeFeed:
        return make_feed(
            transport(df.select(*REQUEST_COLUMNS, "url"), attempt).withColumn(
                "attempt", F.lit(attempt)
            )
        )

    feed = latest_feed = send_requests(
        requests.withColumn("url", _build_url(url_template)), 1
    )
    for attempt in range(2, attempts + 1):
        if latest_feed.quarantine().isEmpty():
            break
        latest_feed = send_requests(latest_feed.quarantine(), attempt)
        feed = feed.followed_by(latest_feed)
    return feed


def _build_url(template: str) -> Column:
    url = F.lit(template)
    params = {
        "offset": F.col("page_offset"),
        "limit": F.col("page_limit"),
        "key": percent_encode("feed_key"),
    }
    for name, value in params.items():
        url = F.replace(
            url, F.lit(f"{{{name}}}"), F.coalesce(value.cast("string"), F.lit(""))
        )
    return url
