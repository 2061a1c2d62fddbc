"""Jobs that ingest two JSON feeds: per-city cafe lists and paginated route stop datasets.

Jobs read the recorded responses table, or a ``responses`` DataFrame with the same schema.
:func:`fetch_live_feed` fetches from URLs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.feeds import Feed, KeyedFeed, PagedFeed
from quayside.operators.points import popup_label, to_points
from quayside.runtime import run_concurrently, create_local_dataframe
from quayside.schema import Field
from quayside.sources.feeds import (
    DEFAULT_ATTEMPTS,
    HttpTransport,
    ReplayTransport,
    Transport,
    fetch_keyed_feed,
    fetch_paged_feed,
)
from quayside.sources.store import Store, Upsert
from quayside.sources.tables import read_table

# Record schemas for the two feeds.
CAFE_FIELDS = tuple(
    Field(name, name, "string")
    for name in (
        "id",
        "city",
        "name",
        "address",
        "url",
        "socket",
        "latitude",
        "longitude",
    )
)
STOP_FIELDS = (
    Field("stop_id", "stop_id", "bigint"),
    *(
        Field(name, name, "string")
        for name in ("district", "route", "arrives", "latitude", "longitude")
    ),
)

# URL template for replaying recorded responses when a feed has no URL configured.
RECORDED_URL = "recorded:{key}?offset={offset}&limit={limit}"


def fetch_live_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cafe_url: str | None = None,
    route_url: str | None = None,
    cities: Sequence[str] | None = None,
    route_keys: Sequence[str] | None = None,
    cafe_fields: Sequence[Field] = CAFE_FIELDS,
    stop_fields: Sequence[Field] = STOP_FIELDS,
    attempts: int = DEFAULT_ATTEMPTS,
    transport: Transport = HttpTransport(),
) -> DataFrame:
    """Fetch both feeds with retries, write their records, and return the outcome of each request.

    ``cafe_url`` is a template with a ``{key}`` placeholder; ``route_url`` also takes ``{offset}`` and ``{limit}``.
    A feed with no URL replays its recorded responses, and keys default to the recorded keys. Reruns do not create
    duplicates: a single commit overwrites the ``cafes``, ``routes``, ``failed_attempts``, ``failed_requests`` and
    ``requests`` tables.
    """

    def fetch(
        name: str,
        fetch_fn: Callable,
        url: str | None,
        keys: Sequence[str] | None,
        fields: Sequence[Field],
    ) -> Feed:
        read_recorded = partial(_read_responses, spark, data_dir, name, None)
        key_rows = [{"feed_key": key} for key in keys or ()]
        keys_df = (
            read_recorded()
            if keys is None
            else create_local_dataframe(spark, key_rows, "feed_key string")
        )
        if url is None:
            return fetch_fn(
                keys_df,
                RECORDED_URL,
                fields,
                attempts,
                ReplayTransport(read_recorded(), RECORDED_URL, attempts),
            )
        return fetch_fn(keys_df, url, fields, attempts, transport)

    fetch_cafes = partial(
        fetch, "cafes", fetch_keyed_feed, cafe_url, cities, cafe_fields
    )
    fetch_routes = partial(
        fetch, "routes", fetch_paged_feed, route_url, route_keys, stop_fields
    )
    cafes, routes = run_concurrently(spark, [fetch_cafes, fetch_routes])

    def union_feeds(cafes_df: DataFrame, routes_df: DataFrame) -> DataFrame:
        return cafes_df.selectExpr("'cafes' AS feed", "*").unionByName(
            routes_df.selectExpr("'routes' AS feed", "*")
        )

    with Store(spark, out_dir).commit() as commit:
        commit.write_all(
            cafes=cafes.records(),
            routes=routes.records(),
            failed_attempts=union_feeds(cafes.quarantine(), routes.quarantine()),
            requests=union_feeds(cafes.requests(), routes.requests()),
        )
        failed_requests = commit.read("requests").where("response_id IS NULL")
        commit.write(
            "failed_requests", failed_requests.drop("response_id", "record_ids")
        )
    return commit.read("requests")


def ingest_cafe_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Write the cafes from each city's latest valid response and quarantine failed responses."""
    feed = KeyedFeed(_read_responses(spark, data_dir, "cafes", responses), CAFE_FIELDS)
    store = Store(spark, out_dir)
    store.replace(
        records=feed.records(),
        quarantine=feed.quarantine(),
        failed_keys=feed.failed_keys(),
    )
    return store.read("records")


def cafe_map_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Upsert the current cafes as map points with popup labels, quarantining rows without valid coordinates.

    Points are replaced per city. Cities without a valid response keep their existing points.
    """
    feed = KeyedFeed(_read_responses(spark, data_dir, "cafes", responses), CAFE_FIELDS)
    valid_points, invalid_points = to_points(feed.records())
    points = valid_points.drop("response_id", "socket").withColumn(
        "label", popup_label()
    )
    cities = feed.lists().select("feed_key")
    store = Store(spark, out_dir)
    with store.commit(append=True) as commit:
        commit.write_all(
            points=Upsert(points, cities), quarantine=Upsert(invalid_points, cities)
        )
    return store.read("points")


def ingest_route_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    responses: DataFrame | None = None,
    fields: Sequence[Field] = STOP_FIELDS,
) -> DataFrame:
    """Write the records from all pages of each dataset, plus reports of failed responses and missing data."""
    feed = PagedFeed(_read_responses(spark, data_dir, "routes", responses), fields)
    commit = Store(spark, out_dir).replace(
        records=feed.records(),
        quarantine=feed.quarantine(),
        missing_pages=feed.missing_pages(),
        keys_without_count=feed.keys_without_count(),
    )
    return commit.read("records")


def route_feed_counts(
    spark: SparkSession, data_dir: str, responses: DataFrame | None = None
) -> DataFrame:
    """Report each dataset's record and page counts, and whether all of its pages were fetched."""
    return PagedFeed(_read_responses(spark, data_dir, "routes", responses)).coverage()


def route_feed_clamped_page(
    spark: SparkSession,
    data_dir: str,
    pages: Sequence[int] = (0, 2, 99),
    responses: DataFrame | None = None,
) -> DataFrame:
    """Return the requested pages of each dataset, clamping page numbers to the valid range."""
    return PagedFeed(
        _read_responses(spark, data_dir, "routes", responses), STOP_FIELDS
    ).serve(pages)


def _read_responses(
    spark: SparkSession, data_dir: str, feed: str, given: DataFrame | None
) -> DataFrame:
    return (
        read_table(spark, data_dir, "feed_responses").where(F.col("feed") == feed)
        if given is None
        else given
    )
