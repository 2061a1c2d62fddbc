"""Pagination of a table in key order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import ceil_divide, integer_divide
from quayside.operators.ordering import (
    group_total,
    rows_before,
    with_running_aggregates,
)

DEFAULT_PER_PAGE = 20

# Pages that end within this many rows use a per-partition top-k instead of numbering the whole table.
SHALLOW_PAGE_MAX_ROWS = 10_000


def page_count(total: Column, per_page: Column | int) -> Column:
    """Return the number of pages for ``total`` rows, or null if the page size is below 1."""
    return F.when(F.lit(per_page) >= 1, ceil_divide(total, per_page))


def clamp_page(page: Column, num_pages: Column) -> Column:
    """Clamp an out-of-range page number to the first or last page."""
    return F.greatest(F.lit(1), F.least(page, num_pages))


def count_pages(df: DataFrame, per_page: int = DEFAULT_PER_PAGE) -> DataFrame:
    """Return a single row with the table's ``total`` row count and ``page_count``."""
    _check_page_size(per_page)
    return df.agg(F.count("*").alias("total")).withColumn(
        "page_count", page_count(F.col("total"), per_page)
    )


def with_page_numbers(
    df: DataFrame, key: str, per_page: int = DEFAULT_PER_PAGE
) -> DataFrame:
    """Add each row's ``page_no``, its ``pos`` on the page, and the table's ``total`` and ``page_count``."""
    _check_page_size(per_page)
    numbered = with_running_aggregates(
        df, order=key, earlier=rows_before(), total=group_total(F.lit(1))
    )
    row_index = F.col("earlier")
    return numbered.select(
        *df.columns,
        (integer_divide(row_index, per_page) + 1).alias("page_no"),
        (row_index % per_page + 1).cast("int").alias("pos"),
        "total",
        page_count(F.col("total"), per_page).alias("page_count"),
    )


def paginate(
    df: DataFrame,
    key: str,
    page: int = 1,
    per_page: int = DEFAULT_PER_PAGE,
    clamp: bool = False,
) -> DataFrame:
    """Return one page of :func:`with_page_numbers`. A page past the end is empty, or the last page with ``clamp``."""
    [(total, num_pages)] = count_pages(df, per_page).collect()
    page = max(1, min(page, num_pages) if clamp else page)
    candidates = (
        df.orderBy(key).limit(page * per_page)
        if page * per_page <= SHALLOW_PAGE_MAX_ROWS
        else df
    )
    totals = {
        "total": F.lit(total).cast("bigint"),
        "page_count": F.lit(num_pages).cast("bigint"),
    }
    return (
        with_page_numbers(candidates, key, per_page)
        .where(F.col("page_no") == page)
        .withColumns(totals)
    )


def _check_page_size(per_page: int) -> None:
    if per_page < 1:
        raise ValueError(f"per_page must be at least 1, not {per_page}.")
