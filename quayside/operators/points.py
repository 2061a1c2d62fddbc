"""Conversion of feed records to map points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import try_parse_text
from quayside.functions.strings import escape_html


def to_points(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records with a valid ``latitude`` and ``longitude`` (parsed as doubles), and the invalid records.

    Swapped coordinates are not corrected, since they cannot be detected reliably.
    """
    latitude = try_parse_text("latitude", "double")
    longitude = try_parse_text("longitude", "double")
    is_valid = F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )
    return records.where(is_valid).withColumns(
        {"latitude": latitude, "longitude": longitude}
    ), records.where(~is_valid)


def popup_label(name: str = "name", url: str = "url", html: bool = False) -> Column:
    """Format a point's name and URL, if present, on separate lines. ``html`` escapes them, as feeds are untrusted."""
    parts = [
        F.nullif(escape_html(part) if html else part, F.lit("")) for part in (name, url)
    ]
    return F.concat_ws("<br>" if html else "\n", *parts)
