"""CSV parsing that resolves columns by header name separately for each file.

Spark's CSV reader assumes one header per folder and cannot number records, but uploaded files vary in column order and
every validation error needs a record number. Files are therefore parsed with regular expressions in the JVM. Large
files are read line by line in parallel and split into chunks that each repeat the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.arrays import collect_list_ordered
from quayside.functions.binding import evaluate_once, without_codegen
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import (
    RunningAggregate,
    last_non_null_before,
    sum_before,
    with_running_aggregates,
)
from quayside.runtime import (
    leaves_cores_idle,
    materialize,
    create_local_dataframe,
    task_slots,
)
from quayside.schema import Field
from quayside.sources.files import Listing
from quayside.sources.filesystem import FileSystem

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Field values that are parsed as null.
NULL_VALUES = ("", "NA", "N/A", "NaN", "null", "NULL")

# Records from files above this size are repartitioned for parsing; smaller files are parsed without a shuffle.
LARGE_FILE_BYTES = 1 << 20

# When reading a folder, files up to this size are read whole. Larger ones are split into chunks of PART_RECORDS records.
WHOLE_FILE_BYTES = 1 << 24
PART_RECORDS = 4096

# Defaults for columns that whole, valid files may omit: the chunk's record offset and the invalid UTF-8 flag.
_WHOLE_FILE_DEFAULTS = {"records_before": 0, "is_damaged": False}

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED = r'(?:[^"]++|"")*+'
_RECORD = (
    rf'(?!\r?\n|\z)(?:"{_QUOTED}"?+)?+(?:[^"\r\n]++|(?<=,)"{_QUOTED}"?+|"|\r(?!\n))*+'
)
_FIELD = r'(?:"[^"]*+"?+)*+[^,]*+'

# Match a line that ends outside quotes: one pattern for lines starting outside quotes, one for lines starting inside.
_CLOSED_FIELDS = rf'(?:[^"]++|(?<=,)"{_QUOTED}"|(?<!,)")*+\z'
_ENDS_CLOSED = (
    rf'\A(?:"{_QUOTED}"|(?!")){_CLOSED_FIELDS}',
    rf'\A{_QUOTED}"{_CLOSED_FIELDS}',
)

# An unterminated quoted field consumes the rest of the file, so only the last of the ``cells`` needs checking.
_ALL_CLOSED = rf"""element_at(cells, -1) NOT RLIKE r'\A"{_QUOTED}\z'"""

# Unquote a ``cell``. Regular expressions are only needed for cells with embedded quotes.
_UNQUOTED_CELL = rf"""
    CASE WHEN NOT startswith(cell, '"') THEN cell
         WHEN locate('"', cell, 2) = length(cell) THEN btrim(cell, '"')
         ELSE replace(regexp_extract(cell, r'\A"({_QUOTED})"'), '""', '"')
              || regexp_replace(cell, r'\A"{_QUOTED}"', '')
    END"""


def as_csv_texts(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return ``file_id`` and ``csv_text`` from a folder of ``*.csv`` files or a DataFrame of their contents.

    If a file is not valid UTF-8, all of its records are treated as malformed, since its names cannot be recovered.
    """
    if not isinstance(source, str):
        return source.select("file_id", "csv_text")
    if not FileSystem(spark, source).exists(source):
        return create_local_dataframe(spark, [], "file_id bigint, csv_text string")
    listing = Listing(spark, source, "*.csv")
    csv_texts = listing.contents(WHOLE_FILE_BYTES).selectExpr(
        "file_id",
        "make_valid_utf8(string(content)) AS csv_text",
        "0 AS records_before",
        "NOT is_valid_utf8(string(content)) AS is_damaged",
    )
    return (
        csv_texts.unionByName(_split_large_files(listing))
        if listing.has_larger_than(WHOLE_FILE_BYTES)
        else csv_texts
    )


def file_headers(csv_texts: DataFrame) -> DataFrame:
    """Return one row per file with its ``file_id`` and ``header``."""
    return (
        split_files(csv_texts).where("records_before = 0").select("file_id", "header")
    )


def split_files(csv_texts: DataFrame) -> DataFrame:
    """Return one row per CSV text with its ``file_id``, ``header`` names (null if absent) and unparsed ``records``."""
    defaults = {
        name: F.lit(value)
        for name, value in _WHOLE_FILE_DEFAULTS.items()
        if name not in csv_texts.columns
    }
    csv_texts = csv_texts.withColumns(defaults)
    text = F.expr(
        f"if(startswith(csv_text, '{BYTE_ORDER_MARK}'), substring(csv_text, 2), csv_text)"
    )
    header = F.expr(
        f"CASE WHEN {_ALL_CLOSED} THEN transform(cells, cell -> {_UNQUOTED_CELL}) END"
    )
    records = F.slice(
        F.regexp_extract_all(text, F.lit(_RECORD), 0), 2, F.octet_length("csv_text")
    )
    raw_headers = csv_texts.withColumn(
        "cells", evaluate_once(_raw_fields(F.regexp_substr(text, F.lit(_RECORD))))
    )
    return raw_headers.select(
        "file_id",
        *_WHOLE_FILE_DEFAULTS,
        header.alias("header"),
        records.alias("records"),
    )


def missing_columns(fields: Sequence[Field]) -> Column:
    """Return the external names of the ``fields`` missing from a file's ``header``, in order."""
    return F.array_except(
        F.lit([field.external for field in fields]), F.coalesce("header", F.array())
    )


def read_records(
    csv_texts: DataFrame, fields: Sequence[Field], *, defaults: bool = False
) -> DataFrame:
    """Return one row per record: ``file_id``, ``record_no``, ``malformed`` and each field as text (null if missing).

    ``header`` and ``cells`` hold the full record, including unknown columns. With ``defaults``, columns absent from a
    file are filled with the field's default; missing values in existing columns stay null.
    """
    unquoted = f"transform(cells, cell -> {_UNQUOTED_CELL})"
    values = f"transform({unquoted}, text -> if(text IN {NULL_VALUES}, NULL, text))"
    is_well_formed = f"NOT is_damaged AND size(cells) <= size(header) AND {_ALL_CLOSED}"
    parsed = (
        _explode_lines(csv_texts, fields)
        .withColumn("cells", evaluate_once(_raw_fields(F.col("line"))))
        .withColumn(
            "cells", evaluate_once(F.expr(f"if({is_well_formed}, {values}, NULL)"))
        )
    )

    def extract_field(index: int, field: Field) -> Column:
        text = F.expr(f"get(cells, places[{index}])")
        if defaults and field.default is not None:
            text = F.when(
                F.expr(f"places[{index}] < 0 AND cells IS NOT NULL"), str(field.default)
            ).otherwise(text)
        return text.alias(field.name)

    return parsed.select(
        "file_id",
        F.expr("records_before + place + 1 AS record_no"),
        F.expr("cells IS NULL AS malformed"),
        *[extract_field(index, field) for index, field in enumerate(fields)],
        "header",
        "cells",
    )


def read_large_csv(
    spark: SparkSession, path: str, fields: Sequence[Field], *, multiline: bool = False
) -> DataFrame:
    """Read the available ``fields`` as strings from files sharing one layout, using Spark's splittable CSV reader.

    ``multiline`` allows line breaks inside quoted fields, but limits parallelism to one task per file.
    """
    raw = spark.read.csv(
        path, header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
    columns = {
        field.name: raw[field.external]
        for field in fields
        if field.external in raw.columns
    }
    return raw.select(
        *[
            F.when(~column.isin(*NULL_VALUES), column).alias(name)
            for name, column in columns.items()
        ]
    )


def _split_large_files(listing: Listing) -> DataFrame:
    """Read the lines of large files in parallel and group them into chunks without splitting quoted fields.

    Each line sets, preserves or toggles the quote state. The state at the start of a line therefore follows from the
    last line that set it and the number of toggles since, both of which are computed as running aggregates.
    """
    scan = (
        listing.reader()
        .text(listing.folder, lineSep="\n")
        .where(F.col("_metadata.file_size") > WHOLE_FILE_BYTES)
    )
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    ).alias("place")
    lines = materialize(
        scan.select(listing.name_of("_metadata.file_path"), position, "value")
    )

    def accumulate(df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        def slice_by_block(rows: DataFrame) -> DataFrame:
            return rows.withColumn("_slice", F.col("place.file_block_start"))

        return materialize(
            with_running_aggregates(
                df, by=["file_name"], order="place", slices=slice_by_block, **aggs
            )
        )

    has_invalid_utf8 = F.expr("NOT every(is_valid_utf8(value)) AS is_damaged")
    files = lines.groupBy("file_name").agg(
        F.min("place").alias("top"), has_invalid_utf8
    )
    files = materialize(files.join(listing.names, "file_name"))
    line = f"make_valid_utf8(if(place = top AND startswith(value, '{BYTE_ORDER_MARK}'), substring(value, 2), value))"
    lines = lookup_join(lines, files, ["file_name"], salt_by="place")
    lines = lines.selectExpr("file_name", "place", f"{line} AS line")
    opens_quote, stays_quoted = (
        ~F.col("line").rlike(pattern) for pattern in _ENDS_CLOSED
    )
    flagged = materialize(
        lines.withColumns({"opens": opens_quote, "stays_open": stays_quoted})
    )
    toggles = accumulate(
        flagged, flips=sum_before(F.expr("int(opens AND NOT stays_open)"))
    )
    states = accumulate(
        toggles,
        decided=last_non_null_before(
            F.expr("if(opens = stays_open, flips + int(opens), NULL)")
        ),
    )
    is_start = F.expr(
        r"int((flips + zeroifnull(decided)) % 2 = 0 AND line NOT IN ('', '\r'))"
    )
    numbered = accumulate(states, begun=sum_before(is_start)).withColumn(
        "record_no", F.col("begun") + is_start - 1
    )

    # The header is record 0. It goes into chunk -1 along with any leading blank lines.
    chunk_id = F.expr(f"greatest(floor((record_no - 1) / {PART_RECORDS}), -1) AS part")
    text = F.concat_ws("", collect_list_ordered(F.concat("line", F.lit("\n")), "place"))
    chunks = materialize(
        numbered.groupBy("file_name", chunk_id).agg(text.alias("text"))
    )
    headers = materialize(
        chunks.where("part < 0")
        .selectExpr("file_name", "text AS head")
        .join(files, "file_name")
    )
    data_chunks = chunks.where("part >= 0")
    with_headers = lookup_join(data_chunks, headers, ["file_name"], salt_by="part")
    header_only = headers.join(data_chunks.where("part = 0"), "file_name", "left_anti")
    with_headers = with_headers.unionByName(header_only, allowMissingColumns=True)
    record_offset = f"int(zeroifnull(part) * {PART_RECORDS}) AS records_before"
    return with_headers.selectExpr(
        "file_id", "concat_ws('', head, text) AS csv_text", record_offset, "is_damaged"
    )


def _explode_lines(csv_texts: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each unparsed ``line`` with its index (``place``) and the field indices in ``header`` (``places``)."""
    names = F.lit([field.external for field in fields])
    indices = F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    ).alias("places")

    def explode_records(df: DataFrame) -> DataFrame:
        lines = F.posexplode(without_codegen("records")).alias("place", "line")
        return (
            split_files(df)
            .select("*", indices)
            .select("file_id", *_WHOLE_FILE_DEFAULTS, "header", "places", lines)
        )

    if leaves_cores_idle(csv_texts):
        return explode_records(csv_texts).repartition(
            task_slots(csv_texts.sparkSession), "file_id", "place"
        )
    is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
    repartitioned = explode_records(csv_texts.where(is_large)).repartition(
        "file_id", "place"
    )
    return explode_records(csv_texts.where(~is_large)).unionByName(repartitioned)


def _raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"))
