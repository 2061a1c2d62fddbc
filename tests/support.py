"""Test helpers for reading, writing and comparing tables."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from quayside.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}

# Disable automatic broadcast joins so that small tables use the same join strategies as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_rows(path, table_name, rows):
    """Write dicts as one Parquet file with the schema of the named input table."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns})
        ),
        path,
    )


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        write_rows(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_strict_json(text, **options):
    """Parse a complete JSON document, returning None if it is invalid."""
    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text or "",
            parse_constant=int,
            **options,
        )
    except ValueError:
        return None


def parse_json_objects(text):
    """Parse a JSON array containing only objects, returning None for any other input."""
    value = parse_strict_json(text)
    return (
        value
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql)).to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or lists of dicts are equal, ignoring row order.

    Column order must match. Floats are compared within ``tolerance``.
    """
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert _close(
            left, right, tolerance
        ), f"{str(left)[:1500]}\n!=\n{str(right)[:1500]}"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, (float, list)) and value is not None
    ]
    return exact_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _close(left, right, tolerance):
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _close(
            list(left.values()), list(right.values()), tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
