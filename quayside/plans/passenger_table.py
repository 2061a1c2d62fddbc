"""Table schema, prediction input fields and source readers shared by the passenger jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.changes import parse_changes
from quayside.operators.stored_table import StoredTable
from quayside.runtime import materialize
from quayside.schema import Field, TableSpec
from quayside.sources.store import Store
from quayside.sources.tables import read_table

KEY = "passenger_id"

# The passenger table's schema and constraints.
PASSENGERS = TableSpec(
    key=Field(KEY, "PassengerId", "bigint"),
    values=(
        Field("survived", "Survived", "int", required=True, allowed=(0, 1)),
        Field("pclass", "Pclass", "int", required=True, allowed=(1, 2, 3)),
        Field("name", "Name", "string", required=True, max_length=100),
        Field("sex", "Sex", "string", required=True, allowed=("male", "female")),
        Field("age", "Age", "double", minimum=0, maximum=120),
        Field("sibsp", "SibSp", "int", required=True, default=0, minimum=0),
        Field("parch", "Parch", "int", required=True, default=0, minimum=0),
        Field("ticket", "Ticket", "string", required=True, max_length=30),
        Field("fare", "Fare", "double", required=True, default=0, minimum=0),
        Field("cabin", "Cabin", "string", max_length=30),
        Field("embarked", "Embarked", "string", allowed=("C", "Q", "S")),
    ),
)

# The seven model inputs. Single requests must include the required fields; ranges and categories are not validated.
PREDICTION_FIELDS = (
    Field("pclass", "Pclass", "int", required=True),
    Field("sex", "Sex", "string", required=True),
    Field("age", "Age", "double"),
    Field("sibsp", "SibSp", "int", default=0),
    Field("parch", "Parch", "int", default=0),
    Field("fare", "Fare", "double"),
    Field("embarked", "Embarked", "string"),
)


def read_passengers(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Read the passenger table written to ``table_dir`` by another job, or the input table if it is not set."""
    if table_dir:
        return StoredTable(Store(spark, table_dir), PASSENGERS).rows()
    return read_table(spark, data_dir, "passengers")


def read_csv_texts(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the CSV files of the given kind: ``manifest`` for loading or ``upload`` for scoring."""
    return read_table(spark, data_dir, "csv_files").where(F.col("kind") == kind)


def read_requests(
    spark: SparkSession, data_dir: str, ops: tuple[str, ...], *columns: str
) -> DataFrame:
    """Read ``seq`` and ``columns`` of the requests for the given operations, deduplicating redelivered requests."""
    return (
        read_table(spark, data_dir, "api_requests")
        .where(F.col("op").isin(*ops))
        .select("seq", *columns)
        .distinct()
    )


def read_changes(spark: SparkSession, data_dir: str, ops: tuple[str, ...]) -> DataFrame:
    """Read, parse and validate the change requests for the given operations."""
    return materialize(
        parse_changes(
            read_requests(spark, data_dir, ops, "op", KEY, "body"), PASSENGERS
        )
    )
