"""Atomic commits on plain Parquet and JSON folders.

A job writes its tables into a new numbered folder and then adds a marker file. Readers see only folders that have the
marker, so a failed or interrupted job leaves the previous snapshot readable. Nothing is overwritten or deleted, and a
store supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.joins import lookup_join
from quayside.runtime import PARQUET_OPTIONS, run_concurrently, new_scratch_path
from quayside.sources.filesystem import FileSystem
from quayside.sources.json_files import write_json_records

COMMIT_MARKER = "_COMMIT.json"


class Upsert(NamedTuple):
    """A write that replaces all rows for ``keys`` (a single-column table) with ``rows``. Other keys are unchanged."""

    rows: DataFrame
    keys: DataFrame


@dataclass
class Commit:
    """A folder of tables that are published atomically, with free-form metadata in ``notes``."""

    spark: SparkSession
    path: str
    number: int
    appends: bool = False
    notes: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, **notes: Any) -> bool:
        return all(self.notes.get(name) == value for name, value in notes.items())

    def read(self, name: str) -> DataFrame:
        return _read([self], name)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        if file_format == "json":
            write_json_records(df, self.folder(name))
        else:
            df.write.format(file_format).options(**PARQUET_OPTIONS).save(
                self.folder(name)
            )
        self.tables[name] = {"format": file_format, "schema": df.schema.jsonValue()}
        return self.read(name)

    def write_all(self, **tables: DataFrame | Upsert) -> None:
        """Write independent Parquet tables concurrently."""
        upserts = {
            name: table for name, table in tables.items() if isinstance(table, Upsert)
        }
        for name, (rows, keys) in upserts.items():
            tables[name] = rows.withColumn("_commit", F.lit(self.number))
            tables[f"{name}_keys"] = keys.withColumn("_commit", F.lit(self.number))
        run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        for name, upsert in upserts.items():
            (self.tables[name]["key"],) = upsert.keys.columns


class Store:
    """A folder of commits. ``path`` defaults to a new folder under the session's shared scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (path or new_scratch_path(spark, "output")).rstrip("/")
        self.files = FileSystem(spark, self.path)
        self._finished: dict[int, Commit] = {}

    def child(self, name: str) -> Store:
        """Return an independent store in a subfolder, for multi-stage jobs."""
        return Store(self.spark, f"{self.path}/{name}")

    def folder(self, number: int) -> str:
        return f"{self.path}/{number:08d}"

    def attempts(self) -> list[int]:
        """Return the numbers of all commits, including incomplete ones, newest first."""
        return sorted(
            (int(name) for name in self.files.names_in(self.path) if name.isdecimal()),
            reverse=True,
        )

    def commits(self) -> Iterator[Commit]:
        """Yield the completed commits, newest first."""
        for number in self.attempts():
            marker = f"{self.folder(number)}/{COMMIT_MARKER}"
            if number not in self._finished and self.files.exists(marker):
                self._finished[number] = Commit(
                    self.spark,
                    self.folder(number),
                    number,
                    **self.files.read_json(marker),
                )
            if number in self._finished:
                yield self._finished[number]

    def latest(self) -> Commit | None:
        return next(self.commits(), None)

    def made_with(self, **notes: Any) -> Commit | None:
        """Return the current snapshot's base commit if it matches ``notes``, such as an input fingerprint."""
        return next(
            (commit for commit in self.current()[-1:] if commit.has(**notes)), None
        )

    @contextmanager
    def commit(self, *, append: bool = False, **notes: Any) -> Iterator[Commit]:
        """Begin a commit that replaces or appends to the store's contents. It is published if the block succeeds."""
        number = max(self.attempts(), default=0) + 1
        commit = Commit(self.spark, self.folder(number), number, append, notes)
        self.files.make_folder(commit.path)
        yield commit
        manifest = {
            "appends": commit.appends,
            "notes": commit.notes,
            "tables": commit.tables,
        }
        self.files.create_json(commit.folder(COMMIT_MARKER), manifest)

    def replace(self, **tables: DataFrame) -> Commit:
        """Replace the store's entire contents with the given Parquet tables."""
        with self.commit() as commit:
            commit.write_all(**tables)
        return commit

    def find(self, name: str) -> DataFrame | None:
        """Return a table's current snapshot, or None if it does not exist. Later commits do not affect the result."""
        commits = [commit for commit in self.current() if name in commit.tables]
        if not commits:
            return None
        df = _read(commits, name)
        upsert_commits = [
            commit for commit in commits[:-1] if "key" in commit.tables[name]
        ]
        if not upsert_commits:
            return df.drop("_commit")
        key = upsert_commits[0].tables[name]["key"]
        latest_upserts = (
            _read(upsert_commits, f"{name}_keys")
            .groupBy(key)
            .agg(F.max("_commit").alias("_replaced"))
        )
        joined = lookup_join(df, latest_upserts, [key], salt_by=F.struct(*df.columns))
        current_rows = joined.where("_replaced IS NULL OR _commit >= _replaced")
        return current_rows.select(*df.drop("_commit").columns)

    def read(self, name: str) -> DataFrame:
        """Like :meth:`find`, but raise ``FileNotFoundError`` if the table does not exist."""
        df = self.find(name)
        if df is None:
            raise FileNotFoundError(
                f"No table '{name}' has been committed to {self.path}."
            )
        return df

    def compact(self) -> None:
        """Rewrite the current snapshot as a single commit, after which all older folders may be expired."""
        commits = self.current()
        if len(commits) < 2:
            return
        tables = {
            name: table
            for commit in reversed(commits)
            for name, table in commit.tables.items()
        }
        key_tables = {
            f"{name}_keys" for name, table in tables.items() if "key" in table
        }
        with self.commit(**commits[-1].notes | commits[0].notes) as commit:
            for name in tables.keys() - key_tables:
                commit.write(name, self.read(name), tables[name]["format"])

    def current(self) -> list[Commit]:
        """Return the commits that make up the current snapshot, newest first."""
        snapshot_commits = []
        for commit in self.commits():
            snapshot_commits.append(commit)
            if not commit.appends:
                break
        return snapshot_commits


def _read(commits: list[Commit], name: str) -> DataFrame:
    metadata = commits[0].tables[name]
    reader = (
        commits[0]
        .spark.read.schema(StructType.fromJson(metadata["schema"]))
        .format(metadata["format"])
    )
    return reader.load([commit.folder(name) for commit in commits])
