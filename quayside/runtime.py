"""Spark session setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.filesystem import FileSystem

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Readers decode thousands of rows per batch, up to a row group. Small row groups limit memory use for very wide rows.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.max": "200",
}

_EARLY_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "block_folder", default=None
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("quayside").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quayside-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long as the process.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_folder().name


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@cache
def _scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create an application-scoped scratch folder that is removed when the application exits."""
    return FileSystem(spark, parent).make_temporary_folder(parent)


def _current_folder(spark: SparkSession) -> str:
    return _scoped_scratch_folder.get() or _scratch_folder(spark, shared_folder(spark))


def _copy_into(folder: str, df: DataFrame, spark: SparkSession) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back (using ``spark``, if given).

    The copy survives executor loss, allows column pruning downstream, and gives Catalyst an accurate size for
    broadcast join decisions. It is removed when the enclosing :func:`scratch` block exits or, outside of one, when
    the application exits.
    """
    spark = spark or df.sparkSession
    return _copy_into(_current_folder(spark), df, spark)


@contextmanager
def scratch(
    spark: SparkSession, free_shuffles: bool = True
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove data materialized in the block on exit. Yields a function that copies a result to the outer scope.

    With ``free_shuffles``, shuffle files are deleted as soon as each step finishes rather than at Spark's next garbage
    collection. This setting applies to the whole session for the duration of the block.
    """
    outer_folder = _current_folder(spark)
    conf = _EARLY_SHUFFLE_CLEANUP if free_shuffles else {}
    with FileSystem(spark, outer_folder).passing_folder(
        outer_folder
    ) as folder, session_settings(spark, conf):
        token = _scoped_scratch_folder.set(folder)
        try:
            yield lambda result: _copy_into(outer_folder, result, spark)
        finally:
            _scoped_scratch_folder.reset(token)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for an iterative computation and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, with a minimum of one per task slot."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for ``df``, based on its input files. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _sql_settings(df).autoBroadcastJoinThreshold()


def leaves_cores_idle(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are both too few and too small to fill every task slot."""
    slots = task_slots(df.sparkSession)
    return (
        estimated_bytes(df) < slots * _sql_settings(df).filesMaxPartitionBytes()
        and len(df.inputFiles()) < slots
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores for expensive per-row work. Large inputs need no shuffle."""
    if df.isStreaming or not leaves_cores_idle(df):
        return df
    # Hash the keys, or Spark would reuse an earlier shuffle on them that may have been coalesced to one partition.
    return df.repartition(task_slots(df.sparkSession), F.xxhash64(*keys))


def coalesce_by_size(df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Coalesce to a multiple of the task slots, targeting up to ``bytes_per_task`` per partition. Does not shuffle."""
    slots = task_slots(df.sparkSession)
    num_waves = estimated_bytes(df) // (slots * bytes_per_task) + 1
    # A table of unknown size gets a very large estimate, so its partitioning is unchanged.
    return df.coalesce(min(num_waves * slots, (1 << 31) - 1))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], limit: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted statistics or a report."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def _sql_settings(df: DataFrame) -> Any:
    """Return the session's JVM ``SQLConf``, in which sizes such as ``10MB`` are already parsed."""
    return df.sparkSession._jsparkSession.sessionState().conf()
