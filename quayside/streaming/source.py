"""Streaming sources for Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.runtime import estimated_bytes, shuffle_partition_count
from quayside.sources.filesystem import FileSystem
from quayside.sources.store import Store
from quayside.sources.tables import SCHEMAS, read_table, table_fingerprint, table_path

DEFAULT_BATCHES = 3
TARGET_STAGED_FILE_BYTES = 1 << 25


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_table_stream(
    data_dir: str, name: str, staging: Store, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Read an input table as a stream, splitting its backlog into ``num_batches`` batches, or more if it is large.

    A folder is streamed in place. The file source cannot monitor a single file or split one across batches, so a
    single-file table is first copied to ``staging`` in parts, preserving row order.
    """
    spark = staging.spark
    path = table_path(data_dir, name)
    if not FileSystem(spark, path).is_folder(path):
        path = _stage_table(
            read_table(spark, data_dir, name),
            table_fingerprint(spark, data_dir, name),
            staging,
            num_batches,
        )
    file_count = len(spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles())
    return read_parquet_stream(
        spark,
        path,
        SCHEMAS[name],
        min(max(1, file_count // num_batches), shuffle_partition_count(spark)),
    )


def _stage_table(
    df: DataFrame, fingerprint: str, staging: Store, num_parts: int
) -> str:
    """Stage ``df`` and return a glob pattern for the staged folders. If the source has changed, append its new rows."""
    pattern = f"{staging.path}/*/part_*"
    latest_commit = staging.latest()
    if latest_commit and latest_commit.has(made_from=fingerprint):
        return pattern
    with staging.commit(append=True, made_from=fingerprint) as commit:
        if latest_commit:
            commit.write(
                "part_0",
                df.exceptAll(staging.spark.read.schema(df.schema).parquet(pattern)),
            )
        else:
            # The file source orders files by modification time, so write the parts sequentially.
            rows_per_part = math.ceil(df.count() / num_parts)
            row_index = F.col("_metadata.row_index")
            files_per_part = math.ceil(
                estimated_bytes(df) / num_parts / TARGET_STAGED_FILE_BYTES
            )
            for part in range(num_parts):
                part_rows = df.where(
                    row_index.between(
                        part * rows_per_part, (part + 1) * rows_per_part - 1
                    )
                )
                commit.write(f"part_{part}", part_rows.coalesce(files_per_part))
    return pattern
