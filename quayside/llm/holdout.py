"""Train/holdout split for the quality labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus


def is_held_out() -> Column:
    """Flag a deterministic 20% of document ids, whose labels are reserved for evaluating the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").where(~is_held_out())
