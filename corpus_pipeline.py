"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables. All
stages except the last preserve the input columns, regardless of their names. Null text is treated as empty, text is
never truncated, and empty input produces empty output. Rows that share an id are dropped together, and rows with a
null id are never dropped or modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus, exclude_documents
from quayside.llm.decontamination import find_contamination
from quayside.llm.holdout import read_training_labels
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.quality import score_quality
from quayside.llm.repeated_bytes import remove_repeated_bytes
from quayside.llm.segmentation import encode
from quayside.llm.vocabulary import load_vocabulary
from quayside.runtime import scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return exclude_documents(
        docs,
        score_quality(docs, read_training_labels(spark, sf_dir)).where("predicted = 0"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return exclude_documents(docs, find_near_duplicates(docs).where("NOT kept"))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all long repeated substrings, and drop documents that become blank as a result."""
    # Avoid carrying the text twice: truncate it to an empty string in the passthrough struct, which preserves nulls.
    packed = docs.select(
        "doc_id",
        "text",
        F.struct("*").withField("text", F.substring("text", 1, 0)).alias("row"),
    )
    has_repeats = F.size("spans") > 0
    cleaned = remove_repeated_bytes(packed, carry="row").where(
        ~has_repeats | F.col("text").rlike(r"\S")
    )
    row = F.col("carried").withField("text", F.concat("carried.text", "text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(has_repeats, length).otherwise(F.col("carried.n_chars"))
        )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage from a benchmark item."""
    return exclude_documents(
        docs,
        find_contamination(docs, read_corpus(spark, sf_dir, "benchmark")).where(
            "n_hit > 0"
        ),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents as SentencePiece token ids."""
    return encode(docs, load_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
