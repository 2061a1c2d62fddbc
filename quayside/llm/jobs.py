"""Predefined jobs. Each applies one operator with default settings to a whole table and returns per-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.copied_passages import remove_copied_passages
from quayside.llm.corpus import read_corpus
from quayside.llm.decontamination import find_contamination
from quayside.llm.extraction import extract_main_text
from quayside.llm.holdout import is_held_out, read_training_labels
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.quality import score_quality
from quayside.llm.quality_rules import apply_quality_rules
from quayside.llm.repeated_bytes import remove_repeated_bytes
from quayside.llm.segmentation import encode
from quayside.llm.sharding import assign_hilbert_shards
from quayside.llm.vocabulary import load_vocabulary

# Size of the id, which each document stores in addition to its text.
_ID_BYTES = 8


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, and mark the smallest id in each group as kept."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels outside the holdout set, and score every document."""
    scored_df = score_quality(
        read_corpus(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered for data skipping by language, source or size."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + _ID_BYTES).alias("size")
    docs_df = read_corpus(spark, data_dir, "documents")
    metadata_df = docs_df.select(
        "doc_id", "lang", "source", size, F.crc32(text).alias("text_crc32")
    )
    sharded_df = assign_hilbert_shards(
        metadata_df,
        ["lang", "source", "size"],
        shards,
        ties=["text_crc32", "doc_id"],
        law="rows",
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
        "lang",
        "source",
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against length and repetition thresholds, and against the histograms for its language."""
    return apply_quality_rules(read_corpus(spark, data_dir, "documents"))


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, with a hash of the matched item ids."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>"))), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document into its best SentencePiece segmentations, and check that decoding round-trips."""
    encoded_df = encode(
        read_corpus(spark, data_dir, "documents"), load_vocabulary(model_path)
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


def report_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and report per-document counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def report_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and report word counts and a hash of the remaining text."""
    cleaned_df = remove_copied_passages(read_corpus(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
