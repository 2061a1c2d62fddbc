"""Jobs that embed, index and search a corpus of questions and answers."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.encoders import (
    DEFAULT_BATCH_SIZE,
    BigramEncoder,
    Encoder,
    embed,
)
from quayside.functions.ranking import SQUARED_DISTANCE, Ranking
from quayside.functions.vectors import normalize_with_norm, unit
from quayside.operators.approximate import IVFIndex
from quayside.operators.neighbours import (
    attach_entries,
    nearest,
    pair_cosine,
    vector_table,
)
from quayside.operators.vector_index import VectorIndex, answer, split_valid_embeddings
from quayside.runtime import run_concurrently, repartition_if_small
from quayside.sources.store import Store
from quayside.sources.tables import read_stored_files, read_table, table_fingerprint

# The dimension of the embedding service's vectors.
DIMENSION = 64

SECOND_LOAD_FROM = datetime(2025, 3, 16, tzinfo=timezone.utc)


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize every question vector, so that inner product equals cosine similarity."""
    entries = read_table(spark, data_dir, "qa_entries").withColumn(
        "measured", normalize_with_norm("embedding")
    )
    return entries.selectExpr(
        "doc_id",
        "array_size(embedding) AS dims",
        "measured.norm",
        "measured.unit AS unit_vector",
    )


def compare_question_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each entry and the entry that an editor linked it to."""
    entries = read_table(spark, data_dir, "qa_entries").selectExpr(
        "doc_id AS id", "embedding AS vector", "see_also_id"
    )
    linked_entries = entries.where("see_also_id IS NOT NULL")
    return pair_cosine(linked_entries, entries, "see_also_id").withColumnRenamed(
        "id", "doc_id"
    )


def embed_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = BigramEncoder(),
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Embed the full text of every document and store the vectors with their ids."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
    vectors = documents.select(
        "doc_id", embed("text", encoder, batch_size).alias("embedding")
    )
    return Store(spark, out_dir).replace(vectors=vectors).read("vectors")


def build_qa_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    encoder: Encoder = BigramEncoder(),
) -> DataFrame:
    """Assign ids to the records of the Q&A files, embed their questions and store them as a vector index.

    If ``folder`` is set, index its JSON files instead of those in the table of stored files.
    """
    index = VectorIndex(Store(spark, out_dir))
    index.build_from_files(folder or read_stored_files(spark, data_dir, "qa"), encoder)
    return index.entries().select("doc_id", "file_id", "pos", "question", "embedding")


def append_qa_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    encoder: Encoder = BigramEncoder(),
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Incrementally index Q&A files, embedding only the new files and preserving existing ids.

    If ``folder`` is set, its JSON files are the source. Otherwise, a new index is first seeded with the stored files
    modified before ``second_load_from``, and the incremental load then runs over all stored files.
    """
    index = VectorIndex(Store(spark, out_dir))
    source = folder or read_stored_files(spark, data_dir, "qa")
    if not folder and not index.loads:
        index.append_files(
            source.where(F.col("modified_at") < second_load_from), encoder
        )
    index.append_files(source, encoder)
    return index.entries().drop("background")


def search_qa_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
    encoder: Encoder = BigramEncoder(),
    k: int = 3,
) -> DataFrame:
    """Embed user queries, find the nearest entries of the index in ``index_dir`` and store their answers.

    Without ``index_dir``, the index is built first.
    """
    store = Store(spark, out_dir)
    if index_dir is None:
        index_dir = store.child("index").path
        build_qa_index(spark, data_dir, index_dir, encoder=encoder)
    queries = (
        read_table(spark, data_dir, "qa_queries")
        .where("text IS NOT NULL")
        .select("query_id", "text")
        .distinct()
    )
    index = VectorIndex(Store(spark, index_dir))
    answers = index.search_texts(
        queries, encoder, ["question", "answer"], Ranking(k, decimals=9)
    )
    return store.replace(answers=answers).read("answers")


def append_vector_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Index the entries added before ``second_load_from``, then the full corpus, skipping ids already indexed."""
    entries = read_table(spark, data_dir, "qa_entries")
    index = VectorIndex(Store(spark, out_dir))
    for load_no, batch in enumerate(
        [entries.where(F.col("added_at") < second_load_from), entries], start=1
    ):
        index.append(
            batch.select("doc_id", F.lit(load_no).alias("load_no"), "embedding"),
            DIMENSION,
        )
    return index.entries()


def answer_questions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Find each query's exact top-k entries with their answers, and write a report of the invalid vectors."""
    entries, invalid_entries = _read_entries(spark, data_dir)
    queries, invalid_queries = _read_queries(spark, data_dir)
    index = entries.withColumn("embedding", unit("embedding"))
    corpus = read_table(spark, data_dir, "qa_entries").select(
        "doc_id", "question", "answer"
    )
    search = partial(answer, queries, index, corpus, Ranking(k))
    report = partial(
        Store(spark, out_dir).replace,
        unusable_entries=invalid_entries,
        unusable_queries=invalid_queries,
    )
    answers, _ = run_concurrently(spark, [search, report])
    return answers


def approx_answer_questions(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    k: int = 3,
    cells: int | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Answer each query by searching the nearest ``probes`` of the ``cells`` clusters in an IVF index.

    The index is persisted in ``index_dir``, and built only if it does not already exist for this corpus.
    """
    queries = vector_table(_read_queries(spark, data_dir)[0], "query_id", "embedding")
    hits = _get_or_build_cell_index(spark, data_dir, index_dir, cells, k).search(
        queries, Ranking(k), probes
    )
    return attach_entries(
        hits,
        read_table(spark, data_dir, "qa_entries").select("doc_id", "answer"),
        "doc_id",
    )


def approx_related_questions(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    k: int = 3,
    cells: int | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Find each entry's approximate top-k related questions, using the IVF index of :func:`approx_answer_questions`."""
    index = _get_or_build_cell_index(spark, data_dir, index_dir, cells, k)
    hits = index.search(
        index.store.read("entries").drop("cell"), Ranking(k, exclude_self=True), probes
    )
    return hits.toDF("doc_id", "hit_rank", "related_id", "cosine")


def knn_euclidean(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find each query's exact k nearest neighbours by Euclidean distance."""
    entries = vector_table(_read_entries(spark, data_dir)[0], "doc_id", "embedding")
    queries = vector_table(_read_queries(spark, data_dir)[0], "query_id", "embedding")
    hits = nearest(queries, entries, Ranking(k, SQUARED_DISTANCE))
    return hits.toDF("query_id", "hit_rank", "doc_id", "squared_distance")


def knn_self_join(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find each vector's exact top-k neighbours in the embeddings table by inner product, excluding self-matches."""
    valid_embeddings, _ = split_valid_embeddings(
        read_table(spark, data_dir, "embeddings"), "vec_id", DIMENSION
    )
    vectors = vector_table(valid_embeddings, "vec_id", "embedding")
    return nearest(vectors, vectors, Ranking(k, exclude_self=True)).toDF(
        "vec_id", "hit_rank", "neighbour_id", "score"
    )


def _get_or_build_cell_index(
    spark: SparkSession, data_dir: str, index_dir: str | None, cells: int | None, k: int
) -> IVFIndex:
    index = IVFIndex(Store(spark, index_dir))
    cache_key = [table_fingerprint(spark, data_dir, "qa_entries"), cells]
    if not index.store.made_with(made_from=cache_key):
        entries = vector_table(
            _read_entries(spark, data_dir)[0], "doc_id", unit("embedding")
        )
        index.build(entries, cells, k=k, made_from=cache_key)
    return index


def _read_entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_valid_embeddings(
        read_table(spark, data_dir, "qa_entries"), "doc_id", DIMENSION
    )


def _read_queries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    queries = read_table(spark, data_dir, "qa_queries").select("query_id", "embedding")
    valid_queries, invalid_queries = split_valid_embeddings(
        queries, "query_id", DIMENSION
    )
    return valid_queries.dropDuplicates(["query_id"]), invalid_queries.distinct()
