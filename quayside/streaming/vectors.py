"""Streaming vector indexing and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.ranking import Ranking
from quayside.functions.vectors import get_vector_error
from quayside.operators.joins import unseen
from quayside.operators.vector_index import VectorIndex
from quayside.sources.store import Commit, Store
from quayside.streaming.sink import run_stream


def stream_into_index(entries: DataFrame, index: VectorIndex, dimension: int) -> None:
    """Add incoming entries to the index, quarantining invalid ones."""
    run_stream(
        entries, index.store, lambda commit, batch: index.add(commit, batch, dimension)
    )


def stream_search_results(
    queries: DataFrame,
    index: VectorIndex,
    columns: Sequence[str],
    store: Store,
    ranking: Ranking = Ranking(),
) -> DataFrame:
    """Append the exact top matches for each valid query to ``answers``, and return that table.

    The ``queries`` table records every query once, invalid ones with their ``problem``, and is used for deduplication.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        new_queries = unseen(batch, store.find("queries"), "query_id")
        validated = commit.write(
            "queries",
            new_queries.withColumn(
                "problem", get_vector_error("embedding", index.dimension)
            ),
        )
        commit.write(
            "answers",
            index.search(validated.where("problem IS NULL"), columns, ranking),
        )

    run_stream(queries.select("query_id", "embedding"), store, write_batch)
    return store.read("answers")
