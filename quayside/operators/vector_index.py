"""Building and querying a persistent index of unit vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.encoders import DEFAULT_BATCH_SIZE, Encoder, embed
from quayside.functions.ranking import Ranking
from quayside.functions.vectors import unit, get_vector_error
from quayside.operators.joins import unseen
from quayside.operators.neighbours import attach_entries, nearest, vector_table
from quayside.operators.ordering import sum_before, with_running_aggregates
from quayside.runtime import materialize, repartition_if_small
from quayside.sources.files import as_files
from quayside.sources.json_files import read_json_arrays, unreadable_files
from quayside.sources.store import Commit, Store

# Maps the fields of a question-and-answer record to their column names.
QA_FIELDS = {"Q": "question", "A": "answer", "BG": "background"}


def split_valid_embeddings(
    df: DataFrame, id_column: str, dimension: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a valid ``embedding``, and the ids of the invalid rows with their error in ``problem``."""
    error = get_vector_error("embedding", dimension)
    return df.where(F.isnull(error)), df.select(
        id_column, error.alias("problem")
    ).where("problem IS NOT NULL")


def answer(
    queries: DataFrame, entries: DataFrame, corpus: DataFrame, ranking: Ranking
) -> DataFrame:
    """Return the exact top-k ``entries`` by ``embedding`` for each ``query_id``, joined to ``corpus`` on ``doc_id``."""
    query_vectors = vector_table(queries, "query_id", "embedding")
    hits = nearest(query_vectors, vector_table(entries, "doc_id", "embedding"), ranking)
    return attach_entries(hits, corpus, "doc_id")


class VectorIndex:
    """A store with an ``entries`` table: a unique ``doc_id``, a fixed-dimension unit ``embedding`` and any payload."""

    def __init__(self, store: Store) -> None:
        self.store = store

    @property
    def dimension(self) -> int | None:
        latest = self.store.latest()
        return latest and latest.notes["dimension"]

    @property
    def loads(self) -> int:
        """The number of file loads committed to the index."""
        latest = self.store.latest()
        return latest.notes.get("loads", 0) if latest else 0

    def entries(self) -> DataFrame:
        return self.store.read("entries")

    def quarantine(self) -> DataFrame:
        return self.store.read("quarantine")

    def append(self, df: DataFrame, dimension: int) -> None:
        """Append the rows whose id is not indexed yet, creating the index if needed. Invalid rows are quarantined."""
        with self.store.commit(append=True) as commit:
            self.add(commit, df, dimension)

    def add(self, commit: Commit, df: DataFrame, dimension: int) -> None:
        """Like :meth:`append`, but within a commit opened by the caller."""
        self._check_dimension(dimension)
        indexed = self.store.find("entries")
        quarantined = self.store.find("quarantine")
        valid_rows, invalid_rows = split_valid_embeddings(
            unseen(df, indexed, "doc_id"), "doc_id", dimension
        )
        if quarantined is not None:
            invalid_rows = invalid_rows.join(
                quarantined, invalid_rows.columns, "left_anti"
            )
        commit.notes["dimension"] = dimension
        commit.write_all(
            entries=valid_rows.withColumn("embedding", unit("embedding")),
            quarantine=invalid_rows,
        )

    def build_from_files(
        self,
        source: DataFrame | str,
        encoder: Encoder,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> Commit:
        """Rebuild the index from the questions in ``*.json`` files, read from a directory or a table of file bytes.

        Ids are assigned to all records in order of file and position. Unreadable files go to ``unreadable_files``.
        """
        with self.store.commit(
            dimension=encoder.dimension, encoder=encoder.name, loads=1
        ) as commit:
            self._index_files(
                commit,
                as_files(self.store.spark, source, "*.json"),
                encoder,
                batch_size,
                0,
            )
        return commit

    def append_files(
        self,
        source: DataFrame | str,
        encoder: Encoder,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> Commit:
        """Like :meth:`build_from_files`, but loads only new files. Ids continue from the current maximum.

        Files from a table are identified by id. Files from a directory have no stable id and are identified by name.
        """
        self._check_dimension(encoder.dimension)
        files = as_files(self.store.spark, source, "*.json")
        first_id = 0
        if self.loads:
            join_key = "file_name" if isinstance(source, str) else "file_id"
            files = files.join(
                self.store.read("files").select(join_key), join_key, "left_anti"
            )
            [(first_id,)] = (
                self.entries().selectExpr("coalesce(max(doc_id) + 1, 0)").collect()
            )
        elif self.store.latest():
            raise ValueError(
                "The index holds ready vectors, and cannot take files as well."
            )
        metadata = {
            "dimension": encoder.dimension,
            "encoder": encoder.name,
            "loads": self.loads + 1,
        }
        with self.store.commit(append=True, **metadata) as commit:
            self._index_files(commit, files, encoder, batch_size, first_id)
        return commit

    def search(
        self, queries: DataFrame, columns: Sequence[str], ranking: Ranking
    ) -> DataFrame:
        """Search the index using :func:`answer`, returning the given payload ``columns`` with each hit."""
        entries = self.entries()
        return answer(queries, entries, entries.select("doc_id", *columns), ranking)

    def search_texts(
        self,
        queries: DataFrame,
        encoder: Encoder,
        columns: Sequence[str],
        ranking: Ranking,
    ) -> DataFrame:
        """Embed each query's ``text`` and :meth:`search` for it. The encoder's dimension must match the index."""
        self._check_dimension(encoder.dimension)
        embedded = repartition_if_small(queries, "query_id").select(
            "query_id", embed("text", encoder).alias("embedding")
        )
        return self.search(materialize(embedded), columns, ranking)

    def _index_files(
        self,
        commit: Commit,
        files: DataFrame,
        encoder: Encoder,
        batch_size: int,
        first_id: int,
    ) -> None:
        parsed_files = materialize(
            read_json_arrays(repartition_if_small(files, "file_id"), list(QA_FIELDS))
        )
        readable_files = parsed_files.where("records IS NOT NULL").select(
            "file_id", "records"
        )
        files_with_offsets = with_running_aggregates(
            readable_files, order="file_id", earlier=sum_before(F.size("records"))
        )
        exploded = files_with_offsets.select(
            "file_id", "earlier", F.posexplode("records").alias("pos", "record")
        )
        text_exprs = [f"record.{field} AS {name}" for field, name in QA_FIELDS.items()]
        id_exprs = (
            f"{first_id}L + earlier + pos AS doc_id",
            f"{commit.notes['loads']} AS load_no",
        )
        records = exploded.selectExpr(*id_exprs, "file_id", "pos", *text_exprs)
        # Encoding is the expensive step, so repartition first to spread a large file's questions across tasks.
        questions = records.where("question IS NOT NULL").repartition("doc_id")
        entries = questions.withColumn(
            "embedding", embed("question", encoder, batch_size)
        )
        commit.write_all(
            entries=entries.withColumn("embedding", unit("embedding")),
            files=parsed_files.select("file_id", "file_name"),
            unreadable_files=unreadable_files(parsed_files),
        )

    def _check_dimension(self, dimension: int) -> None:
        if self.dimension not in (None, dimension):
            raise ValueError(
                f"The index holds vectors of length {self.dimension}, not {dimension}."
            )
