"""Tests for nearest-neighbour search against a brute-force baseline, and for the persisted vector index."""

from collections import defaultdict
from itertools import count

import numpy as np
import pytest
from pyspark.errors import PythonException

from quayside.functions.encoders import BigramEncoder, embed
from quayside.functions.ranking import (
    INNER_PRODUCT,
    SQUARED_DISTANCE,
    VectorBlock,
    Ranking,
)
from quayside.operators.approximate import IVFIndex
from quayside.operators.neighbours import nearest
from quayside.operators.vector_index import VectorIndex
from quayside.plans import questions
from quayside.runtime import (
    coalesce_by_size,
    materialize,
    session_settings,
    create_local_dataframe,
)
from quayside.sources.store import Store
from quayside.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    parse_json_objects,
    read_rows,
    collect_rows,
    count_shuffled_rows,
)


def search_brute_force(queries, entries, ranking):
    sign = -1 if ranking.metric == INNER_PRODUCT else 1
    for query_id, query in queries.items():
        scores = {
            key: float(
                (query * entry).sum() if sign < 0 else ((query - entry) ** 2).sum()
            )
            for key, entry in entries.items()
            if key != query_id or not ranking.exclude_self
        }
        for rank, key in enumerate(
            sorted(scores, key=lambda x: (sign * scores[x], x))[: ranking.k], start=1
        ):
            yield {
                "query_id": query_id,
                "hit_rank": rank,
                "entry_id": key,
                "score": scores[key],
            }


def make_tied_vectors(size, seed):
    """Generate vectors from a small set of values to produce many duplicates, zero vectors and tied scores."""
    rng = np.random.default_rng(seed)
    return dict(
        zip(
            rng.permutation(size).tolist(),
            rng.integers(-1, 2, (size, 4)) * rng.choice([0.1, 3.0], (size, 1)),
        )
    )


def make_vectors_df(spark, vectors):
    rows = [{"id": key, "vector": vector} for key, vector in vectors.items()]
    return create_local_dataframe(spark, rows, "id bigint, vector array<double>")


def read_valid_vectors(data_dir, table_name, key, normalize):
    raw_vectors = {
        row[key]: np.array(row["embedding"] or [], float)
        for row in read_rows(data_dir, table_name)
    }
    vectors = {
        key: vector
        for key, vector in raw_vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    return (
        {key: vector / (np.linalg.norm(vector) or 1) for key, vector in vectors.items()}
        if normalize
        else vectors
    )


def assert_high_recall(hits, queries, entries, ranking):
    kth_best_scores = {
        hit["query_id"]: hit["score"]
        for hit in search_brute_force(queries, entries, ranking)
    }
    hits_by_query = defaultdict(list)
    for query_id, _, entry_id, score, *_ in sorted(hits):
        assert score == pytest.approx(queries[query_id] @ entries[entry_id], abs=1e-9)
        assert query_id != entry_id or not ranking.exclude_self
        hits_by_query[query_id].append((-score, entry_id))
    assert hits_by_query.keys() == queries.keys()
    assert all(
        top_k == sorted(set(top_k)) and len(top_k) == ranking.k
        for top_k in hits_by_query.values()
    )
    assert np.mean([hit[3] >= kth_best_scores[hit[0]] - 1e-6 for hit in hits]) >= 0.9


@pytest.mark.parametrize("metric", [INNER_PRODUCT, SQUARED_DISTANCE])
@pytest.mark.parametrize("exclude_self", [False, True])
@pytest.mark.parametrize("size", [1, 2, 4, 400])
def test_block_search_matches_brute_force(metric, exclude_self, size):
    queries = make_tied_vectors(150, 1)
    entries = make_tied_vectors(size, 2)
    ranking = Ranking(3, metric, None, exclude_self)
    hits = ranking.search(
        *[
            VectorBlock(np.array(list(side)), np.array(list(side.values())))
            for side in (queries, entries)
        ]
    )
    expected = [
        {name: hit[name] for name in ("query_id", "entry_id", "score")}
        for hit in search_brute_force(queries, entries, ranking)
    ]
    assert_same_rows(hits.drop_columns("cost").to_pylist(), expected, tolerance=0)


def make_edge_case_vectors(kind, size=5000):
    """Generate synthetic vectors of the given kind. Most kinds stress the limits of single precision."""
    rng = np.random.default_rng(8)
    points = rng.normal(size=(size, 8))
    every_nth_mask = {n: (np.arange(size) % n == 0)[:, None] for n in (3, 900)}
    return {
        "plain": points,
        "ties": np.round(points),
        "zeros": np.where(every_nth_mask[3], 0, points),
        "near_copies": np.where(every_nth_mask[3], points[0] + 1e-7 * points, points),
        "small_groups": points[rng.integers(size // 8, size=size)] + 1e-8 * points,
        "far_from_zero": points + 1e4,
        "outliers": np.where(every_nth_mask[900], 1e9 * points, points),
        "tiny": 1e-23 * points,
        "huge": 1e25 * points,
    }[kind]


@pytest.mark.parametrize(
    "ranking",
    [
        Ranking(3, SQUARED_DISTANCE),
        Ranking(3, exclude_self=True),
        Ranking(1, decimals=1),
    ],
    ids=repr,
)
@pytest.mark.parametrize(
    "kind",
    [
        "plain",
        "ties",
        "zeros",
        "near_copies",
        "small_groups",
        "far_from_zero",
        "outliers",
        "tiny",
        "huge",
    ],
)
def test_large_block_prefilter_preserves_exact_results(ranking, kind):
    points = make_edge_case_vectors(kind)
    entries = VectorBlock(np.random.default_rng(9).permutation(len(points)), points)
    hits_by_query = defaultdict(list)
    for hit in ranking.search(entries.take(slice(2000)), entries).to_pylist():
        hits_by_query[hit["query_id"]].append((hit["entry_id"], hit["score"]))
    for query_id, query in zip(*entries.take(slice(0, 2000, 20))):
        scores = (
            query * points if ranking.metric == INNER_PRODUCT else (query - points) ** 2
        ).sum(axis=1)
        sort_scores = (
            scores if ranking.decimals is None else np.round(scores, ranking.decimals)
        )
        order = np.lexsort(
            [
                entries.ids,
                -sort_scores if ranking.metric == INNER_PRODUCT else sort_scores,
            ]
        )
        top_k = (
            order[entries.ids[order] != query_id] if ranking.exclude_self else order
        )[: ranking.k]
        assert hits_by_query[query_id] == list(zip(entries.ids[top_k], scores[top_k]))


@pytest.mark.parametrize("metric", [INNER_PRODUCT, SQUARED_DISTANCE])
def test_large_block_scores_few_pairs_in_double_precision(monkeypatch, metric):
    points = make_edge_case_vectors("plain")
    original_shortlist = Ranking._shortlist
    original_score = Ranking._score
    pair_counts = []

    def spy_shortlist(ranking, queries, entries):
        pair_counts.append(len(queries.ids) * len(entries.ids))
        return original_shortlist(ranking, queries, entries)

    def spy_score(ranking, queries, entries, rows, columns):
        pair_counts.append(len(rows))
        return original_score(ranking, queries, entries, rows, columns)

    monkeypatch.setattr(Ranking, "_shortlist", spy_shortlist)
    monkeypatch.setattr(Ranking, "_score", spy_score)
    block = VectorBlock(np.arange(len(points)), points)
    assert Ranking(3, metric).search(block, block).num_rows == 3 * len(points)
    assert sum(pair_counts) < 5 * len(points)


@pytest.mark.parametrize("block_numbers", [160, 10**6], ids=["tiles", "broadcast"])
@pytest.mark.parametrize("size", [0, 2, 150])
def test_tiled_and_broadcast_joins_match_brute_force(spark, block_numbers, size):
    queries = make_tied_vectors(120, 3)
    entries = make_tied_vectors(size, 4)
    ranking = Ranking(exclude_self=True)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        hits = collect_rows(
            nearest(
                make_vectors_df(spark, queries),
                make_vectors_df(spark, entries),
                ranking,
                block_numbers,
            )
        )
    assert_same_rows(hits, list(search_brute_force(queries, entries, ranking)))


@pytest.mark.parametrize(
    ("size", "block_numbers"), [(0, 160), (1, 160), (3, 4), (150, 160), (150, 10**6)]
)
@pytest.mark.parametrize(
    "ranking",
    [Ranking(exclude_self=True), Ranking(2, SQUARED_DISTANCE)],
    ids=["others", "all"],
)
def test_self_join_matches_brute_force(
    spark, monkeypatch, size, block_numbers, ranking
):
    monkeypatch.setattr("quayside.operators.neighbours._SLICE_ROWS", 40)
    vectors = make_tied_vectors(size, 5)
    df = make_vectors_df(spark, vectors)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            nearest(df, df, ranking, block_numbers),
            list(search_brute_force(vectors, vectors, ranking)),
        )


@pytest.mark.parametrize("block_numbers", [160, 10**6], ids=["tiles", "broadcast"])
def test_self_join_with_duplicate_ids_matches_regular_join(spark, block_numbers):
    points = np.random.default_rng(10).normal(size=(110, 4))
    base_df = make_vectors_df(spark, dict(enumerate(points[:100])))
    conflicting_df = make_vectors_df(spark, dict(enumerate(points[100:])))
    df = base_df.union(base_df.where("id >= 90")).union(conflicting_df)
    ranking = Ranking(exclude_self=True)
    hits = collect_rows(nearest(df, df, ranking, block_numbers))
    assert len(hits) == 100 * ranking.k
    assert_same_rows(
        hits, nearest(df, df.select("*"), ranking, block_numbers), tolerance=0
    )


@pytest.mark.parametrize(
    ("block_numbers", "copies", "hit_lists"), [(400, 3, 3), (10**6, 0, 1)]
)
def test_self_join_shuffles_each_vector_once_per_other_block(
    spark, monkeypatch, block_numbers, copies, hit_lists
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    df = materialize(make_vectors_df(spark, make_tied_vectors(400, 6)).repartition(4))
    ranking = Ranking(exclude_self=True)
    assert count_shuffled_rows(nearest(df, df, ranking, block_numbers)) == 400 * (
        copies + hit_lists * ranking.k
    )


def test_small_files_do_not_increase_shuffled_partial_hits(spark, monkeypatch):
    queries = make_tied_vectors(20, 3)
    entries = make_tied_vectors(300, 4)
    ranking = Ranking(3, SQUARED_DISTANCE)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    entries_df = materialize(make_vectors_df(spark, entries).repartition(24))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        hits_df = nearest(make_vectors_df(spark, queries), entries_df, ranking)
        assert count_shuffled_rows(hits_df) == 2 * ranking.k * len(queries)
        assert_same_rows(hits_df, list(search_brute_force(queries, entries, ranking)))


def test_coalesced_partition_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    dfs = [spark.range(num_rows, numPartitions=40) for num_rows in (100, 1100, 100_000)]
    unknown_size_df = spark.createDataFrame(dfs[0].rdd, "id bigint")
    assert [
        coalesce_by_size(df, 800).rdd.getNumPartitions()
        for df in (*dfs, unknown_size_df)
    ] == [2, 12, 40, 40]


def test_approx_answer_questions_has_high_recall(spark, data_dir):
    queries = read_valid_vectors(data_dir, "qa_queries", "query_id", False)
    entries = read_valid_vectors(data_dir, "qa_entries", "doc_id", True)
    assert_high_recall(
        questions.approx_answer_questions(spark, data_dir).collect(),
        queries,
        entries,
        Ranking(),
    )


def test_approx_related_questions_has_high_recall(spark, data_dir):
    entries = read_valid_vectors(data_dir, "qa_entries", "doc_id", True)
    hits = questions.approx_related_questions(spark, data_dir).collect()
    assert_high_recall(hits, entries, entries, Ranking(exclude_self=True))


def test_ivf_search_is_deterministic_with_high_recall_on_unclustered_data(spark):
    points = np.random.default_rng(5).normal(size=(500, 16))
    vectors = dict(enumerate(points / np.linalg.norm(points, axis=1, keepdims=True)))
    ranking = Ranking(exclude_self=True)
    vectors_df = make_vectors_df(spark, vectors)

    def build_and_search(df):
        index = IVFIndex(Store(spark))
        index.build(df)
        return index.search(df, ranking, block_numbers=320).collect()

    hits = build_and_search(vectors_df)
    repartitioned_hits = build_and_search(vectors_df.repartition(3))
    assert_high_recall(hits, vectors, vectors, ranking)
    assert sorted(hits) == sorted(repartitioned_hits)


def test_ivf_probe_count_is_persisted_and_robust_to_duplicates(
    spark, store, monkeypatch
):
    points = np.random.default_rng(6).normal(size=(600, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries = dict(enumerate(points[:200]))
    entries = dict(enumerate(np.repeat(points[200:], 4, axis=0)))
    IVFIndex(store).build(make_vectors_df(spark, entries))
    reopened_index = IVFIndex(Store(spark, store.path))
    queries_df = make_vectors_df(spark, queries)
    assert_high_recall(
        reopened_index.search(queries_df, Ranking(12)).collect(),
        queries,
        entries,
        Ranking(12),
    )

    monkeypatch.setattr(
        "quayside.operators.approximate.nearest",
        lambda *_: pytest.fail("An exact search ran."),
    )
    assert_high_recall(
        reopened_index.search(queries_df, Ranking()).collect(),
        queries,
        entries,
        Ranking(),
    )


@pytest.mark.parametrize("shelf_rows", [50, 1000])
def test_probing_all_cells_is_exact_without_replicating_vectors_per_cell(
    spark, store, monkeypatch, shelf_rows
):
    points = np.random.default_rng(7).normal(size=(400, 8))
    points[:120] = points[0]
    vectors = dict(enumerate(points / np.linalg.norm(points, axis=1, keepdims=True)))
    index = IVFIndex(store)
    ranking = Ranking(exclude_self=True)
    vectors_df = make_vectors_df(spark, vectors)
    index.build(vectors_df, cells=100)
    shuffled_row_counts = []

    def make_shuffle_spy(shuffle):
        def spy_shuffle(df, *args):
            shuffled_row_counts.append(df.count())
            return shuffle(df, *args)

        return spy_shuffle

    for name in ("repartition", "repartitionById"):
        monkeypatch.setattr(
            type(vectors_df), name, make_shuffle_spy(getattr(type(vectors_df), name))
        )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    hits_df = index.search(
        vectors_df, ranking, probes=100, block_numbers=8 * shelf_rows
    )
    assert_same_rows(hits_df, list(search_brute_force(vectors, vectors, ranking)))
    # Each vector is shuffled once to distribute the queries, then for at most eight index shards and four query blocks.
    assert 2 * len(vectors) <= sum(shuffled_row_counts) <= (1 + 8 + 4) * len(vectors)


def test_ivf_index_is_built_once_per_corpus(spark, odd_dir, empty_dir, store):
    for data_dir in (odd_dir, odd_dir, empty_dir):
        answers_df = questions.approx_answer_questions(spark, data_dir, store.path)
    assert store.attempts() == [2, 1] and answers_df.isEmpty()


def test_invalid_vectors_are_reported(spark, odd_dir, store):
    questions.answer_questions(spark, odd_dir, store.path)
    for name, key in (("entries", "doc_id"), ("queries", "query_id")):
        input_ids = {row[key] for row in read_rows(odd_dir, f"qa_{name}")}
        expected = (
            input_ids - read_valid_vectors(odd_dir, f"qa_{name}", key, False).keys()
        )
        assert (
            sorted(row[key] for row in store.read(f"unusable_{name}").collect())
            == sorted(expected)
            != []
        )


def test_append_qa_files_preserves_existing_ids_and_is_idempotent(
    spark, data_dir, store
):
    files = [
        row for row in read_rows(data_dir, "stored_files") if row["folder"] == "qa"
    ]
    files = sorted(
        (row for row in files if row["file_name"].endswith(".json")),
        key=lambda row: row["file_id"],
    )
    expected, unreadable_ids = [], []
    for load_no, is_before_cutoff in ((1, True), (2, False)):
        doc_ids = count(max((row[0] + 1 for row in expected), default=0))
        for file in (
            row
            for row in files
            if (row["modified_at"].timetuple()[:3] < (2025, 3, 16)) == is_before_cutoff
        ):
            records = parse_json_objects(file["content"])
            unreadable_ids += [file["file_id"]] * (records is None)
            rows_with_ids = [
                (next(doc_ids), load_no, file["file_id"], pos)
                for pos in range(len(records or ()))
            ]
            expected += [
                row
                for row, record in zip(rows_with_ids, records or ())
                if record.get("Q") is not None
            ]
    for _ in range(2):
        entries_df = questions.append_qa_files(spark, data_dir, store.path)
        assert sorted(row[:4] for row in entries_df.collect()) == expected
    assert sorted(
        row.file_id for row in store.read("unreadable_files").collect()
    ) == sorted(unreadable_ids)
    full_build_df = questions.build_qa_index(spark, data_dir).drop("doc_id")
    assert_same_rows(entries_df.select(*full_build_df.columns), full_build_df)
    with pytest.raises(ValueError, match="length 64, not 32"):
        questions.append_qa_files(
            spark, data_dir, store.path, encoder=BigramEncoder(32)
        )


def test_incremental_append_detects_new_files_by_name(
    spark, empty_dir, tmp_path, store
):
    (tmp_path / "qa").mkdir()
    for name in "ba":
        (tmp_path / "qa" / f"{name}.json").write_text(f'[{{"Q": "{name}?"}}]')
        entries_df = questions.append_qa_files(
            spark, empty_dir, store.path, str(tmp_path / "qa")
        )
    assert sorted(entries_df.select("doc_id", "load_no", "question").collect()) == [
        (0, 1, "b?"),
        (1, 2, "a?"),
    ]


def test_appending_same_corpus_is_idempotent(spark, odd_dir, store):
    questions.append_vector_index(spark, odd_dir, store.path)
    index = VectorIndex(store)
    corpus_df = read_table(spark, odd_dir, "qa_entries")
    initial_rows = collect_rows(index.entries())
    index.append(corpus_df.selectExpr("doc_id", "3 AS load_no", "embedding"), 64)
    assert_same_rows(index.entries(), initial_rows)
    assert len(initial_rows) + index.quarantine().count() == corpus_df.count()
    with pytest.raises(ValueError, match="length 64, not 10"):
        index.append(corpus_df, 10)


def test_encoder_dimension_must_match_index(spark, odd_dir, store):
    questions.build_qa_index(spark, odd_dir, store.path, encoder=BigramEncoder(32))
    assert (
        questions.search_qa_index(
            spark, odd_dir, index_dir=store.path, encoder=BigramEncoder(32)
        ).count()
        > 0
    )
    with pytest.raises(ValueError, match="length 32, not 64"):
        questions.search_qa_index(spark, odd_dir, index_dir=store.path)


def test_embed_respects_batch_size(spark):
    class BatchSizeEncoder:
        name = "batch-sizes"

        def __init__(self, dimension):
            self.dimension = dimension

        def load(self):
            return lambda texts: [[int(text), len(texts)] for text in texts]

    texts_df = spark.range(0, 6, numPartitions=1).selectExpr(
        "nullif(string(id), '0') AS text"
    )
    vectors = [
        row[0]
        for row in texts_df.select(
            embed("text", BatchSizeEncoder(2), batch_size=3)
        ).collect()
    ]
    assert vectors == [None, [1, 3], [2, 3], [3, 3], [4, 2], [5, 2]]
    with pytest.raises(PythonException, match="gave shape"):
        texts_df.select(embed("text", BatchSizeEncoder(3))).collect()
