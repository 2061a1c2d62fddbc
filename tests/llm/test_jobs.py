import hashlib
import html
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from quayside.cli import main
from quayside.llm import jobs, jobs_sql, text_jobs
from quayside.llm.corpus import SCHEMAS
from quayside.llm.segmentation import decode
from quayside.llm.vocabulary import load_vocabulary
from quayside.runtime import materialize
from tests.llm.support import documents, apply_random_edits, sort_rows
from tests.llm.test_quality import (
    compute_expected_quality_metrics,
    generate_corrupted_text,
    generate_sentences,
)
from tests.llm.test_repeats import remove_repeated_bytes_reference
from tests.support import assert_same_rows, read_rows, run_sql

REFERENCE_SQL_BY_JOB = {
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.report_contamination: jobs_sql.CONTAMINATION_REPORT,
    jobs.report_copied_passages: jobs_sql.COPIED_PASSAGE_REPORT,
}


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir), run_sql(REFERENCE_SQL_BY_JOB[job], sample_dir)
    )


def test_repeated_bytes_report_matches_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in remove_repeated_bytes_reference(
            texts.items(), 200
        )
    ]
    assert sort_rows(
        jobs.report_repeated_bytes(spark, sample_dir).collect()
    ) == sort_rows(expected)


def test_extract_page_texts_returns_article_text(spark, sample_dir):
    def extract_article_text(page_html):
        parts = re.split(
            r"<p>", re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_rows(sample_dir, "pages")
    ]
    assert sorted(jobs.extract_page_texts(spark, sample_dir).collect()) == [
        (*page, len(page[2])) for page in pages
    ]


def test_classifier_accuracy_on_held_out_labels(spark, sample_dir, labels):
    rows = jobs.classify_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_quality_rules_match_expected_metrics_and_labels(
    spark, sample_dir, texts, labels
):
    rows = jobs.evaluate_quality_rules(spark, sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: compute_expected_quality_metrics(text) for doc_id, text in texts.items()
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]
    )


def test_assigns_all_documents_to_balanced_shards(spark, sample_dir, texts):
    rows = jobs.shard_documents(spark, sample_dir).collect()
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row["size"], row.text_crc32) for row in rows} == expected
    assert set(Counter(row.shard for row in rows).values()) == {
        len(texts) // 24,
        len(texts) // 24 + 1,
    }


def test_cli_encoded_output_round_trips(sample_dir, texts, store):
    main(["encode_documents", "--data", sample_dir, "--out", store.path], [jobs])
    assert (
        dict(
            store.read("result")
            .select("doc_id", decode("ids", load_vocabulary()))
            .collect()
        )
        == texts
    )


def write_corpus(spark, data_dir, **tables):
    for name, rows in tables.items():
        documents(spark, rows, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job, option, columns, expected",
    [
        ("cut_repeated_bytes", "min_length=9", "doc_id text", [(1, "ab"), (2, "cd")]),
        (
            "list_repeat_groups",
            "min_length=9",
            "doc_id start length",
            [(1, 1, 15), (2, 1, 15)],
        ),
        (
            "cut_copied_passages",
            "min_words=3",
            "doc_id text",
            [(1, "a one two three b"), (2, "c d")],
        ),
        (
            "list_copied_passages",
            "min_words=3",
            "doc_id start stop source_id",
            [(2, 1, 4, 1)],
        ),
        (
            "format_chat_log",
            "loss_role=user",
            "text loss_spans.start",
            [("<|im_start|>user\nHi<|im_end|>\n", [17])],
        ),
    ],
)
def test_cli_writes_text_job_results(
    spark, tmp_path, store, job, option, columns, expected
):
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (1, "a one two three b", "en", "s", 17),
            (2, "c one two three d", "en", "s", 17),
        ],
        # Synthetic chat turn.
        chat_log=[
            (1, 0, 0, 0, "message", "user", "H"),
            (1, 1, 0, 0, "delta", None, "i"),
        ],
    )
    main([job, "--data", data_dir, "--out", store.path, "--set", option], [text_jobs])
    assert (
        sort_rows(store.read("result").select(*columns.split()).collect()) == expected
    )


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    passage = generate_sentences(1000, words=70)
    question = generate_sentences(1001, words=12)
    clean_texts = {
        doc_id: generate_sentences(doc_id, words=100 + 4 * doc_id)
        for doc_id in range(60)
    }
    dirty_texts = {
        doc_id: generate_corrupted_text(doc_id) for doc_id in range(60, 75)
    } | {80: clean_texts[50], 81: apply_random_edits(clean_texts[51], 2, 0)}
    dirty_texts |= {
        82: f"{generate_sentences(82)}A{passage}",
        83: f"{passage}B{generate_sentences(83)}",
        84: f"{generate_sentences(84)} {question}",
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, "en", None, len(text))
            for doc_id, text in (clean_texts | dirty_texts).items()
        ],
        labels=[(doc_id, int(doc_id < 60), 0) for doc_id in range(75)],
        benchmark=[(1, question)],
    )
    result = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", decode("ids", load_vocabulary())
    )
    assert dict(result.collect()) == clean_texts | {
        82: f"{generate_sentences(82)}A",
        83: f"B{generate_sentences(83)}",
    }


@pytest.mark.parametrize("count", [0, 6])
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, tmp_path, count):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "s", 9),
        (None, generate_sentences(1), "en", "s", 1),
    ]
    rows += [
        (3, "twice", "en", "s", 5),
        (3, "twice", "en", "s", 5),
        (4, generate_sentences(2, words=100_000), "en", "s", None),
    ]
    data_dir = write_corpus(spark, tmp_path, labels=[], benchmark=[])
    docs_df = input_df = documents(
        spark, rows[:count], SCHEMAS["documents"]
    ).selectExpr("*", "1 AS row", "2 AS carried")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes and sort_rows(
            docs_df.collect()
        ) == sort_rows(input_df.collect())
    assert encode(spark, docs_df, data_dir).count() == count
