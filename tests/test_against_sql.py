"""Compare every job expressible in SQL with its reference query on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.plans import (
    books,
    books_sql,
    chats,
    chats_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    feeds,
    feeds_sql,
    generation,
    generation_sql,
    passengers,
    passengers_sql,
    questions,
    questions_sql,
    streams,
    survival,
    survival_sql,
)
from quayside.runtime import session_settings
from tests.support import NO_BROADCAST_CONF, assert_same_rows, collect_rows, run_sql

REFERENCE_SQL_BY_JOB = {
    passengers.search_passenger_pages: passengers_sql.SEARCH_PAGES,
    passengers.search_page_counts: passengers_sql.SEARCH_COUNTS,
    passengers.paginate_passengers: passengers_sql.NUMBERED_PAGES,
    passengers.lookup_passengers: passengers_sql.LOOKUPS,
    passengers.lookups_between_changes: passengers_sql.LOOKUPS_BETWEEN_CHANGES,
    passengers.export_passengers_json: passengers_sql.EXPORTED_RECORDS,
    passengers.insert_passengers: passengers_sql.INSERT_OUTCOMES,
    passengers.update_passengers: passengers_sql.UPDATED_TABLE,
    passengers.delete_passengers: passengers_sql.DELETE_OUTCOMES,
    passengers.apply_passenger_changes: passengers_sql.MERGED_TABLE,
    passengers.passenger_change_outcomes: passengers_sql.CHANGE_OUTCOMES,
    features.coerce_predict_requests: features_sql.COERCED_REQUESTS,
    features.stratified_folds: features_sql.FOLDS,
    features.impute_median: features_sql.MEDIAN_IMPUTED,
    features.one_hot_encode: features_sql.ONE_HOT_REQUESTS,
    features.build_feature_matrix: features_sql.FEATURE_MATRIX,
    features.fold_fill_values: features_sql.FOLD_FILL_VALUES,
    survival.score_with_given_model: survival_sql.BASELINE_SCORES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.operating_point: evaluation_sql.OPERATING_POINT,
    evaluation.best_candidate: evaluation_sql.BEST_CANDIDATE,
    evaluation.select_by_cv_score: evaluation_sql.CV_WINNERS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.thin_roc_curve: evaluation_sql.DOWNSAMPLED_ROC_CURVE,
    evaluation.nearest_roc_point: evaluation_sql.NEAREST_ROC_POINTS,
    questions.normalize_vectors: questions_sql.UNIT_VECTORS,
    questions.compare_question_pairs: questions_sql.PAIR_COSINES,
    questions.embed_documents: questions_sql.DOCUMENT_VECTORS,
    questions.build_qa_index: questions_sql.FILE_INDEX,
    questions.search_qa_index: questions_sql.FILE_INDEX_ANSWERS,
    questions.append_vector_index: questions_sql.APPENDED_INDEX,
    questions.answer_questions: questions_sql.BEST_ANSWERS,
    questions.knn_euclidean: questions_sql.EUCLIDEAN_NEIGHBOURS,
    questions.knn_self_join: questions_sql.SELF_JOIN_NEIGHBOURS,
    chats.assemble_replies: chats_sql.COMPLETE_REPLIES,
    chats.unfinished_replies: chats_sql.UNFINISHED_REPLIES,
    chats.append_exchanges: chats_sql.TRANSCRIPTS,
    chats.replay_chat_history: chats_sql.CURRENT_HISTORIES,
    chats.build_chat_requests: chats_sql.CHAT_REQUESTS,
    chats.to_chat_messages: chats_sql.CHAT_MESSAGES,
    chats.to_content_parts: chats_sql.CONTENT_PARTS,
    chats.load_history_files: chats_sql.HISTORY_FILE_TURNS,
    generation.build_prompt_requests: generation_sql.PROMPT_REQUESTS,
    generation.build_summary_requests: generation_sql.SUMMARY_REQUESTS,
    generation.build_image_requests: generation_sql.IMAGE_REQUESTS,
    feeds.ingest_cafe_feed: feeds_sql.CAFES,
    feeds.cafe_map_points: feeds_sql.CAFE_POINTS,
    feeds.ingest_route_feed: feeds_sql.ROUTE_STOPS,
    feeds.route_feed_counts: feeds_sql.ROUTE_COVERAGE,
    feeds.route_feed_clamped_page: feeds_sql.CLAMPED_ROUTE_PAGES,
    books.split_clauses: books_sql.CLAUSES,
    books.speech_manifest: books_sql.SPEECH_MANIFEST,
    books.literal_spans: books_sql.LITERAL_SPANS,
    streams.stream_passenger_changes: passengers_sql.MERGED_TABLE,
    streams.stream_replies: chats_sql.COMPLETE_REPLIES,
    streams.stream_chat_history: chats_sql.CURRENT_HISTORIES,
    streams.stream_cafe_refresh: feeds_sql.CAFES,
    streams.stream_index_entries: questions_sql.INDEX_STATUSES,
    streams.stream_answer_questions: questions_sql.BEST_ANSWERS,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def runs(request, spark):
    """Run every job on one dataset. The jobs mostly wait on Spark, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    with session_settings(
        spark, NO_BROADCAST_CONF if request.param == "odd_dir" else {}
    ), ThreadPoolExecutor(6) as pool:
        futures = {
            job: pool.submit(lambda job_fn: collect_rows(job_fn(spark, data_dir)), job)
            for job in reversed(REFERENCE_SQL_BY_JOB)
        }
    return data_dir, futures


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, empty_dir, job):
    data_dir, futures = runs
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], data_dir)
    assert expected or data_dir == empty_dir
    assert_same_rows(futures[job].result(), expected)
