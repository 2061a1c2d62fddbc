"""Jobs that build and send requests to language, vision and speech models.

Jobs that send requests resolve their service from the session config and fail if none is configured; see
:mod:`quayside.sources.services`. Reruns with the same ``out_dir`` send only requests that are still unanswered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.encoders import Encoder
from quayside.operators import clauses, conversations, model_requests
from quayside.operators.model_requests import TextSettings, VisionSettings
from quayside.operators.service_calls import call_service
from quayside.operators.vector_index import VectorIndex
from quayside.sources.files import as_files
from quayside.sources.services import (
    Service,
    configured_chat_model,
    configured_encoder,
    configured_speech_service,
)
from quayside.sources.store import Store
from quayside.sources.tables import read_stored_files, read_table

SUMMARY_INSTRUCTION = "Summarize this file."
IMAGE_INSTRUCTION = "Describe this image."
FILE_COLUMNS = ["file_id", "file_name"]


def build_prompt_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TextSettings = TextSettings(),
) -> DataFrame:
    """Write user questions as JSON text generation requests, with a system instruction and sampling settings."""
    questions = _read_questions(spark, data_dir)
    with Store(spark, out_dir).commit() as commit:
        return commit.write(
            "requests",
            model_requests.prompt_requests(questions, "query_id", settings),
            "json",
        )


def build_summary_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    pattern: str = "*.txt",
    instruction: str = SUMMARY_INSTRUCTION,
) -> DataFrame:
    """Write a JSON summarization request for each ``ready`` text file, and return the status of every file."""
    requests = model_requests.summary_requests(
        _files(spark, data_dir, "docs", folder, pattern), instruction
    )
    with Store(spark, out_dir).commit() as commit:
        commit.write(
            "requests",
            requests.where("status = 'ready'").select(*FILE_COLUMNS, "contents"),
            "json",
        )
    return requests


def build_image_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    pattern: str = "*.jpg",
    instruction: str = IMAGE_INSTRUCTION,
    settings: VisionSettings = VisionSettings(),
) -> DataFrame:
    """Write a JSON description request for each non-empty image file, and record empty files separately."""
    files = _files(spark, data_dir, "images", folder, pattern)
    with Store(spark, out_dir).commit() as commit:
        commit.write(
            "empty_files", files.where("length(content) = 0").select(*FILE_COLUMNS)
        )
        return commit.write(
            "requests",
            model_requests.image_requests(files, instruction, settings),
            "json",
        )


def generate_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TextSettings = TextSettings(),
    model: Service | None = None,
) -> DataFrame:
    """Generate an answer to each user question with a language model and write the results."""
    model = model or configured_chat_model(spark)
    requests = model_requests.prompt_requests(
        _read_questions(spark, data_dir), "query_id", settings
    )
    return call_service(
        requests,
        model_requests.prompt_body(),
        ["query_id", "prompt"],
        model,
        Store(spark, out_dir),
    )


def generate_chat_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Service | None = None,
) -> DataFrame:
    """Send each prompt without a complete reply to a chat model, along with its history, and write the replies."""
    model = model or configured_chat_model(spark)
    requests = conversations.read_requests(read_table(spark, data_dir, "chat_events"))
    prompts = conversations.chat_requests(
        read_table(spark, data_dir, "chat_turns"), requests, only_unanswered=True
    )
    body = model_requests.chat_body("messages")
    replies = call_service(
        prompts, body, conversations.REQUEST_KEY, model, Store(spark, out_dir)
    )
    return replies.withColumnRenamed("answer", "reply")


def summarize_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    model: Service | None = None,
) -> DataFrame:
    """Summarize each readable text file with a language model and write the summaries."""
    model = model or configured_chat_model(spark)
    files = _files(spark, data_dir, "docs", folder, "*.txt")
    requests = model_requests.summary_requests(files, SUMMARY_INSTRUCTION).where(
        "status = 'ready'"
    )
    summaries = call_service(
        requests,
        model_requests.summary_body(),
        FILE_COLUMNS,
        model,
        Store(spark, out_dir),
    )
    return summaries.withColumnRenamed("answer", "summary")


def describe_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    model: Service | None = None,
) -> DataFrame:
    """Describe each image file with a vision model and write the descriptions."""
    model = model or configured_chat_model(spark)
    files = _files(spark, data_dir, "images", folder, "*.jpg")
    requests = model_requests.image_requests(files, IMAGE_INSTRUCTION, VisionSettings())
    descriptions = call_service(
        requests,
        model_requests.image_body(),
        FILE_COLUMNS,
        model,
        Store(spark, out_dir),
    )
    return descriptions.withColumnRenamed("answer", "description")


def synthesize_speech(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lang: str = clauses.DEFAULT_LANG,
) -> DataFrame:
    """Download speech for each distinct book clause to the ``audio`` directory, recording its status and link."""
    store = Store(spark, out_dir)
    service = configured_speech_service(spark, f"{store.path}/audio")
    manifest = clauses.speech_manifest(
        read_table(spark, data_dir, "books"), "book_id", lang
    )
    body = F.to_json(F.struct("lang", "encoded", "file_name"))
    responses = call_service(manifest, body, ["clause", "lang"], service, store)
    return responses.selectExpr(
        "clause",
        "lang",
        "service",
        "error IS NULL AS success",
        "answer AS link",
        "error",
    )


def embed_with_language_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Index the questions in the JSON files with a pretrained sentence encoder so searches can match paraphrases."""
    encoder = encoder or configured_encoder(spark)
    index = VectorIndex(Store(spark, out_dir))
    index.build_from_files(folder or read_stored_files(spark, data_dir, "qa"), encoder)
    entries = index.entries().withColumn("encoder", F.lit(encoder.name))
    return entries.select(
        "doc_id", "file_id", "pos", "question", "encoder", "embedding"
    )


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "qa_queries").select("query_id", "text").distinct()
    )


def _files(
    spark: SparkSession,
    data_dir: str,
    stored_folder: str,
    folder: str | None,
    pattern: str,
) -> DataFrame:
    """Read matching files from ``folder`` if set, otherwise from ``stored_folder`` in the stored files table."""
    return as_files(
        spark, folder or read_stored_files(spark, data_dir, stored_folder), pattern
    )
