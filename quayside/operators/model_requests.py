"""Build language and vision model requests from files and questions."""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.strings import base64_single_line, decode_utf8, trim_to_null

_SQL_TYPES = {
    "str": "string",
    "float": "double",
    "int": "int",
    "bool": "boolean",
    "tuple[str, ...]": "array<string>",
}


@dataclass(frozen=True)
class TextSettings:
    """The system instruction and sampling settings of a text generation request."""

    system_instruction: str = "You are a helpful assistant."
    temperature: float = 0.1
    top_p: float = 0.95
    top_k: int = 50
    candidate_count: int = 1
    seed: int = 42
    max_output_tokens: int = 500
    stop_sequences: tuple[str, ...] = ("STOP!",)
    presence_penalty: float = 0.0
    frequency_penalty: float = 0.0


@dataclass(frozen=True)
class VisionSettings:
    """The sampling settings of an image description request, and how long the model stays loaded afterwards."""

    temperature: float = 1.0
    top_k: int = 64
    top_p: float = 0.95
    keep_alive: str = "1h"
    think: bool = False


def prompt_requests(
    questions_df: DataFrame, key: str, settings: TextSettings
) -> DataFrame:
    """Build one request per question with non-blank ``text``, with the trimmed ``prompt`` and a column per setting."""
    prompts_df = questions_df.select(key, trim_to_null("text").alias("prompt")).where(
        "prompt IS NOT NULL"
    )
    return prompts_df.select("*", *_as_columns(settings))


def summary_requests(files_df: DataFrame, instruction: str) -> DataFrame:
    """Return each text file's ``status`` and, if ``ready``, its request ``contents``: the full text and instruction."""
    status = F.expr(
        "CASE WHEN size_bytes = 0 THEN 'empty' WHEN text IS NULL THEN 'unreadable' ELSE 'ready' END"
    )
    decoded_df = files_df.select(
        "file_id",
        "file_name",
        F.expr("bigint(length(content)) AS size_bytes"),
        decode_utf8("content").alias("text"),
    )
    contents = F.when(F.col("status") == "ready", F.array("text", F.lit(instruction)))
    return (
        decoded_df.withColumn("status", status)
        .withColumn("contents", contents)
        .drop("text")
    )


def image_requests(
    files_df: DataFrame, instruction: str, settings: VisionSettings
) -> DataFrame:
    """Build one request per non-empty image file, with its Base64-encoded content and a column per setting."""
    return files_df.where("length(content) > 0").select(
        "file_id",
        "file_name",
        F.lit("user").alias("role"),
        F.lit(instruction).alias("instruction"),
        base64_single_line("content").alias("image_base64"),
        *_as_columns(settings),
    )


def chat_body(messages: Column | str, *settings: Column | str) -> Column:
    """Build the JSON body of a chat completion request, without the model name."""
    messages = F.col(messages) if isinstance(messages, str) else messages
    return F.to_json(F.struct(messages.alias("messages"), *settings))


def prompt_body() -> Column:
    """Build the :func:`chat_body` for a row of :func:`prompt_requests`."""
    messages = F.expr(
        "array(('system' AS role, system_instruction AS content), ('user' AS role, prompt AS content))"
    )
    aliased_settings = map(
        F.expr,
        (
            "candidate_count AS n",
            "max_output_tokens AS max_tokens",
            "stop_sequences AS stop",
        ),
    )
    return chat_body(
        messages,
        "temperature",
        "top_p",
        "top_k",
        "seed",
        "presence_penalty",
        "frequency_penalty",
        *aliased_settings,
    )


def summary_body() -> Column:
    """Build the :func:`chat_body` for a ``ready`` row of :func:`summary_requests`."""
    return chat_body(
        F.expr(
            "array(('user' AS role, transform(contents, part -> ('text' AS type, part AS text)) AS content))"
        )
    )


def image_body() -> Column:
    """Build the :func:`chat_body` for a row of :func:`image_requests`."""
    text_part = "('text' AS type, instruction AS text, NULL AS image_url)"
    image_part = "('image_url' AS type, NULL AS text, struct('data:image/jpeg;base64,' || image_base64 AS url) AS image_url)"
    return chat_body(
        F.expr(f"array((role, array({text_part}, {image_part}) AS content))"),
        *asdict(VisionSettings()),
    )


def _as_columns(settings: TextSettings | VisionSettings) -> list[Column]:
    values = {
        name: list(value) if isinstance(value, tuple) else value
        for name, value in asdict(settings).items()
    }
    return [
        F.lit(values[field.name]).cast(_SQL_TYPES[field.type]).alias(field.name)
        for field in fields(settings)
    ]
