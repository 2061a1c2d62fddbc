"""Remote model services, configured through the Spark session.

- ``spark.quayside.chat.url`` and ``.model``: the chat completions endpoint and model name.
- ``spark.quayside.chat.keyVariable``: the environment variable that holds its API key on the executors, if any.
- ``spark.quayside.speech.url``: a URL template with ``{lang}`` and ``{text}`` placeholders that returns MP3 audio.
- ``spark.quayside.encoder.folder`` and ``.dimension``: a pretrained sentence encoder and its embedding dimension.
- ``spark.quayside.encoder.url``, ``.model`` and ``.keyVariable``: an embeddings endpoint to use instead of a folder.

A job whose service is not configured raises :class:`ServiceNotConfiguredError` before it does any work.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import SparkSession

from quayside.functions.encoders import Encode, Encoder, OnnxEncoder
from quayside.sources.files import Folder
from quayside.sources.http import HttpClient, Response


class ServiceNotConfiguredError(LookupError):
    """Raised when a job requires a model service that is not configured in the session."""


class Service(Protocol):
    """A picklable service definition. Cached responses are reused for services with the same ``name``."""

    name: str
    connections: int

    def connect(self) -> Callable[[str], str]:
        """Return a request-to-response function, which each task calls from up to ``connections`` threads."""


@dataclass(frozen=True)
class ChatModel:
    """A client for a hosted or self-hosted model served through the chat completions API."""

    url: str
    name: str
    key_variable: str | None = None
    connections: int = 4
    post: Callable[..., Response] = HttpClient()

    def connect(self) -> Callable[[str], str]:
        headers = _json_headers(self.key_variable)

        def complete(request: str) -> str:
            response = self.post(
                self.url,
                json.dumps({"model": self.name, **json.loads(request)}).encode(),
                headers,
            )
            return (
                json.loads(response.content())["choices"][0]["message"]["content"] or ""
            )

        return complete


@dataclass(frozen=True)
class RemoteEncoder:
    """A sentence encoder backed by a remote embeddings endpoint. Sends one request per batch of texts."""

    url: str
    name: str
    dimension: int
    key_variable: str | None = None
    post: Callable[..., Response] = HttpClient()

    def load(self) -> Encode:
        headers = _json_headers(self.key_variable)

        def encode(texts: list[str]) -> np.ndarray:
            response = self.post(
                self.url,
                json.dumps({"model": self.name, "input": texts}).encode(),
                headers,
            )
            items = sorted(
                json.loads(response.content())["data"], key=lambda item: item["index"]
            )
            return np.array([item["embedding"] for item in items])

        return encode


@dataclass(frozen=True)
class SpeechService:
    """A text-to-speech client that downloads each request's audio to ``folder`` and returns the file URI."""

    url: str
    name: str
    folder: Folder
    connections: int = 4
    fetch: Callable[[str], Response] = HttpClient()

    def connect(self) -> Callable[[str], str]:
        def synthesize(request: str) -> str:
            clause = json.loads(request)
            audio = self.fetch(
                self.url.format(lang=clause["lang"], text=clause["encoded"])
            ).content()
            # File names are hashes, so a two-character prefix shards them evenly across subfolders.
            relative_path = f"{clause['file_name'][:2]}/{clause['file_name']}"
            self.folder.write(relative_path, audio)
            return f"{self.folder.uri}/{relative_path}"

        return synthesize


def configured_chat_model(spark: SparkSession) -> Service:
    url, model = (
        _get_required_conf(spark, f"spark.quayside.chat.{name}")
        for name in ("url", "model")
    )
    return ChatModel(
        url, model, spark.conf.get("spark.quayside.chat.keyVariable", None)
    )


def configured_speech_service(spark: SparkSession, folder: str) -> Service:
    url = _get_required_conf(spark, "spark.quayside.speech.url")
    return SpeechService(url, url.partition("?")[0], Folder.at(spark, folder))


def configured_encoder(spark: SparkSession) -> Encoder:
    prefix = "spark.quayside.encoder"
    if url := spark.conf.get(f"{prefix}.url", None):
        model = _get_required_conf(spark, f"{prefix}.model")
        key_variable = spark.conf.get(f"{prefix}.keyVariable", None)
        return RemoteEncoder(
            url,
            model,
            int(_get_required_conf(spark, f"{prefix}.dimension")),
            key_variable,
        )
    return OnnxEncoder(
        _get_required_conf(spark, f"{prefix}.folder"),
        int(_get_required_conf(spark, f"{prefix}.dimension")),
    )


def _json_headers(key_variable: str | None) -> dict[str, str]:
    """Build JSON request headers. The API key is read on the executor to keep it out of plans, configs and logs."""
    authorization = (
        {"Authorization": f"Bearer {os.environ[key_variable]}"} if key_variable else {}
    )
    return {"Content-Type": "application/json", **authorization}


def _get_required_conf(spark: SparkSession, key: str) -> str:
    if value := spark.conf.get(key, None):
        return value
    raise ServiceNotConfiguredError(
        f"This job needs a model that the library does not ship. Set {key}."
    )
