"""Offline tests for model service calls. Prompts, replies and the API key are synthetic."""

import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.functions.encoders import BigramEncoder, OnnxEncoder
from quayside.operators import model_requests
from quayside.operators.model_requests import TextSettings, VisionSettings
from quayside.operators.service_calls import call_service
from quayside.plans import (
    books_sql,
    chats_sql,
    generation,
    generation_sql,
    questions_sql,
)
from quayside.runtime import session_settings
from quayside.sources.files import FILE_SCHEMA, Folder
from quayside.sources.http import HttpClient, Response
from quayside.sources.services import (
    ChatModel,
    ServiceNotConfiguredError,
    SpeechService,
    configured_chat_model,
    configured_encoder,
)
from tests.support import assert_same_rows, run_sql, write_tables


def make_uppercase_service(log_path, failing_requests):
    class UppercaseService:
        name, connections = "shouting", 2

        def connect(self):
            def handle_request(request):
                with open(log_path, "a") as log_file:
                    log_file.write(f"{request}\n")
                if request in failing_requests:
                    raise OSError("overloaded")
                return request.upper()

            return handle_request

    return UppercaseService()


def test_call_service_deduplicates_requests_and_retries_only_failures(
    spark, tmp_path, store
):
    df = spark.range(200).withColumn("word", F.expr("'w' || id % 40"))
    log_path = tmp_path / "calls.txt"
    first_df = call_service(
        df,
        F.col("word"),
        ["id"],
        make_uppercase_service(log_path, {"w7"}),
        store,
        calls_per_task=2,
    )
    assert sorted(first_df.where("id < 2 OR id = 7").collect()) == [
        (0, "shouting", "W0", None),
        (1, "shouting", "W1", None),
        (7, "shouting", None, "OSError: overloaded"),
    ]
    assert sorted(log_path.read_text().split()) == sorted(f"w{i}" for i in range(40))

    retry_df = call_service(
        df, F.col("word"), ["id"], make_uppercase_service(log_path, set()), store
    )
    assert log_path.read_text().split()[40:] == ["w7"]
    assert sorted(retry_df.collect()) == [
        (i, "shouting", f"W{i % 40}", None) for i in range(200)
    ]


def test_chat_client_retries_transient_errors_but_not_bad_requests(monkeypatch):
    statuses, sent_requests = [429, 503, 200, 400], []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if (status := statuses.pop(0)) != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "", None, io.BytesIO()
            )
        response = io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "hello"}}]}).encode()
        )
        response.status = status
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("CHAT_KEY", "not-a-real-key")
    client = HttpClient(first_pause_seconds=0)
    complete = ChatModel(
        "https://chat.example/v1", "small", "CHAT_KEY", post=client
    ).connect()
    assert complete('{"messages": []}') == "hello"
    assert json.loads(sent_requests[0].data) == {"model": "small", "messages": []}
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-real-key"
    with pytest.raises(OSError, match="400"):
        complete("{}")
    assert len(sent_requests) == 4


def test_chat_model_is_built_from_spark_conf(spark):
    conf = {
        "spark.quayside.chat.url": "https://chat.example/v1",
        "spark.quayside.chat.model": "small",
    }
    with session_settings(spark, conf):
        assert configured_chat_model(spark) == ChatModel(
            "https://chat.example/v1", "small"
        )


def test_remote_encoder_preserves_input_order(spark):
    def fake_post(url, data, headers):
        items = [
            {"index": i, "embedding": [len(text), 0]}
            for i, text in enumerate(json.loads(data)["input"])
        ]
        return Response(200, json.dumps({"data": items[::-1]}).encode())

    conf = {"url": "https://embed.example/v1", "model": "small", "dimension": "2"}
    with session_settings(
        spark, {f"spark.quayside.encoder.{name}": value for name, value in conf.items()}
    ):
        encoder = replace(configured_encoder(spark), post=fake_post)
    assert encoder.load()(["a", "abc"]).tolist() == [[1, 0], [3, 0]]


def test_request_bodies(spark):
    def parse_body(requests_df, column):
        return json.loads(requests_df.select(column).first()[0])

    files_df = spark.createDataFrame([(1, "a", b"hi")], FILE_SCHEMA)
    instruction = {"type": "text", "text": "Do it."}
    summary = parse_body(
        model_requests.summary_requests(files_df, "Do it."),
        model_requests.summary_body(),
    )
    assert summary == {
        "messages": [
            {"role": "user", "content": [{"type": "text", "text": "hi"}, instruction]}
        ]
    }
    image = parse_body(
        model_requests.image_requests(files_df, "Do it.", VisionSettings(top_k=3)),
        model_requests.image_body(),
    )
    assert image["messages"][0]["content"] == [
        instruction,
        {"type": "image_url", "image_url": {"url": "data:image/jpeg;base64,aGk="}},
    ]
    assert image["top_k"] == 3
    prompts_df = model_requests.prompt_requests(
        spark.sql("SELECT 1 AS id, ' why ' AS text"), "id", TextSettings()
    )
    prompt = parse_body(prompts_df, model_requests.prompt_body())
    assert (prompt["messages"][1], prompt["max_tokens"], prompt["stop"]) == (
        {"role": "user", "content": "why"},
        500,
        ["STOP!"],
    )


@pytest.mark.parametrize(
    ("job", "keys", "sql"),
    [
        (
            generation.generate_chat_replies,
            "conv_id, request_id",
            f"({chats_sql.UNFINISHED_REPLIES})",
        ),
        (
            generation.summarize_documents,
            "file_id",
            f"({generation_sql.SUMMARY_REQUESTS}) WHERE status = 'ready'",
        ),
        (generation.describe_images, "file_id", f"({generation_sql.IMAGE_REQUESTS})"),
        (
            generation.generate_answers,
            "query_id",
            f"({generation_sql.PROMPT_REQUESTS})",
        ),
    ],
    ids=["replies", "summaries", "descriptions", "answers"],
)
def test_generation_job_requires_model_and_sends_all_requests(
    spark, odd_dir, tmp_path, job, keys, sql
):
    with pytest.raises(ServiceNotConfiguredError, match="spark.quayside.chat.url"):
        job(spark, odd_dir)
    results_df = job(
        spark, odd_dir, model=make_uppercase_service(tmp_path / "calls.txt", set())
    )
    expected = run_sql(
        f"SELECT {keys}, 'shouting' AS service, NULL AS error FROM {sql}", odd_dir
    )
    assert_same_rows(results_df.select(*keys.split(", "), "service", "error"), expected)


def test_speech_synthesis_marks_clauses_failed_without_audio(
    spark, odd_dir, tmp_path, monkeypatch
):
    with pytest.raises(ServiceNotConfiguredError, match="spark.quayside.speech.url"):
        generation.synthesize_speech(spark, odd_dir)
    failing_service = SpeechService(
        "{text}",
        "mute",
        Folder.at(spark, str(tmp_path)),
        fetch=lambda _: Response(404, b""),
    )
    monkeypatch.setattr(
        generation, "configured_speech_service", lambda *_: failing_service
    )
    expected = run_sql(
        f"SELECT clause, false AS success FROM ({books_sql.SPEECH_MANIFEST})", odd_dir
    )
    assert_same_rows(
        generation.synthesize_speech(spark, odd_dir).select("clause", "success"),
        expected,
    )


def test_speech_synthesis_downloads_audio_to_store(spark, tmp_path, store):
    (tmp_path / "zh-TW-早 安").write_bytes(b"audio")
    data_dir = write_tables(
        tmp_path, {"books": [{"book_id": 1, "text": "早 安，早 安。"}]}
    )
    with session_settings(
        spark, {"spark.quayside.speech.url": f"file://{tmp_path}/{{lang}}-{{text}}"}
    ):
        [row] = generation.synthesize_speech(spark, data_dir, store.path).collect()
    assert row.success and row.link.startswith(f"file://{store.path}/audio/")
    assert Path(row.link.removeprefix("file://")).read_bytes() == b"audio"


def test_embedding_requires_encoder(spark, odd_dir):
    with pytest.raises(ServiceNotConfiguredError, match="spark.quayside.encoder"):
        generation.embed_with_language_model(spark, odd_dir)
    embeddings_df = generation.embed_with_language_model(
        spark, odd_dir, encoder=BigramEncoder()
    )
    assert_same_rows(
        embeddings_df.drop("encoder"), run_sql(questions_sql.FILE_INDEX, odd_dir)
    )


def test_onnx_encoder_pools_all_tokens_without_truncation(tmp_path, monkeypatch):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "tea": 1, "茶": 2, "ship": 3}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    embeddings = np.array([[9.0, 9.0], [1.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    fake_session = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, inputs: [embeddings[inputs["input_ids"]]],
    )
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_: fake_session)
    encode = OnnxEncoder(str(tmp_path), 2, pooling="mean", max_tokens=3).load()
    assert encode(["tea", "茶", "", "tea " * 9 + "ship"]).tolist() == [
        [1, 0],
        [1, 0],
        [0, 0],
        [0.9, 0.1],
    ]
