"""Build chat histories from saved turns and a log of request events.

Saved ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``. In the log of ``events``, a request (``conv_id``,
``request_id``) has a ``prompt`` or ``clear`` at ``seq`` 0 and its reply's chunks from ``seq`` 1 up to the first that is
``done``. Events may be duplicated, missing or out of order. A conversation is collected into a single array only when
the output requires it, namely for the message list sent to a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.arrays import collect_list_ordered
from quayside.functions.strings import trim_to_null
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import (
    Slices,
    range_slices,
    sum_before,
    with_running_aggregates,
)
from quayside.runtime import materialize, repartition_if_small

REQUEST_KEY = ["conv_id", "request_id"]
TURN_COLUMNS = ["conv_id", "turn", "role", "text"]

# Chunks are pre-aggregated in runs of this size, so that a very long reply is not sorted by a single task.
RUN_LENGTH = 1024


def summarize_requests(events: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Return one row per request with ``is_clear``, the trimmed ``prompt`` (null if blank) and the reply status.

    ``text`` concatenates the first ``chunk_count`` chunks, up to the end of the reply or its first gap. ``reply``
    equals ``text`` if it is complete; ``ended`` is true if any of the ``chunks_seen`` was marked ``done``.
    """
    contiguous_chunks = "filter(chunks, (chunk, i) -> chunk.seq - i - 1 = skipped AND (chunk.seq > last_seq) IS NOT TRUE)"
    runs = (
        events.where("seq = 0 OR (kind = 'chunk' AND seq > 0)")
        .groupBy(
            *REQUEST_KEY,
            F.expr(f"int((seq - 1) div {run_length} * {run_length}) AS skipped"),
        )
        .agg(
            F.expr("bool_or(seq = 0 AND kind = 'clear') AS is_clear"),
            F.expr("max(if(seq = 0 AND kind = 'prompt', text, NULL)) AS prompt"),
            F.expr("min(if(seq > 0 AND done, seq, NULL)) AS last_seq"),
            F.expr(
                "sort_array(collect_set(if(seq > 0, struct(seq, text), NULL))) AS chunks"
            ),
        )
        .withColumn("unbroken", F.expr(contiguous_chunks))
        .withColumn(
            "run",
            F.expr(
                "struct(skipped, size(unbroken) AS size, array_join(unbroken.text, '') AS text)"
            ),
        )
    )
    requests = runs.groupBy(*REQUEST_KEY).agg(
        F.bool_or("is_clear").alias("is_clear"),
        trim_to_null(F.max("prompt")).alias("prompt"),
        F.min("last_seq").alias("last_seq"),
        F.expr("int(sum(size(chunks))) AS chunks_seen"),
        F.sort_array(F.collect_list("run")).alias("runs"),
    )
    # A run extends the reply only if it is contiguous with the preceding runs and the reply has not ended yet.
    contiguous_count = "aggregate(runs, 0, (n, run) -> if(n = run.skipped AND n IS DISTINCT FROM last_seq, n + run.size, n))"
    return (
        requests.withColumn("chunk_count", F.expr(contiguous_count))
        .withColumn(
            "text",
            F.expr(
                "array_join(filter(runs, run -> run.skipped < chunk_count).text, '')"
            ),
        )
        .withColumns(
            {
                "reply": F.expr("if(chunk_count = last_seq, text, NULL)"),
                "ended": F.isnotnull("last_seq"),
            }
        )
        .drop("runs", "last_seq")
    )


def assemble_replies(events: DataFrame) -> DataFrame:
    """Return ``chunk_count`` and the concatenated ``reply`` for each complete reply, with or without a prompt."""
    requests = summarize_requests(events.where("seq > 0"))
    return requests.where("reply IS NOT NULL").select(
        *REQUEST_KEY, "chunk_count", "reply"
    )


def find_incomplete_replies(events: DataFrame) -> DataFrame:
    """Return the prompts without a complete reply, with the ``reason`` and the partial reply up to the first gap."""
    reason = "CASE WHEN chunks_seen = 0 THEN 'no_reply' WHEN ended THEN 'gap' ELSE 'cut_off' END"
    incomplete = summarize_requests(events).where(
        "prompt IS NOT NULL AND reply IS NULL"
    )
    return incomplete.selectExpr(
        *REQUEST_KEY,
        "prompt",
        "chunks_seen",
        f"{reason} AS reason",
        "text AS partial_reply",
    )


def read_requests(events: DataFrame) -> DataFrame:
    """Materialize the clear requests and non-blank prompts, with any complete ``reply``, for the operators below."""
    requests = summarize_requests(events).where("is_clear OR prompt IS NOT NULL")
    return materialize(requests.select(*REQUEST_KEY, "is_clear", "prompt", "reply"))


def append_exchanges(turns: DataFrame, requests: DataFrame) -> DataFrame:
    """Append a ``user`` and a ``model`` turn to the saved turns for each answered prompt, ignoring clear requests."""
    return _append_exchanges(turns, requests, range_slices(requests, "request_id"))


def replay_history(turns: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply all requests and return the turns that follow each conversation's last clear request."""
    last_clears = (
        requests.where("is_clear")
        .groupBy("conv_id")
        .agg(F.max("request_id").alias("cleared_at"))
    )
    retained_turns = lookup_join(turns, last_clears, ["conv_id"], salt_by="turn").where(
        "cleared_at IS NULL"
    )
    retained_requests = lookup_join(
        requests, last_clears, ["conv_id"], salt_by="request_id"
    )
    retained_requests = retained_requests.where(
        "cleared_at IS NULL OR request_id > cleared_at"
    )
    return _append_exchanges(
        retained_turns, retained_requests, range_slices(requests, "request_id")
    ).select(*TURN_COLUMNS)


def assign_turn_numbers(
    lengths: DataFrame, requests: DataFrame, slices: Slices
) -> DataFrame:
    """Return two turns per answered prompt, numbered starting from the conversation's current ``length``."""
    answered = requests.where("prompt IS NOT NULL AND reply IS NOT NULL")
    exchanges = answered.selectExpr(*REQUEST_KEY, "prompt", "reply", "2L AS length")
    # Seed the running sum with the existing turn count, as a row with a null request_id so that it sorts first.
    timeline = exchanges.unionByName(lengths, allowMissingColumns=True)
    numbered = with_running_aggregates(
        timeline,
        by=["conv_id"],
        order="request_id",
        slices=slices,
        earlier=sum_before("length"),
    )
    return _exchanges_to_turns(
        numbered.where("request_id IS NOT NULL"), F.col("earlier")
    )


def chat_requests(
    turns: DataFrame, requests: DataFrame, only_unanswered: bool = False
) -> DataFrame:
    """Build the ``messages`` to send for each prompt: the full history as of that request, followed by the prompt.

    Clear requests split a conversation into sessions. The history is built once per session, then filtered to the
    messages that precede each prompt.
    """
    prior_clear_count = sum_before(F.col("is_clear").cast("int"))
    sessionized = with_running_aggregates(
        requests, by=["conv_id"], order="request_id", clears=prior_clear_count
    )
    prompts = materialize(sessionized.where("prompt IS NOT NULL"))
    saved_turns = turns.selectExpr(
        "conv_id", "0L AS clears", "bigint(NULL) AS request_id", "turn", "role", "text"
    )
    new_turns = _exchanges_to_turns(
        prompts.where("reply IS NOT NULL"), F.lit(0), "clears"
    )
    entry = F.struct("request_id", _message().alias("message"))
    histories = saved_turns.unionByName(new_turns).groupBy("conv_id", "clears")
    histories = histories.agg(
        collect_list_ordered(entry, F.struct("request_id", "turn")).alias("history")
    )

    selected_prompts = (
        prompts.where("reply IS NULL") if only_unanswered else prompts
    ).select(*REQUEST_KEY, "clears", "prompt")
    prior_messages = "filter(history, entry -> entry.request_id IS NULL OR entry.request_id < request_id).message"
    messages = F.expr(
        f"concat(coalesce({prior_messages}, array()), array(('user' AS role, prompt AS content)))"
    )
    joined = lookup_join(
        repartition_if_small(selected_prompts, *REQUEST_KEY),
        histories,
        ["conv_id", "clears"],
        salt_by="request_id",
    )
    return _with_message_count(joined.withColumn("messages", messages), REQUEST_KEY)


def to_chat_messages(turns: DataFrame) -> DataFrame:
    """Collect each history into a list of ``(role, content)``. Only the role ``model`` is renamed, to ``assistant``."""
    histories = turns.groupBy("conv_id").agg(
        collect_list_ordered(_message(), "turn").alias("messages")
    )
    return _with_message_count(histories, ["conv_id"])


def to_content_parts(turns: DataFrame) -> DataFrame:
    """Collect each history into a list of ``(role, parts)``.

    Turns with a role other than ``user`` or ``model`` are excluded and counted in ``dropped_turns``.
    """
    content = F.expr(
        "if(role IN ('user', 'model'), struct(role, array(struct(text)) AS parts), NULL)"
    )
    dropped_count = F.count_if(F.isnull(content)).cast("int")
    return turns.groupBy("conv_id").agg(
        collect_list_ordered(content, "turn").alias("contents"),
        dropped_count.alias("dropped_turns"),
    )


def _message() -> Column:
    return F.expr(
        "struct(if(role = 'model', 'assistant', role) AS role, text AS content)"
    )


def _with_message_count(df: DataFrame, key: list[str]) -> DataFrame:
    return df.select(*key, F.size("messages").alias("message_count"), "messages")


def _exchanges_to_turns(
    exchanges: DataFrame, first_turn: Column, *passthrough_columns: str
) -> DataFrame:
    turn_pair = F.expr(
        "stack(2, 0, 'user', prompt, 1, 'model', reply) AS (step, role, text)"
    )
    turns = exchanges.select(
        *REQUEST_KEY, *passthrough_columns, first_turn.alias("first_turn"), turn_pair
    )
    return turns.selectExpr(
        *REQUEST_KEY,
        *passthrough_columns,
        "bigint(first_turn + step) AS turn",
        "role",
        "text",
    )


def _append_exchanges(
    turns: DataFrame, requests: DataFrame, slices: Slices
) -> DataFrame:
    lengths = turns.groupBy("conv_id").agg((F.max("turn") + 1).alias("length"))
    return turns.select(*TURN_COLUMNS).unionByName(
        assign_turn_numbers(lengths, requests, slices), allowMissingColumns=True
    )
