"""An exactly-once streaming sink that writes to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.runtime import materialize, scratch
from quayside.sources.store import Commit, Store


def run_stream(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[Commit, DataFrame], None],
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call ``write_batch`` on each micro-batch within an append commit, applying ``preprocess`` first if given.

    Each commit records its batch ID, so a batch that Spark replays after a restart is detected and skipped. The query
    stops once it has processed all available input, unless ``spark.quayside.stream.interval`` (such as ``1 minute``)
    sets a processing-time trigger. Either way, the next run resumes from the checkpoint.

    Intermediate tables are removed after each batch. Once the current snapshot reaches
    ``spark.quayside.stream.compactAfter`` commits, they are compacted into one to keep reads cheap.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch(store.spark, free_shuffles=False):
            # Materialize replayed batches too, because evaluating them is what updates the query's streaming state.
            df = materialize(preprocess(batch) if preprocess else batch, store.spark)
            latest_commit = store.latest()
            if (
                latest_commit is None
                or latest_commit.notes.get("batch_id", -1) < batch_id
            ):
                with store.commit(append=True, batch_id=batch_id) as commit:
                    write_batch(commit, df)
        if len(store.current()) >= int(
            store.spark.conf.get("spark.quayside.stream.compactAfter", "64")
        ):
            store.compact()

    interval = store.spark.conf.get("spark.quayside.stream.interval", None)
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.path}/progress"
    )
    query = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
