"""Running bounded replays of streaming queries and collecting what they wrote.

A replay reads its input folder as a stream with ``availableNow``: everything present is
processed in one or more micro-batches and the query stops, keeping its checkpoint so a later run
continues where it left off. Live jobs pass their own trigger (e.g. every 5 seconds) instead.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

RUNNING = ("Processing new data", "No new data but cleaning up state")  # Spark's words while a batch runs


def _trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or {"availableNow": True}))


def to_files(stream: DataFrame, out: str, checkpoint: str, *, fmt: str = "parquet",
             trigger: dict | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append the stream to files; Spark's file sink commits each batch once via its log."""
    writer = (stream.writeStream.format(fmt).option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append").partitionBy(*partition_by))
    return _trigger(writer, trigger).start()


def to_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, *,
               output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``handler(batch_df, batch_id)``."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    return _trigger(writer, trigger).start()


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a bounded query to stop, surfacing its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Let a continuously triggered query read all its input and fire its timers, then stop it.

    Used for jobs whose output is produced by processing-time timers, at most ``seconds`` after
    the input ends. Such a query keeps running batches, so it is done when a batch that began that
    long after the last input has ended. A query that fails or stops earlier is an error.

    The query is stopped within the next batch, which the next start runs again, with the same result. After
    a stop between batches, Spark would run none before new input arrives, and timers would wait for it.
    """
    def alive() -> None:
        if query.exception() is not None:
            raise query.exception()
        if not query.isActive:
            raise RuntimeError("The stream stopped before its input was read")
        time.sleep(0.2)

    while query.lastProgress is None or query.status["isDataAvailable"]:
        alive()
    due = datetime.now(timezone.utc) + timedelta(seconds=seconds)
    while datetime.fromisoformat(query.lastProgress["timestamp"]) < due:
        alive()
    while query.status["message"] not in RUNNING:
        alive()
    query.stop()  # what the interrupted batch raises is of no account: nothing of it is kept
