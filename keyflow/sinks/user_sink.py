"""Writing through a caller-defined sink with a connection lifecycle.

A sink is a factory of writers with ``open(partition_id, epoch_id) -> bool``,
``process(row)`` and ``close(error)``: the protocol of ``writeStream.foreach``. The same writer
serves tables, one writer per partition, so one piece of code covers both. A writer opens its
connection in ``open``, uses it per row (or buffers rows and sends them in batches), and
releases it in ``close``, also after an error.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyflow.sources.files import open_folder


def write_table(df: DataFrame, make_writer: Callable[[], Any]) -> None:
    """Write every partition of a table through a new writer from ``make_writer``."""
    def run(rows: Iterable) -> None:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        writer = make_writer()
        error = None
        if not writer.open(ctx.partitionId() if ctx else 0, 0):
            return
        try:
            for r in rows:
                writer.process(r)
        except Exception as e:
            error = e
            raise
        finally:
            writer.close(error)
    df.foreachPartition(run)


def write_stream(stream: DataFrame, make_writer: Callable[[], Any], checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write a stream through writers from ``make_writer`` (``writeStream.foreach``)."""
    w = stream.writeStream.foreach(make_writer()).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


class JsonLinesWriter:
    """A file-backed writer: each (partition, epoch) opens its own JSON-lines file in ``folder``,
    the address of a folder that every executor can reach.

    Rows are buffered and flushed every ``flush_every`` rows; the file appears under its final
    name only when closed without error, so a retried task leaves no partial file behind.
    """

    def __init__(self, folder: str, flush_every: int = 1000):
        self.folder = folder
        self.flush_every = flush_every

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.files, top = open_folder(self.folder)
        self.files.create_dir(top, recursive=True)
        self.final = f"{top}/part-{epoch_id:05d}-{partition_id:05d}.jsonl"
        self.temp = f"{top}/.{uuid.uuid4().hex}.tmp"
        self.handle = self.files.open_output_stream(self.temp)
        self.buffer: list[str] = []
        return True

    def process(self, row) -> None:
        self.buffer.append(json.dumps(row.asDict(), ensure_ascii=False, default=str))
        if len(self.buffer) >= self.flush_every:
            self._flush()

    def _flush(self) -> None:
        self.handle.write("".join(line + "\n" for line in self.buffer).encode())
        self.buffer = []

    def close(self, error) -> None:
        if error is None:
            self._flush()
        self.handle.close()
        if error is None:
            self.files.move(self.temp, self.final)
        else:
            self.files.delete_file(self.temp)
