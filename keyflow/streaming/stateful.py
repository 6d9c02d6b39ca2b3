"""Keyed state and timers across micro-batches with ``transformWithState``.

A key's new rows reach its processor one by one in the caller's order. Spark's external sorter puts them in that
order and spills what exceeds its memory, so a hot key's batch is never held whole. Rows are turned into Python
values before they are shuffled, where a hot key's are still spread over tasks. State and timers are
checkpointed with the stream, so a restart continues with them.
"""

from __future__ import annotations

import json
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, StructType

SORT_MEMORY_MB = 256
ROWS_PER_PACK = 256


class Context:
    """What a processor sees of its key: ``state``, a dict kept across batches, the time and the pending timers."""

    def __init__(self, state: dict, timers: Iterable[int], now_ms: int):
        self.state = state
        self.timers = set(timers)
        self.now_ms = now_ms

    @property
    def timer(self) -> int | None:
        """The next deadline, or None if no timer is pending."""
        return min(self.timers, default=None)

    def set_timer(self, deadline_ms: int) -> None:
        """Add a timer; one that is pending for this time already stays."""
        self.timers.add(int(deadline_ms))

    def delete_timer(self, deadline_ms: int | None = None) -> None:
        """Remove the timer for a deadline, or all of the key's timers."""
        self.timers = set() if deadline_ms is None else self.timers - {int(deadline_ms)}


class KeyedProcessor:
    """A caller's per-key processing with state and any number of timers per key.

    ``process`` sees each row in order; ``on_timer`` runs for each timer that expires. Both return output rows
    as dicts. A timer that is due when new rows arrive fires before them.
    """

    def process(self, key: tuple, row: dict, ctx: Context) -> Iterable[dict]:
        raise NotImplementedError

    def on_timer(self, key: tuple, deadline_ms: int, ctx: Context) -> Iterable[dict]:
        return ()


class _StateMap(KeyedProcessor):
    """A function ``(row, state) -> (rows, new state)`` as a processor."""

    def __init__(self, fn: Callable[[dict, Any], tuple[Iterable[dict], Any]]):
        self.fn = fn

    def process(self, key: tuple, row: dict, ctx: Context) -> Iterable[dict]:
        rows, ctx.state["value"] = self.fn(row, ctx.state.get("value"))
        return rows


def _packs(keys: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack rows, whose first ``keys`` columns are their key, by key: the key and some of its rows as pickled tuples."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.columns)))
            places: dict[str, list[int]] = {}
            for place, row in enumerate(rows):
                places.setdefault(repr(row[:keys]), []).append(place)
            parts = [found[i:i + ROWS_PER_PACK] for found in places.values() for i in range(0, len(found), ROWS_PER_PACK)]
            first = batch.take(pa.array([part[0] for part in parts], pa.int64()))
            packed = pa.array([pickle.dumps([rows[place] for place in part], -1) for part in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([*first.columns[:keys], packed], names=[*batch.schema.names[:keys], "rows"])
    return pack


class _Stateful(StatefulProcessor):
    """Runs a processor on Spark's state and timers. State is kept as JSON text, beside the pending deadlines."""

    def __init__(self, processor: KeyedProcessor, fields: Sequence[str], order: Sequence[str], columns: Sequence[str],
                 ttl_ms: int | None):
        self.processor, self.fields, self.columns, self.ttl_ms = processor, list(fields), list(columns), ttl_ms
        self.order = [self.fields.index(column) for column in order]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stored = handle.getValueState("state", "text string, timers array<bigint>", self.ttl_ms)

    def _open(self, now_ms: int) -> Context:
        text, timers = self.stored.get() if self.stored.exists() else ("{}", [])
        self.before = set(timers)
        return Context(json.loads(text), timers, now_ms)

    def _close(self, ctx: Context) -> None:
        for deadline in self.before - ctx.timers:
            self.handle.deleteTimer(deadline)
        for deadline in ctx.timers - self.before:
            self.handle.registerTimer(deadline)
        self.stored.update((json.dumps(ctx.state), sorted(ctx.timers)))

    def _rows(self, found: Iterable[dict]) -> Iterator[Row]:
        for row in found:
            yield Row(*self.columns)(*[row.get(column) for column in self.columns])

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        from pyspark.serializers import CPickleSerializer
        from pyspark.shuffle import ExternalSorter
        ctx = self._open(timerValues.getCurrentProcessingTimeInMs())
        for deadline in sorted(due for due in ctx.timers if due <= ctx.now_ms):
            ctx.delete_timer(deadline)
            yield from self._rows(self.processor.on_timer(key, deadline, ctx))
        in_order = ExternalSorter(SORT_MEMORY_MB, CPickleSerializer()).sorted(
            (row for pack in rows for row in pickle.loads(pack[-1])), key=itemgetter(*self.order))
        for row in in_order:
            yield from self._rows(self.processor.process(key, dict(zip(self.fields, row)), ctx))
        self._close(ctx)

    def handleExpiredTimer(self, key: tuple, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        ctx, deadline = self._open(timerValues.getCurrentProcessingTimeInMs()), expiredTimerInfo.getExpiryTimeInMs()
        if deadline in ctx.timers:
            ctx.delete_timer(deadline)
            self.before.discard(deadline)  # Spark removes a timer that has expired
            yield from self._rows(self.processor.on_timer(key, deadline, ctx))
            self._close(ctx)


@contextmanager
def _sent_whole(*modules: str | None) -> Iterator[None]:
    """Send classes and functions of these modules by value.

    Spark also loads a processor in a Python process beside its driver, which does not get the files
    that ``addPyFile`` ships.
    """
    found = {name: sys.modules[name] for name in modules if name in sys.modules and name != "__main__"}
    for module in found.values():
        cloudpickle.register_pickle_by_value(module)
    try:
        yield
    finally:
        for module in found.values():
            cloudpickle.unregister_pickle_by_value(module)


def keyed_process(stream: DataFrame, key: Sequence[str], order: Sequence[str], processor: KeyedProcessor,
                  output_schema: str, ttl_ms: int | None = None, timers: bool = True) -> DataFrame:
    """Run ``processor`` per key with state and processing-time timers across micro-batches.

    An expired timer is delivered in the first micro-batch that runs after its deadline. With ``ttl_ms`` the
    state of a key that had no rows or timers for that long is dropped. A query with timers runs until it is
    stopped, whatever its trigger; without ``timers`` it may end with its input.
    """
    columns = StructType.fromDDL(output_schema).fieldNames()
    fields = [*key, *(name for name in stream.columns if name not in key)]
    packed = StructType([stream.schema[name] for name in key]).add("rows", BinaryType())
    with _sent_whole(__name__, type(processor).__module__, getattr(getattr(processor, "fn", None), "__module__", None)):
        return stream.select(*fields).mapInArrow(_packs(len(key)), packed).groupBy(*key).transformWithState(
            _Stateful(processor, fields, order, columns, ttl_ms), output_schema, "Append", "ProcessingTime" if timers else "None")


def keyed_state_map(df: DataFrame, key: Sequence[str], order: Sequence[str],
                    fn: Callable[[dict, Any], tuple[Iterable[dict], Any]],
                    output_schema: str) -> DataFrame:
    """Map each row and its key's state to output rows and a new state, in ``order`` per key.

    ``fn(row, state) -> (rows, new_state)``; state starts as None and must be JSON-serialisable.
    Works on streams (state checkpointed across micro-batches) and on tables (one pass per key).
    """
    if df.isStreaming:
        return keyed_process(df, key, order, _StateMap(fn), output_schema, timers=False)

    # Tables: cluster each key's rows together in order and stream through them with the state
    # carried across Arrow batches, so no key is ever held in memory as a whole.
    from keyflow.operators.user_functions import arrow_schema, fold_clustered

    struct, arrow = arrow_schema(df, output_schema)

    def step(rec: dict, state: Any):
        emitted, state = fn(rec, state)
        return list(emitted), state

    ordered_rows = df.repartition(*key).sortWithinPartitions(*key, *order)
    return ordered_rows.mapInArrow(fold_clustered(list(key), step, arrow), struct)
