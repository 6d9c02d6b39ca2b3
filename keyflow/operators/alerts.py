"""Keyed temperature alerts: jumps between consecutive readings, and rises that outlast a timer.

Both run on readings ordered by arrival (``seq``) within each sensor. The batch forms use the
bucketed scans of :mod:`keyflow.operators.ordered`, so a hot sensor is spread over many tasks.
Any comparison involving NaN is false, as on the JVM; Spark orders NaN above every number, so
each comparison here is guarded explicitly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators import ordered
from keyflow.operators.ordered import Spec
from keyflow.session import ensure_checkpoint_dir

# Alert messages of the original jobs: the zero-seeded jump alert, the state-seeded jump alert,
# and the two parts around the firing time of the rise alert.
JUMP_MESSAGE_ZERO_SEEDED = "最近两次温度差值过大"
JUMP_MESSAGE = "最近两次温差过大"
RISE_MESSAGE_INFIX = "在"
RISE_MESSAGE_SUFFIX = "温度连续上升"


def _not_nan(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.isnan(c)
    return cond


def greater(a: Column, b: Column) -> Column:
    """``a > b`` with JVM semantics: false when either side is NaN or null."""
    return F.coalesce(_not_nan(a, b) & (a > b), F.lit(False))


def less(a: Column, b: Column) -> Column:
    """``a < b`` with JVM semantics: false when either side is NaN or null."""
    return F.coalesce(_not_nan(a, b) & (a < b), F.lit(False))


def jump_alerts(readings: DataFrame, bucket: Column, *, key: str = "id",
                value: str = "temperature", order: Sequence[str] = ("seq",),
                threshold: float = 10.0, initial: float | None = None,
                message: str | None = None) -> DataFrame:
    """Readings whose value differs from the key's previous one by more than ``threshold``.

    With ``initial`` None a key's first reading only sets the state; otherwise the first reading
    is compared with ``initial``. Adds ``previous`` and ``message``.
    """
    if message is None:
        message = JUMP_MESSAGE if initial is None else JUMP_MESSAGE_ZERO_SEEDED
    d = ordered.previous(readings, [key], order, bucket, value=value,
                         out="__prev", has_out="__has")
    if initial is None:
        d = d.filter("__has")
        prev = F.col("__prev")
    else:
        prev = F.when(F.col("__has"), F.col("__prev")).otherwise(F.lit(float(initial)))
    diff = F.abs(F.col(value) - prev)
    return (d.withColumn("previous", prev)
            .filter(greater(diff, F.lit(float(threshold))))
            .withColumn("message", F.lit(message))
            .drop("__prev", "__has"))


_DEADLINES = "__seg bigint, __due bigint, __last boolean"
_TURNS = _DEADLINES + ", __block bigint, __clocks array<bigint>, __until array<bigint>, __exits array<bigint>"


def _arm(clocks: Iterable[int], interval: int, due: int | None) -> tuple[list[int], int | None]:
    """Deadlines that fire while rises at ``clocks`` arrive, and the one still pending after them.

    A rise arms ``clock + interval`` if nothing is pending; one at or after the deadline fires it first.
    """
    fired = []
    for c in clocks:
        if due is None:
            due = c + interval
        elif c >= due:
            fired.append(due)
            due = c + interval
    return fired, due


def _exits(clocks: list[int], interval: int) -> tuple[list[int], list[int]]:
    """For each deadline that can be pending before ``clocks``, the deadline pending after them.

    A deadline up to ``until[i]``, and after ``until[i-1]``, leads to ``exits[i]``. Each rise points to the
    first rise after the deadline it would arm; doubling the pointers finds where every chain ends.
    """
    c = np.unique(np.asarray(clocks, dtype=np.int64))
    after = np.searchsorted(c, c + interval)
    ends = np.where(after < len(c), after, np.arange(len(c)))
    while not np.array_equal(ends[ends], ends):
        ends = ends[ends]
    # A pending deadline was armed no later than the first clock, so it is due within one interval of it.
    reached = min(len(c), int(np.searchsorted(c, c[0] + interval)) + 1)
    exits = c[ends[:reached]] + interval
    kept = np.append(exits[1:] != exits[:-1], True)
    return c[:reached][kept].tolist(), exits[kept].tolist()


def _frames(rows: Iterable[tuple], columns: list[str], size: int = 10_000) -> Iterator[pd.DataFrame]:
    """Rows as frames of at most ``size`` rows, with nulls kept as such."""
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=columns, dtype=object)


def _tuples(batches: Iterable[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    for pdf in batches:
        yield from zip(*(pdf[c].tolist() for c in columns))


def _block_deadlines(key: str, interval: int, size: int):
    """The deadlines that each block of a key's rises arms, as far as the block alone tells.

    Input is sorted by key, block and order. Rises that may continue a segment of the block before come
    back as their clocks, with the deadlines they lead to; so does, with its block, the deadline pending at
    the end of a full block, as the next may continue it. A row marked as armed holds a deadline left by earlier readings.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            before = None
            read = _tuples(batches, [key, "__block", "__seg", "__clock", "__armed", "__nth"])
            for (k, block, seg), run in groupby(read, key=itemgetter(0, 1, 2)):
                continues = block > 0 and before != (k, block)
                before = (k, block)
                clocks, due = [], None
                for *_, clock, armed, nth in run:
                    if armed:
                        due = clock
                    else:
                        clocks.append(clock)
                if continues:
                    yield k, seg, None, False, block, clocks, *_exits(clocks, interval)
                    continue
                fired, due = _arm(clocks, interval, due)
                for d in fired:
                    yield k, seg, d, False, None, None, None, None
                yield k, seg, due, True, block if nth == (block + 1) * size else None, None, None, None
        return _frames(rows(), [key, "__seg", "__due", "__last", "__block", "__clocks", "__until", "__exits"])
    return fold


def _carry_deadlines(key: str):
    """Pass pending deadlines from block to block: what each continued block starts with, and each segment's last.

    Input has a row or two for each full block, sorted by key, block and segment. A result with a block is the
    deadline (or null) pending before it; one without is the last deadline of its segment.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            pending = None
            for k, block, seg, due, until, exits in _tuples(
                    batches, [key, "__block", "__seg", "__due", "__until", "__exits"]):
                if pending and (until is None or pending[:2] != (k, seg)):
                    yield *pending, None
                    pending = None
                if until is not None:
                    entry = pending[2] if pending else None
                    yield k, seg, entry, block
                    step = 0 if entry is None else bisect_left(until, entry)
                    due = exits[step] if step < len(exits) else entry
                pending = (k, seg, int(due))
            if pending:
                yield *pending, None
        return _frames(rows(), [key, "__seg", "__due", "__block"])
    return fold


def _continued_deadlines(key: str, interval: int):
    """The deadlines that fire within continued blocks, given what was pending before each."""
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = _tuples(batches, [key, "__seg", "__clocks", "__entry"])
        return _frames(((k, seg, due, False) for k, seg, clocks, entry in read
                        for due in _arm(clocks.tolist(), interval, next(iter(entry.tolist()), None))[0]),
                       [key, "__seg", "__due", "__last"])
    return fold


def _deadlines(rises: DataFrame, key: str, order: Sequence[str], interval: int, size: int) -> DataFrame:
    """The deadlines that rises arm, per key and segment: ``key, __seg, __due, __last``.

    Rises are folded in blocks of ``size``, so that a long segment is spread over tasks. Only a row or two
    for each full block pass through one task per key.
    """
    name = f"{key} {rises.schema[key].dataType.simpleString()}, "
    blocks = (rises.withColumn("__block", F.greatest(F.floor((F.col("__nth") - 1) / size), F.lit(0)).cast("bigint"))
              .repartition(key, "__block").sortWithinPartitions(key, "__block", *order))
    found = blocks.mapInPandas(_block_deadlines(key, interval, size), name + _TURNS).checkpoint(eager=True)
    turns = found.where("__block IS NOT NULL")
    # Nulls would turn pandas integers into floats, so an absent deadline is 0 here and an empty array below.
    carried = (turns.drop("__clocks", "__last").fillna(0, "__due").repartition(key).sortWithinPartitions(key, "__block", "__seg")
               .mapInPandas(_carry_deadlines(key), name + "__seg bigint, __due bigint, __block bigint"))
    entries = carried.where("__block IS NOT NULL").select(
        F.col(key).alias("__k"), F.col("__block").alias("__b"), F.array_compact(F.array("__due")).alias("__entry"))
    continued = (turns.where("__clocks IS NOT NULL")
                 .join(entries, F.col(key).eqNullSafe(F.col("__k")) & (F.col("__block") == F.col("__b")))
                 .select(key, "__seg", "__clocks", "__entry")
                 .mapInPandas(_continued_deadlines(key, interval), name + _DEADLINES))
    columns = [key, "__seg", "__due", "__last"]
    return (found.where("__block IS NULL").select(*columns).unionByName(continued)
            .unionByName(carried.where("__block IS NULL").withColumn("__last", F.lit(True)).select(*columns)))


def rise_alerts(readings: DataFrame, bucket: Column, clock: Column, interval: int, *,
                key: str = "id", value: str = "temperature",
                order: Sequence[str] = ("seq",), armed: Column | None = None,
                rises_per_block: int = 1 << 16) -> DataFrame:
    """Deadlines fired by the rise timer, per key: ``key, fired, at_end`` in the units of ``clock``.

    Per key the clock is the running maximum of ``clock``. A rise (higher than the previous
    reading) arms ``clock + interval`` if nothing is pending; a first reading or a fall cancels;
    a pending deadline fires at the first reading whose clock reaches it, and deadlines still
    pending at the end fire, marked ``at_end``. To go on from earlier readings, put a row with each
    key's last value and clock first, with the deadline then pending (or null) in ``armed``.

    Plan: one bucketed scan gives the clock and previous reading; its result is kept, and a second
    scan on the same partitioning numbers the segments that falls start. The rises and falls it finds
    are checkpointed, as both are read again. Only the rises are then folded, in blocks of
    ``rises_per_block``, so keys that are hot or rise for long spread over many tasks. A segment's
    last deadline survives only if it is due no later than the clock of the next segment's first
    reading.
    """
    p = ordered.prepare(readings.withColumns(
        {"__c": clock, "__due": F.lit(None).cast("bigint") if armed is None else armed}), [key], bucket)
    p = ordered.scan(p, order, [Spec("max", "__clock", "__c"),
                                Spec("previous", "__prev", value, has_out="__has")])
    rise = F.col("__has") & greater(F.col(value), F.col("__prev"))
    fall = ~F.col("__has") | less(F.col(value), F.col("__prev"))
    # Only columns that are used later, so that no others are shuffled and kept. The key is in the scan's own.
    p = p.select(ordered.KEY, ordered.BUCKET, *order, "__clock", "__due", rise.alias("__rise"), fall.alias("__fall"))
    ensure_checkpoint_dir(p.sparkSession)
    with ordered.kept(p) as p:
        turns = ordered.scan(p, order, [Spec("sum", "__seg", F.col("__fall").cast("bigint")),
                                        Spec("sum", "__nth", F.col("__rise").cast("bigint"))])
        turns = (turns.filter("__rise OR __fall OR __due IS NOT NULL")
                 .select(f"{ordered.KEY}.{key}", "__seg", "__nth", *order, "__clock", "__due", "__rise", "__fall").checkpoint(eager=True))
    rises = (turns.filter("__rise OR __due IS NOT NULL")
             .select(key, "__seg", "__nth", *order, F.coalesce("__due", "__clock").alias("__clock"),
                     F.col("__due").isNotNull().alias("__armed")))
    deadlines = _deadlines(rises, key, order, interval, rises_per_block)
    starts = (turns.filter("__fall")
              .select(key, (F.col("__seg") - 1).alias("__seg"), F.col("__clock").alias("__next")))
    kept = (deadlines.join(starts, [key, "__seg"], "left")
            .filter(~F.col("__last") | F.col("__next").isNull()
                    | (F.col("__due") <= F.col("__next"))))
    return kept.select(key, F.col("__due").alias("fired"),
                       (F.col("__last") & F.col("__next").isNull()).alias("at_end"))


def silences(readings: DataFrame, bucket: Column, now: int, limit: int) -> DataFrame:
    """Readings after which a sensor was silent for more than ``limit``, marked ``silent``, and each sensor's last, marked ``last``.

    ``readings`` has ``id, seq, clock, told``; ``told`` marks a reading whose silence was found before.
    ``clock``, ``limit`` and ``now``, the clock after all readings, are in the same units. A silence that
    still lasts at ``now`` counts as well.

    One scan from the last reading to the first tells each reading the clock of the next. Flipping the bits of
    ``seq`` turns its order round, and can't overflow as a minus sign can.
    """
    turned = readings.withColumn("__turned", F.bitwise_not("seq"))
    after = ordered.previous(turned, ["id"], ["__turned"], F.bitwise_not(bucket), value="clock", out="__next", has_out="__has")
    until = F.when(F.col("__has"), F.col("__next")).otherwise(F.lit(now))
    silent = until > F.col("clock") + limit
    return after.select("id", "seq", "clock", "told", silent.alias("silent"), (~F.col("__has")).alias("last")).where("silent OR last")


def rise_message(key: Column, fired_ms: Column) -> Column:
    """``<key>在<epoch ms>温度连续上升``."""
    return F.concat(key, F.lit(RISE_MESSAGE_INFIX), fired_ms.cast("string"),
                    F.lit(RISE_MESSAGE_SUFFIX))
