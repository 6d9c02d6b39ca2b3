"""Keyed running state for streams, kept as a versioned table and updated per micro-batch.

Each micro-batch is processed with the batch operators (bucketed scans, all JVM-side, spread
over the cluster even for hot keys), seeded with the state left by the previous batch. The new
state is written as version ``batch_id``; a replayed batch reads the same previous version and
overwrites its own outputs, so restarts neither lose nor repeat anything. State is one row per
key (a vocabulary or a sensor list), not per input row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import alerts, ordered
from keyflow.operators import event_windows as ew
from keyflow.sinks.batch_log import BatchLog
from keyflow.sources import topics

LONG_MIN = -(1 << 63)


class VersionedState:
    """State after each batch, a table for each, kept in a :class:`BatchLog`."""

    def __init__(self, folder: str, schema: str):
        self.log = BatchLog(folder, schema)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state left by the batch before ``batch_id``; empty before the first.

        A missing version is an error: older state would give wrong results.
        """
        return self.log.read(spark, [int(batch_id) - 1] if int(batch_id) else []).drop("batch_id")

    def last(self, spark: SparkSession) -> DataFrame:
        """The newest state; empty before the first batch."""
        return self.before(spark, max(self.log.batches(spark), default=-1) + 1)

    def write(self, state: DataFrame, batch_id: int) -> None:
        self.log.write(state, batch_id)


class AddedTotals(VersionedState):
    """Totals per key, of which each batch writes only what it adds: ``key, total``.

    The table of batch ``n`` also takes in those before it that together are as long as the largest power of
    two that divides ``n + 1``. So the state before any batch lies in a few tables, one for each binary digit
    of the batch's number, and a key that never changes is written a logarithmic number of times.
    """

    def __init__(self, folder: str, schema: str, key: str, total: str = "total"):
        super().__init__(folder, schema)
        self.key, self.total = key, total

    @staticmethod
    def tables(end: int, start: int = 0) -> list[int]:
        """The batches whose tables hold what all batches from ``start`` up to before ``end`` added."""
        found = []
        while end > start:
            found.append(end - 1)
            end -= end & -end
        return found

    def _sums(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(F.sum(self.total).alias(self.total))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._sums(self.log.read(spark, self.tables(int(batch_id))))

    def write(self, state: DataFrame, batch_id: int) -> None:
        """Add ``state``, the totals of one batch's own rows."""
        after = int(batch_id) + 1
        earlier = self.tables(int(batch_id), after - (after & -after))
        if earlier:
            old = self.log.read(state.sparkSession, earlier)
            state = self._sums(state.select(self.key, self.total).unionByName(old.select(self.key, self.total)))
        super().write(state, batch_id)


def running_count_handler(out: BatchLog, state: AddedTotals, *, key: str,
                          order: Sequence[str], bucket_of: Callable[[], "F.Column"],
                          select: Sequence[str], n: str = "n"
                          ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler: running count per ``key`` continued from the previous batches.

    ``state`` holds ``key, total``. Rows of a batch follow all rows of earlier batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = state.before(spark, batch_id)
        batch = batch.persist()
        try:
            local = ordered.running(batch, [key], order, bucket_of(), how="count", out="__n")
            counted = (local.join(prior, key, "left")
                       .withColumn(n, F.col("__n") + F.coalesce(F.col("total"), F.lit(0)))
                       .drop("__n", "total"))
            out.write(counted.select(*select), batch_id)
            state.write(batch.groupBy(key).agg(F.count(F.lit(1)).alias("total")), batch_id)
        finally:
            batch.unpersist()

    return handle


def jump_alert_handler(out: BatchLog, state: VersionedState, *, initial: float | None
                       ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler for jump alerts over sensor readings, seeded with each sensor's
    last temperature from earlier batches. ``state`` holds ``id, last``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = state.before(spark, batch_id)
        seeds = prior.select(F.lit(LONG_MIN).cast("bigint").alias("seq"), "id",
                             F.col("last").alias("temperature"), F.lit(True).alias("__seed"))
        rows = (batch.select("seq", "id", "temperature", F.lit(False).alias("__seed"))
                .unionByName(seeds)).persist()
        try:
            width = ordered.seq_bucket_width(rows.filter(~F.col("__seed")), "seq")
            bucket = ordered.seq_bucket("seq", width)
            found = alerts.jump_alerts(rows, bucket, initial=initial).filter(~F.col("__seed"))
            out.write(found.select("seq", "id", "message", "temperature", "previous"), batch_id)
            last = rows.groupBy("id").agg(F.max_by("temperature", "seq").alias("last"))
            state.write(last, batch_id)
        finally:
            rows.unpersist()

    return handle


def rise_alert_handler(out: BatchLog, state: VersionedState, interval: int) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler for rise alerts over readings ``seq, id, temperature, clock``.

    ``state`` holds ``id, last, clock, due``: each sensor's last temperature, its clock, and the
    deadline it has pending, or null.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        none = F.lit(None).cast("bigint")
        seeds = state.before(batch.sparkSession, batch_id).select(
            F.lit(LONG_MIN).cast("bigint").alias("seq"), "id", F.col("last").alias("temperature"), "clock", "due")
        new = batch.select("seq", "id", "temperature", "clock", none.alias("due"))
        rows = new.unionByName(seeds).persist()
        try:
            bucket = ordered.seq_bucket("seq", ordered.seq_bucket_width(rows.filter(F.col("seq") > LONG_MIN), "seq"))
            fired = alerts.rise_alerts(rows, bucket, F.col("clock"), interval, armed=F.col("due")).persist()
            out.write(fired.filter("NOT at_end").select("id", "fired"), batch_id)
            last = rows.groupBy("id").agg(F.max_by("temperature", "seq").alias("last"), F.max("clock").alias("clock"))
            due = fired.filter("at_end").select("id", F.col("fired").alias("due"))
            state.write(last.join(due, "id", "left"), batch_id)
            fired.unpersist()
        finally:
            rows.unpersist()

    return handle


def _is_left(start_us: Column, watermark_us: int | None, size_us: int) -> Column:
    """Whether the window from ``start_us`` on has not ended by the watermark, so that it is still open."""
    return F.lit(True) if watermark_us is None else start_us + F.lit(size_us - ew.MILLISECOND_US) > F.lit(watermark_us)


class SlidingMaxima:
    """Window maxima of a stream: ``foreachBatch`` handler that emits each window when the watermark passes its end.

    A row's watermark follows from all rows before it, those of its own batch too, so the size of the batches
    doesn't matter. Between batches only the latest event time and the panes of open windows are
    kept. With ``late`` each (row, window) pair that comes too late is written there. With ``marker`` only rows
    where it holds advance the watermark.
    """

    SCHEMA = "id string, window_start timestamp, window_end timestamp, max_count int"

    def __init__(self, run: str, *, size_us: int, slide_us: int, delay_us: int, late: BatchLog | None = None,
                 marker: Column | None = None):
        self.size, self.slide, self.delay, self.late, self.marker = size_us, slide_us, delay_us, late, marker
        self.out = BatchLog(f"{run}/windows", self.SCHEMA)
        self.latest = VersionedState(f"{run}/latest", "latest bigint")
        self.panes = VersionedState(f"{run}/panes", "id string, pane bigint, windows int, max_count int")

    def _watermark(self, latest: DataFrame) -> tuple[int | None, int | None]:
        seen = latest.agg(F.max("latest")).first()[0]
        return seen, None if seen is None else seen - self.delay

    def _windows(self, panes: DataFrame) -> DataFrame:
        return ew.merge_panes(panes, self.size, self.slide, tasks=ordered.tasks_for(panes.count()))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, before = self._watermark(self.latest.before(spark, batch_id))
        batch = batch.persist()
        try:
            time = F.unix_micros("event_time")
            advancing = time if self.marker is None else F.when(self.marker, time)
            self.latest.write(batch.agg(F.greatest(F.max(advancing), F.lit(seen).cast("bigint")).alias("latest")), batch_id)
            _, after = self._watermark(self.latest.before(spark, int(batch_id) + 1))
            bucket = ordered.seq_bucket("seq", ordered.seq_bucket_width(batch, "seq", ew.ROWS_PER_BUCKET))
            tasks = ordered.tasks_for(batch.count())
            rows = ew.with_watermark(batch, bucket, delay_us=self.delay, marker=self.marker, seen_before_us=seen, tasks=tasks)
            if self.late is not None:
                rows = rows.persist()
                missed = ew.assign_windows(rows.filter(F.col("event_time") <= F.col("watermark")), self.size, self.slide)
                self.late.write(missed.filter(~ew.joins_window()).select(
                    "seq", "id", "count", "event_time", "watermark", "window_start"), batch_id)
            panes = ew.in_panes(rows, self.size, self.slide, watermark="watermark", tasks=tasks).unionByName(
                self.panes.before(spark, batch_id)).persist()
            windows = self._windows(panes)
            start = F.unix_micros("window_start")
            self.out.write(windows.filter(_is_left(start, before, self.size) & ~_is_left(start, after, self.size)), batch_id)
            self.panes.write(panes.filter(_is_left(F.col("pane"), after, self.size)), batch_id)
            panes.unpersist()
            rows.unpersist()
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession, open_too: bool = True) -> DataFrame:
        """The windows emitted so far, and those still open as at the end of the input."""
        emitted = self.out.read(spark).drop("batch_id")
        if not open_too:
            return emitted
        _, watermark = self._watermark(self.latest.last(spark))
        left = self._windows(self.panes.last(spark)).filter(
            _is_left(F.unix_micros("window_start"), watermark, self.size))
        return emitted.unionByName(left)


def count_windows_handler(out: BatchLog, state: VersionedState, size: int) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that sums every ``size`` rows of an id, in the order of ``seq``.

    Rows of an unfinished window wait in the ``state``, ``id, done, waiting``, for those of later batches,
    and lead them there. ``done`` counts an id's full windows. ``out`` gets ``id, win, count_sum, last_seq``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        before = state.before(batch.sparkSession, batch_id)
        rows = batch.select("seq", "id", "count").unionByName(
            before.select("id", F.explode("waiting").alias("row")).select("row.seq", "id", "row.count")).persist()
        try:
            bucket = ordered.seq_bucket("seq", ordered.seq_bucket_width(rows, "seq"))
            placed = ordered.ordinal(rows, ["id"], ["seq"], bucket, out="place")
            windows = placed.groupBy("id", F.floor((F.col("place") - 1) / size).alias("win")).agg(
                F.count(F.lit(1)).alias("rows"), F.sum(F.col("count").cast("bigint")).alias("count_sum"),
                F.max("seq").alias("last_seq"), F.collect_list(F.struct("seq", "count")).alias("waiting")).persist()
            done = F.coalesce("done", F.lit(0))
            out.write(windows.filter(F.col("rows") == size).join(before.select("id", "done"), "id", "left").select(
                "id", (F.col("win") + done).alias("win"), "count_sum", "last_seq"), batch_id)
            full = F.col("rows") == size
            new = windows.groupBy("id").agg(F.count_if(full).alias("added"), F.max_by(F.when(~full, F.col("waiting")), "win").alias("left"))
            none = F.array().cast("array<struct<seq:bigint,count:int>>")
            state.write(before.join(new, "id", "full_outer").select(
                "id", (done + F.coalesce("added", F.lit(0))).alias("done"), F.coalesce("left", none).alias("waiting")), batch_id)
            windows.unpersist()
        finally:
            rows.unpersist()

    return handle


def once_handler(ranges: VersionedState, handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that gives each topic message to ``handle`` once, however often it is delivered.

    What was received is kept in ``ranges`` as unbroken ranges of offsets, so the state grows with their gaps, not
    with the messages.
    """
    def receive(batch: DataFrame, batch_id: int) -> None:
        before = ranges.before(batch.sparkSession, batch_id)
        batch = batch.persist()
        try:
            handle(topics.outside_ranges(batch, before), batch_id)
            ranges.write(topics.offset_ranges(batch, before), batch_id)
        finally:
            batch.unpersist()

    return receive
