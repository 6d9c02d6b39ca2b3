"""Event-time windows with watermarks, replayed exactly over a table in arrival order.

A streaming engine decides lateness from the watermark in force when a row arrives. Replaying
that on a table needs, for every row, the largest event time among the rows that arrived before
it: a global running maximum over ``seq``. That is computed with the bucketed scan of
:mod:`keyflow.operators.ordered` (one global key), so only the per-bucket maxima, one row per
bucket, ever meet in one task.

Times are handled as epoch microseconds (``bigint``) inside the operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyflow.operators import ordered
from keyflow.operators.ordered import Spec

SECOND_US = 1_000_000
MILLISECOND_US = 1_000
ROWS_PER_BUCKET = 1 << 14  # several for each task, so that tasks get about the same number of rows


def with_watermark(rows: DataFrame, bucket: Column, *, delay_us: int,
                   event_time: str = "event_time", order: Sequence[str] = ("seq",),
                   marker: Column | None = None, start_at_zero: bool = False,
                   seen_before_us: int | None = None, out: str = "watermark", tasks: int | None = None) -> DataFrame:
    """Add ``out``: the watermark in force when each row arrives, as a timestamp.

    The watermark is the largest event time among earlier rows minus ``delay_us``; it is null
    for the first row (nothing is late then). With ``marker`` only rows where it holds advance
    it. With ``start_at_zero`` the tracked maximum starts at the epoch, so the first row sees
    ``epoch - delay``, as a periodic assigner whose maximum starts at 0 does. ``seen_before_us`` is
    the largest event time of rows that came before all of ``rows``. With ``tasks`` the rows are sorted by that many
    tasks, each of which gets whole buckets, and keep their bucket in the column ``ordered.BUCKET``.
    """
    et = F.unix_micros(F.col(event_time))
    advancing = et if marker is None else F.when(marker, et)
    d = ordered.prepare(rows, [], bucket)
    d = ordered.scan(d, order, [Spec("max", "__wm_max", advancing, exclusive=True)], tasks)
    d = ordered.finish(d) if tasks is None else d.drop(ordered.KEY)
    seen = F.greatest(F.col("__wm_max"), F.lit(seen_before_us).cast("bigint"))
    if start_at_zero:
        seen = F.greatest(F.coalesce(seen, F.lit(0)), F.lit(0))
    return d.withColumn(out, F.timestamp_micros(seen - F.lit(delay_us))).drop("__wm_max")


def assign_windows(rows: DataFrame, size_us: int, slide_us: int, *,
                   event_time: str = "event_time") -> DataFrame:
    """One row per (row, window) for half-open windows of ``size_us`` starting every ``slide_us``.

    Windows are aligned to the epoch. Adds ``window_start`` and ``window_end``.
    """
    per_row = -(-size_us // slide_us)
    et = F.unix_micros(F.col(event_time))
    last_start = F.floor(et / F.lit(slide_us)).cast("bigint") * F.lit(slide_us)
    starts = F.transform(F.sequence(F.lit(0), F.lit(per_row - 1)),
                         lambda k: last_start - k * F.lit(slide_us))
    return (rows.withColumn("__ws", F.explode(starts))
            .filter(F.col("__ws") + F.lit(size_us) > et)
            .withColumn("window_start", F.timestamp_micros("__ws"))
            .withColumn("window_end", F.timestamp_micros(F.col("__ws") + F.lit(size_us)))
            .drop("__ws"))


def joins_window(watermark: str = "watermark") -> Column:
    """A row counts in a window when the window's last millisecond is after the watermark."""
    last_ms = F.unix_micros(F.col("window_end")) - F.lit(MILLISECOND_US)
    return F.col(watermark).isNull() | (last_ms > F.unix_micros(F.col(watermark)))


def window_max(windowed: DataFrame, key: str = "id", value: str = "count",
               out: str = "max_count") -> DataFrame:
    """Largest ``value`` per (key, window): one grouped aggregate, combined map-side."""
    return (windowed.groupBy(key, "window_start", "window_end")
            .agg(F.max(value).alias(out)))


def in_panes(rows: DataFrame, size_us: int, slide_us: int, *, watermark: str | None = None, key: str = "id",
             value: str = "count", event_time: str = "event_time", out: str = "max_count",
             tasks: int | None = None) -> DataFrame:
    """The largest ``value`` per key, pane and number of windows: ``key, pane, windows, out``.

    A pane is the time between two window starts, given by its start in microseconds. A row joins the window that
    starts with its pane and those before it, ``windows`` in all: fewer if ``watermark``, as in
    :func:`joins_window`, leaves it out of those that end first. Rows that join none are gone.

    ``tasks`` is the number of tasks, for rows that :func:`with_watermark` has dealt to as many: they are combined within
    their buckets first, which takes no shuffle. Without it Spark's settings say how many there are.
    """
    time = F.unix_micros(F.col(event_time))
    pane = F.floor(time / F.lit(slide_us)).cast("bigint") * F.lit(slide_us)
    until = lambda end: F.ceil((F.col("pane") + F.lit(size_us) - end) / F.lit(slide_us)).cast("int")
    windows = until(time)
    if watermark is not None:
        windows = F.least(windows, until(F.unix_micros(F.col(watermark)) + F.lit(MILLISECOND_US)))
    rows = rows.withColumn("pane", pane).withColumn("windows", windows).filter("windows > 0")
    if tasks is not None:
        rows = (rows.groupBy(ordered.BUCKET, key, "pane", "windows").agg(F.max(value).alias(value)).drop(ordered.BUCKET)
                .repartition(tasks, key, "pane"))
    return rows.groupBy(key, "pane", "windows").agg(F.max(value).alias(out))


def merge_panes(panes: DataFrame, size_us: int, slide_us: int, *, key: str = "id", out: str = "max_count",
                span_us: int = 86_400 * SECOND_US, tasks: int | None = None) -> DataFrame:
    """The largest value per (key, window) from panes of :func:`in_panes`: ``key, window_start, window_end, out``.

    Panes are dealt by key and day and sorted there. Each makes the windows that start after the pane before it,
    from itself and the panes that follow within a window's length. So a task sorts panes, which Spark spills, and never
    holds the windows. A pane whose windows start on two days goes to both. ``tasks`` is the number of tasks; without it
    Spark's settings say how many there are.
    """
    span = lambda start: F.floor(start / F.lit(span_us))
    pane, slide = F.col("pane"), F.lit(slide_us)
    first = pane - (F.col("windows") - 1) * slide
    days = (panes.withColumn("__span", F.explode(F.sequence(span(first), span(pane))))
            .repartition(*([] if tasks is None else [tasks]), key, "__span"))
    in_order = Window.partitionBy(key, "__span").orderBy("pane")
    near = F.collect_list(F.struct("pane", "windows", F.col(out).alias("value"))).over(in_order.rangeBetween(0, size_us - 1))
    before = F.lag("pane").over(in_order)
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(-(-size_us // slide_us) - 1)), lambda k: pane - k * slide),
                      lambda start: (F.col("__before").isNull() | (start > F.col("__before"))) & (span(start) == F.col("__span")))
    joined = lambda start: F.filter("__near", lambda p: p["pane"] - start < p["windows"] * slide)
    largest = lambda start: F.array_max(F.transform(joined(start), lambda p: p["value"]))
    made = F.transform(starts, lambda start: F.struct(start.alias("start"), F.size(joined(start)).alias("panes"), largest(start).alias("value")))
    return (days.select(key, "__span", "pane", before.alias("__before"), near.alias("__near"))
            .select(key, F.inline(made)).filter("panes > 0")
            .select(key, F.timestamp_micros("start").alias("window_start"),
                    F.timestamp_micros(F.col("start") + F.lit(size_us)).alias("window_end"), F.col("value").alias(out)))


SESSION_FIELDS = ("session_start", "session_end", "visits", "total_count")


def _join_near(parts: DataFrame, keys: Sequence[str], idle_us: int) -> DataFrame:
    """Join parts of sessions that follow each other within ``idle_us``, separately per ``keys``."""
    w = Window.partitionBy(*keys).orderBy("session_start")
    gap = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(w))
    return (parts.withColumn("__opens", F.coalesce(gap > idle_us, F.lit(True)).cast("bigint"))
            .withColumn("__session", F.sum("__opens").over(w))
            .groupBy(*keys, "__session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("visits").alias("visits"), F.sum("total_count").alias("total_count")))


def sessions(rows: DataFrame, idle_us: int, *, key: str = "id", event_time: str = "event_time",
             value: str = "count", span_s: int = 1 << 18) -> DataFrame:
    """Sessions per key that end after more than ``idle_us`` without a row: ``key`` and ``SESSION_FIELDS``.

    Rows of one time are added up before the first shuffle. Sessions are then formed within spans
    of ``span_s`` seconds, so that a busy key is spread over many tasks, and joined across spans.
    One task sees all sessions of a key at most, which lie more than ``idle_us`` apart, never its rows.
    """
    parts = (rows.groupBy(key, F.col(event_time).alias("session_start"))
             .agg(F.count(F.lit(1)).alias("visits"), F.sum(F.col(value).cast("bigint")).alias("total_count"))
             .withColumn("session_end", F.col("session_start"))
             .withColumn("__span", F.floor(F.unix_seconds("session_start") / span_s)))
    within = _join_near(parts, [key, "__span"], idle_us)
    return _join_near(within, [key], idle_us).select(key, *SESSION_FIELDS)
