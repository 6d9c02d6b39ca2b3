"""Jobs over ``visit_lines`` (seq, received_at, line): parsing, event-time windows, watermarks.

Windows are 15 s long and slide by 5 s unless stated; watermarks are replayed in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators import event_windows as ew
from keyflow.operators import lines, ordered, tokens
from keyflow.session import prepare
from keyflow.sources.tables import read_table

WINDOW_US = 15 * ew.SECOND_US
SLIDE_US = 5 * ew.SECOND_US
BOUNDED_DELAY_US = 1 * ew.SECOND_US
PERIODIC_DELAY_US = 60 * ew.SECOND_US
SESSION_IDLE_US = 30 * 60 * ew.SECOND_US
MARKER_ID = "1"
WINDOW_COLUMNS = ("id", "window_start", "window_end", "max_count")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "visit_lines")


def _rows(spark: SparkSession, root: str) -> tuple[DataFrame, Column]:
    raw = _raw(spark, root)
    bucket = ordered.seq_bucket("seq", ordered.seq_bucket_width(raw, "seq"))
    return lines.visit_rows(raw), bucket


def _watermarked(spark: SparkSession, root: str, delay_us: int, **how) -> tuple[DataFrame, int]:
    """The valid visits with their watermark, and the number of tasks that they are dealt to."""
    raw = _raw(spark, root)
    bucket = ordered.seq_bucket("seq", ordered.seq_bucket_width(raw, "seq", ew.ROWS_PER_BUCKET))
    tasks = ordered.tasks_for(raw.count())
    return ew.with_watermark(lines.visit_rows(raw), bucket, delay_us=delay_us, tasks=tasks, **how), tasks


def parse_visit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed visits ``seq, received_at, id, count, event_time`` of the lines that parse."""
    return lines.visit_rows(_raw(spark, root))


def visit_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The lines that do not parse, unchanged: ``seq, received_at, line``."""
    return lines.visit_quarantine(_raw(spark, root))


def _windowed_max(rows: DataFrame, tasks: int, size_us: int, slide_us: int) -> DataFrame:
    panes = ew.in_panes(rows, size_us, slide_us, watermark="watermark", tasks=tasks)
    return ew.merge_panes(panes, size_us, slide_us, tasks=tasks).select(*WINDOW_COLUMNS)


def sliding_visit_max(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, the largest count in 15 s windows sliding by 5 s, late rows dropped.

    The watermark is the largest earlier event time minus 1 s; a row counts in a window only if
    the window's last millisecond is after it.
    """
    return _windowed_max(*_watermarked(spark, root, BOUNDED_DELAY_US), WINDOW_US, SLIDE_US)


def sliding_visit_max_all(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, the largest count in 15 s windows sliding by 5 s, counting every row."""
    raw = _raw(spark, root)
    panes = ew.in_panes(lines.visit_rows(raw), WINDOW_US, SLIDE_US)
    return ew.merge_panes(panes, WINDOW_US, SLIDE_US, tasks=ordered.tasks_for(raw.count())).select(*WINDOW_COLUMNS)


def tumbling_visit_max(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, the largest count in consecutive 15 s windows, late rows dropped (1 s delay)."""
    return _windowed_max(*_watermarked(spark, root, BOUNDED_DELAY_US), WINDOW_US, WINDOW_US)


def periodic_watermark_visit_max(spark: SparkSession, root: str) -> DataFrame:
    """Sliding maximum under a 60 s watermark whose tracked maximum starts at the epoch."""
    return _windowed_max(*_watermarked(spark, root, PERIODIC_DELAY_US, start_at_zero=True), WINDOW_US, SLIDE_US)


def marker_watermark_visit_max(spark: SparkSession, root: str) -> DataFrame:
    """Sliding maximum where only visitor ``1`` advances the watermark, to its time minus 60 s."""
    marker = F.col("id") == MARKER_ID
    return _windowed_max(*_watermarked(spark, root, PERIODIC_DELAY_US, marker=marker), WINDOW_US, SLIDE_US)


def late_visit_rows(spark: SparkSession, root: str) -> DataFrame:
    """The (row, window) pairs the 1 s watermark excludes from the sliding job: its late data."""
    rows, _ = _watermarked(spark, root, BOUNDED_DELAY_US)
    windowed = ew.assign_windows(rows, WINDOW_US, SLIDE_US)
    return (windowed.filter(~ew.joins_window())
            .select("seq", "id", "count", "event_time", "watermark", "window_start"))


def visit_watermark_trace(spark: SparkSession, root: str) -> DataFrame:
    """Each row with the watermark in force when it arrives and whether it is behind it."""
    rows, _ = _watermarked(spark, root, BOUNDED_DELAY_US)
    behind = F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False))
    return rows.select("seq", "id", "event_time", "watermark", behind.alias("behind"))


def visit_count_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, the count sum of each full run of four rows in arrival order."""
    rows, bucket = _rows(spark, root)
    wins = tokens.count_windows(rows, ["id"], ["seq"], bucket, 4, "count", out="count_sum")
    return wins.select("id", "win", "count_sum")


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's sessions, which end after 30 idle minutes: start, end, visits and their total count."""
    return ew.sessions(lines.visit_rows(_raw(spark, root)), SESSION_IDLE_US)


def hourly_top_visitors(spark: SparkSession, root: str, places: int = 10) -> DataFrame:
    """The visitors with the highest total counts in each hour (UTC): ``hour_start, id, total_count, place``.

    Equal totals share a place, so an hour may have more than ``places`` rows. Spark keeps only the
    first places of each task before it brings an hour together.
    """
    totals = lines.visit_rows(_raw(spark, root)).groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "id").agg(
        F.sum(F.col("count").cast("bigint")).alias("total_count"))
    place = F.rank().over(Window.partitionBy("hour_start").orderBy(F.desc("total_count")))
    return totals.withColumn("place", place).where(F.col("place") <= places)


# DuckDB statements over the same tables that state the results above.
_SPLIT_SPACE = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
                "ELSE string_split(rtrim(line, ' '), ' ') END")
_TRIM = "regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

_PARSED = f"""
WITH f AS (SELECT seq, received_at, line, {_SPLIT_SPACE} AS a FROM visit_lines),
p AS (SELECT seq, received_at, line, len(a) AS nf, a[1] AS id,
             {_TRIM.format('a[2]')} AS c, {_TRIM.format('a[3]')} AS s FROM f),
v AS (SELECT *, nf >= 3
          AND coalesce(regexp_full_match(c, '[+-]?[0-9]+'), false)
          AND coalesce(regexp_full_match(s, '[+-]?[0-9]+'), false)
          AND TRY_CAST(c AS INTEGER) IS NOT NULL
          AND abs(TRY_CAST(s AS HUGEINT)) <= 9223372036854775 AS valid FROM p),
rows AS (SELECT seq, received_at, id, TRY_CAST(c AS INTEGER) AS count,
                make_timestamp(TRY_CAST(s AS BIGINT) * 1000000) AS event_time FROM v WHERE valid)
"""

PARSE_VISIT_LINES_SQL = _PARSED + "SELECT * FROM rows"

VISIT_LINE_QUARANTINE_SQL = _PARSED + "SELECT seq, received_at, line FROM v WHERE NOT valid"


def _watermarked_sql(advance: str, delay_us: int, zero: bool = False) -> str:
    seen = f"max({advance}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    if zero:
        seen = f"greatest(coalesce({seen}, 0), 0)"
    return f""",
wm AS (SELECT *, make_timestamp({seen} - {delay_us}) AS watermark FROM rows)"""


def _windows(size_us: int, slide_us: int) -> str:
    n = -(-size_us // slide_us)
    return f""",
win AS (SELECT wm.*, make_timestamp(ws) AS window_start, make_timestamp(ws + {size_us}) AS window_end
        FROM wm, (SELECT unnest(range({n})) AS k) r,
             LATERAL (SELECT (epoch_us(event_time) // {slide_us} - k) * {slide_us} AS ws) x
        WHERE ws + {size_us} > epoch_us(event_time)),
joined AS (SELECT * FROM win WHERE watermark IS NULL
           OR epoch_us(window_end) - 1000 > epoch_us(watermark))
"""


_MAX = """
SELECT id, window_start, window_end, max(count) AS max_count FROM joined
GROUP BY id, window_start, window_end
"""

SLIDING_VISIT_MAX_SQL = (_PARSED + _watermarked_sql("epoch_us(event_time)", BOUNDED_DELAY_US)
                         + _windows(WINDOW_US, SLIDE_US) + _MAX)
SLIDING_VISIT_MAX_ALL_SQL = (_PARSED + ", wm AS (SELECT *, NULL::TIMESTAMP AS watermark FROM rows)"
                             + _windows(WINDOW_US, SLIDE_US) + _MAX)
TUMBLING_VISIT_MAX_SQL = (_PARSED + _watermarked_sql("epoch_us(event_time)", BOUNDED_DELAY_US)
                          + _windows(WINDOW_US, WINDOW_US) + _MAX)
PERIODIC_WATERMARK_VISIT_MAX_SQL = (
    _PARSED + _watermarked_sql("epoch_us(event_time)", PERIODIC_DELAY_US, zero=True)
    + _windows(WINDOW_US, SLIDE_US) + _MAX)
MARKER_WATERMARK_VISIT_MAX_SQL = (
    _PARSED + _watermarked_sql("CASE WHEN id = '1' THEN epoch_us(event_time) END", PERIODIC_DELAY_US)
    + _windows(WINDOW_US, SLIDE_US) + _MAX)
LATE_VISIT_ROWS_SQL = (_PARSED + _watermarked_sql("epoch_us(event_time)", BOUNDED_DELAY_US)
                       + _windows(WINDOW_US, SLIDE_US) + """
SELECT seq, id, count, event_time, watermark, window_start FROM win
WHERE NOT (watermark IS NULL OR epoch_us(window_end) - 1000 > epoch_us(watermark))
""")
VISIT_WATERMARK_TRACE_SQL = (_PARSED + _watermarked_sql("epoch_us(event_time)", BOUNDED_DELAY_US) + """
SELECT seq, id, event_time, watermark, coalesce(event_time <= watermark, false) AS behind FROM wm
""")
VISIT_COUNT_WINDOWS_SQL = _PARSED + """,
o AS (SELECT id, count, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 4 AS win FROM rows)
SELECT id, win::BIGINT AS win, sum(count)::BIGINT AS count_sum FROM o GROUP BY id, win
HAVING count(*) = 4
"""

VISIT_SESSIONS_SQL = _PARSED + """,
gaps AS (SELECT *, coalesce(event_time - lag(event_time) OVER o > INTERVAL 30 MINUTE, true) AS opens
         FROM rows WINDOW o AS (PARTITION BY id ORDER BY event_time, seq)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS n
             FROM gaps)
SELECT id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS visits,
       sum(count)::BIGINT AS total_count
FROM numbered GROUP BY id, n
"""


HOURLY_TOP_VISITORS_SQL = _PARSED + """
SELECT date_trunc('hour', event_time) AS hour_start, id, sum(count)::BIGINT AS total_count,
       rank() OVER (PARTITION BY date_trunc('hour', event_time) ORDER BY sum(count) DESC) AS place
FROM rows GROUP BY 1, 2 QUALIFY place <= 10
"""


def write_sliding_visit_max(spark: SparkSession, root: str, result_path: str,
                            late_path: str) -> None:
    """Run the sliding job with its side output: windows to ``result_path`` and the late
    (row, window) pairs to ``late_path``. The windowed rows are checkpointed so both outputs
    come from one computation."""
    rows, _ = _watermarked(spark, root, BOUNDED_DELAY_US)
    windowed = (ew.assign_windows(rows, WINDOW_US, SLIDE_US)
                .withColumn("joined", ew.joins_window()).checkpoint(eager=True))
    ew.window_max(windowed.filter("joined")).select(*WINDOW_COLUMNS).write.parquet(result_path)
    (windowed.filter(~F.col("joined"))
     .select("seq", "id", "count", "event_time", "watermark", "window_start")
     .write.parquet(late_path))
