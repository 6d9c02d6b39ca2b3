"""Jobs over ``sensor_lines`` (seq, received_at, line): parsing, keyed state and alerts.

Every job parses lines with :func:`keyflow.operators.lines.parse_sensor` and orders each sensor's
readings by ``seq``. Seq buckets are sized from the table once per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import alerts, lines, ordered
from keyflow.session import prepare
from keyflow.sources.tables import read_table

RISE_INTERVAL_MS = 5_000
SILENCE_US = 3_600_000_000


def _raw(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "sensor_lines")


def _readings(spark: SparkSession, root: str):
    prepare(spark)
    raw = _raw(spark, root)
    bucket = ordered.seq_bucket("seq", ordered.seq_bucket_width(raw, "seq"))
    return lines.sensor_readings(raw), bucket


def parse_sensor_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings ``seq, received_at, id, temperature, seconds`` of the lines that parse."""
    return lines.sensor_readings(_raw(spark, root))


def sensor_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The lines that do not parse, unchanged: ``seq, received_at, line``."""
    return lines.sensor_quarantine(_raw(spark, root))


def keyed_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's 1-based position among its sensor's readings: ``seq, id, ordinal``."""
    readings, bucket = _readings(spark, root)
    return ordered.ordinal(readings, ["id"], ["seq"], bucket).select("seq", "id", "ordinal")


def sensor_last_state(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor the state after all readings: ``id, last_seq, temperature, readings``.

    One grouped aggregate; partial aggregation collapses a hot sensor before the shuffle.
    """
    readings = lines.sensor_readings(_raw(spark, root))
    return readings.groupBy("id").agg(F.max("seq").alias("last_seq"),
                                      F.max_by("temperature", "seq").alias("temperature"),
                                      F.count(F.lit(1)).alias("readings"))


def _jumps(spark: SparkSession, root: str, initial: float | None) -> DataFrame:
    readings, bucket = _readings(spark, root)
    found = alerts.jump_alerts(readings, bucket, initial=initial)
    return found.select("seq", "id", "message", "temperature", "previous")


def sensor_jump_alert_zero(spark: SparkSession, root: str) -> DataFrame:
    """Jumps of more than 10 between consecutive readings, the first compared with 0.0."""
    return _jumps(spark, root, 0.0)


def sensor_jump_alert(spark: SparkSession, root: str) -> DataFrame:
    """Jumps of more than 10 between consecutive readings; a first reading only sets state."""
    return _jumps(spark, root, None)


def sensor_rise_alert(spark: SparkSession, root: str) -> DataFrame:
    """Rise alerts on the arrival clock (``received_at``) with a 5 s timer: ``id, fired_at, message``."""
    return _arrival_rises(*_readings(spark, root))


def _arrival_rises(readings: DataFrame, bucket: Column) -> DataFrame:
    fired = alerts.rise_alerts(readings, bucket, F.unix_micros("received_at"),
                               RISE_INTERVAL_MS * 1000)
    fired_ms = F.floor(F.col("fired") / 1000).cast("bigint")
    return fired.select("id", F.timestamp_micros("fired").alias("fired_at"),
                        alerts.rise_message(F.col("id"), fired_ms).alias("message"))


def on_event_clock(readings: DataFrame) -> DataFrame:
    """Readings with ``clock``, their seconds in ms; those that name no time on this clock are left out."""
    clock = F.try_multiply(F.col("seconds"), F.lit(1000))
    fits = F.try_add(clock, F.lit(RISE_INTERVAL_MS)).isNotNull()
    return readings.where(fits).withColumn("clock", clock)


def rise_rows(fired: DataFrame) -> DataFrame:
    """Alert rows ``id, fired_ms, message`` of deadlines on a clock in ms."""
    return fired.select("id", F.col("fired").alias("fired_ms"),
                        alerts.rise_message(F.col("id"), F.col("fired")).alias("message"))


def sensor_rise_alert_event_clock(spark: SparkSession, root: str) -> DataFrame:
    """Rise alerts replayed with event time (seconds, in ms) as the clock: ``id, fired_ms, message``."""
    readings, bucket = _readings(spark, root)
    return rise_rows(alerts.rise_alerts(on_event_clock(readings), bucket, F.col("clock"), RISE_INTERVAL_MS))


def on_arrival_clock(raw: DataFrame, bucket: Column, start: int | None = None) -> DataFrame:
    """Readings ``id, seq, clock``: the latest arrival, in microseconds, of any line up to the reading's own.

    Lines that don't parse move the clock too. ``start`` is the clock that earlier lines have left.
    """
    timed = ordered.running(raw, [], ["seq"], bucket, how="max", value=F.unix_micros("received_at"), out="__clock")
    clock = F.greatest("__clock", F.lit(start).cast("bigint"))
    readings = lines.sensor_readings(timed.select("seq", F.timestamp_micros(clock).alias("received_at"), "line"))
    return readings.select("id", "seq", F.unix_micros("received_at").alias("clock"))


def silence_rows(found: DataFrame) -> DataFrame:
    """Alert rows ``id, last_seq, silent_since, alert_at`` of silences."""
    return found.select("id", F.col("seq").alias("last_seq"), F.timestamp_micros("clock").alias("silent_since"),
                        F.timestamp_micros(F.col("clock") + SILENCE_US).alias("alert_at"))


def sensor_silences(spark: SparkSession, root: str) -> DataFrame:
    """Silences of more than an hour between a sensor's readings or after its last one."""
    raw = _raw(spark, root)
    bucket = ordered.seq_bucket("seq", ordered.seq_bucket_width(raw, "seq"))
    now = raw.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    readings = on_arrival_clock(raw, bucket).withColumn("told", F.lit(False)).checkpoint()  # it is read twice
    return silence_rows(alerts.silences(readings, bucket, now, SILENCE_US).where("silent"))


def sensor_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's days (UTC) with its readings, their range and mean, and its alerts.

    Readings and jumps count on the day of arrival, rise alerts when they fire and silences when they
    reach an hour. Temperatures that aren't finite count as readings only. Lines are parsed and shuffled by
    sensor once for all but the silences, whose clock also follows lines that don't parse.
    """
    readings, bucket = _readings(spark, root)

    def events(df: DataFrame, time: str, kind: str) -> DataFrame:
        temperature = F.col("temperature") if kind == "reading" else F.lit(None).cast("double")
        return df.select("id", F.to_date(time).alias("day"), temperature.alias("temperature"), F.lit(kind).alias("kind"))

    finite = F.when(F.abs("temperature") < float("inf"), F.col("temperature"))  # NaN is above infinity
    with ordered.dealt(readings.drop("seconds"), ["id"], bucket) as readings:
        rows = events(readings, "received_at", "reading").unionByName(
            events(alerts.jump_alerts(readings, bucket), "received_at", "jump")).unionByName(
            events(_arrival_rises(readings, bucket), "fired_at", "rise")).unionByName(
            events(sensor_silences(spark, root), "alert_at", "silence"))
        return rows.groupBy("id", "day").agg(
            F.count_if(F.col("kind") == "reading").alias("readings"), F.min(finite).alias("lowest"),
            F.max(finite).alias("highest"), F.avg(finite).alias("mean"),
            *[F.count_if(F.col("kind") == kind).alias(f"{kind}_alerts") for kind in ("jump", "rise", "silence")]).checkpoint()


# DuckDB statements over the same tables that state the results above.
_SPLIT_SPACE = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
                "ELSE string_split(rtrim(line, ' '), ' ') END")

_PARSED = f"""
WITH f AS (SELECT seq, received_at, line, {_SPLIT_SPACE} AS a FROM sensor_lines),
p AS (SELECT seq, received_at, line, len(a) AS nf, a[1] AS id,
             regexp_replace(a[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t, a[3] AS s FROM f),
v AS (SELECT *, nf >= 3
          AND coalesce(regexp_full_match(t, '[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)'), false)
          AND coalesce(regexp_full_match(s, '[+-]?[0-9]+'), false)
          AND TRY_CAST(s AS BIGINT) IS NOT NULL AS valid FROM p),
readings AS (SELECT seq, received_at, id,
       CASE WHEN t LIKE '%NaN' THEN 'NaN'::DOUBLE
            WHEN t LIKE '-Infinity' THEN '-Infinity'::DOUBLE
            WHEN t LIKE '%Infinity' THEN 'Infinity'::DOUBLE
            ELSE TRY_CAST(t AS DOUBLE) END AS temperature,
       TRY_CAST(s AS BIGINT) AS seconds FROM v WHERE valid)
"""

PARSE_SENSOR_LINES_SQL = _PARSED + "SELECT * FROM readings"

SENSOR_LINE_QUARANTINE_SQL = _PARSED.replace(
    "readings AS (", "unused AS (") + "SELECT seq, received_at, line FROM v WHERE NOT valid"

KEYED_SEQUENCE_SQL = _PARSED + """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq)::BIGINT AS ordinal FROM readings
"""

SENSOR_LAST_STATE_SQL = _PARSED + """
SELECT id, max(seq) AS last_seq, arg_max(temperature, seq) AS temperature,
       count(*)::BIGINT AS readings FROM readings GROUP BY id
"""

_JUMP = _PARSED + """,
j AS (SELECT seq, id, temperature, lag(temperature) OVER w AS prev, row_number() OVER w AS rn
      FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq))
"""

SENSOR_JUMP_ALERT_ZERO_SQL = _JUMP.replace("readings AS (", "readings AS (") + """
SELECT seq, id, '最近两次温度差值过大' AS message, temperature,
       CASE WHEN rn = 1 THEN 0.0 ELSE prev END AS previous FROM j
WHERE NOT isnan(temperature) AND NOT isnan(CASE WHEN rn = 1 THEN 0.0 ELSE prev END)
  AND NOT isnan(abs(temperature - CASE WHEN rn = 1 THEN 0.0 ELSE prev END))
  AND abs(temperature - CASE WHEN rn = 1 THEN 0.0 ELSE prev END) > 10
"""

SENSOR_JUMP_ALERT_SQL = _JUMP + """
SELECT seq, id, '最近两次温差过大' AS message, temperature, prev AS previous FROM j
WHERE rn > 1 AND NOT isnan(temperature) AND NOT isnan(prev)
  AND NOT isnan(abs(temperature - prev)) AND abs(temperature - prev) > 10
"""


def _rise_sql(clock: str, interval: int, select: str) -> str:
    return _PARSED.replace("WITH f AS", "WITH RECURSIVE f AS") + f""",
e0 AS (SELECT id, seq, temperature AS t, {clock} AS c0,
              lag(temperature) OVER w AS prev, row_number() OVER w AS rn
       FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq)),
e AS (SELECT *, max(c0) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM e0),
st AS (
  SELECT id, rn, CAST(NULL AS BIGINT) AS fired, CAST(NULL AS BIGINT) AS due FROM e WHERE rn = 1
  UNION ALL
  SELECT e.id, e.rn,
         CASE WHEN st.due <= e.c THEN st.due END,
         CASE WHEN NOT isnan(e.t) AND NOT isnan(e.prev) AND e.t < e.prev THEN NULL
              WHEN NOT isnan(e.t) AND NOT isnan(e.prev) AND e.t > e.prev
                   AND (st.due IS NULL OR st.due <= e.c) THEN e.c + {interval}
              WHEN st.due <= e.c THEN NULL
              ELSE st.due END
  FROM st JOIN e ON e.id = st.id AND e.rn = st.rn + 1),
last_rn AS (SELECT id, max(rn) AS rn FROM e GROUP BY id),
fired AS (SELECT id, fired FROM st WHERE fired IS NOT NULL
          UNION ALL
          SELECT st.id, st.due FROM st JOIN last_rn USING (id, rn) WHERE st.due IS NOT NULL)
{select}
"""


SENSOR_RISE_ALERT_SQL = _rise_sql(
    "epoch_us(received_at)", RISE_INTERVAL_MS * 1000,
    "SELECT id, make_timestamp(fired) AS fired_at, "
    "id || '在' || (fired // 1000)::VARCHAR || '温度连续上升' AS message FROM fired")

SENSOR_RISE_ALERT_EVENT_CLOCK_SQL = _rise_sql(
    "seconds * 1000", RISE_INTERVAL_MS,
    "SELECT id, fired AS fired_ms, id || '在' || fired::VARCHAR || '温度连续上升' AS message "
    "FROM fired")


def write_parsed_sensor_lines(spark: SparkSession, root: str, path: str) -> None:
    """Parse every line once and write readings and rejected lines side by side in one pass:
    ``{path}/kind=readings`` holds the typed readings, ``{path}/kind=quarantine`` the lines that
    do not parse, unchanged."""
    parsed = lines.parse_sensor(_raw(spark, root))
    kind = F.when(F.col("valid"), F.lit("readings")).otherwise(F.lit("quarantine"))
    parsed.withColumn("kind", kind).drop("valid").write.partitionBy("kind").parquet(path)

SENSOR_SILENCE_ALERT_SQL = _PARSED + """,
clocks AS (SELECT seq, max(received_at) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clock FROM sensor_lines),
heard AS (SELECT id, seq, clock, coalesce(lead(clock) OVER (PARTITION BY id ORDER BY seq),
                                          (SELECT max(received_at) FROM sensor_lines)) AS until
          FROM readings JOIN clocks USING (seq))
SELECT id, seq AS last_seq, clock AS silent_since, clock + INTERVAL 1 HOUR AS alert_at
FROM heard WHERE until > clock + INTERVAL 1 HOUR
"""

SENSOR_DAILY_REPORT_SQL = f"""
WITH happened AS (
    SELECT id, received_at AS happened_at, temperature, 'reading' AS kind FROM ({PARSE_SENSOR_LINES_SQL})
    UNION ALL SELECT j.id, l.received_at, NULL, 'jump' FROM ({SENSOR_JUMP_ALERT_SQL}) j JOIN sensor_lines l USING (seq)
    UNION ALL SELECT id, fired_at, NULL, 'rise' FROM ({SENSOR_RISE_ALERT_SQL})
    UNION ALL SELECT id, alert_at, NULL, 'silence' FROM ({SENSOR_SILENCE_ALERT_SQL}))
SELECT id, happened_at::DATE AS day, count(*) FILTER (kind = 'reading') AS readings,
       min(temperature) FILTER (isfinite(temperature)) AS lowest, max(temperature) FILTER (isfinite(temperature)) AS highest,
       avg(temperature) FILTER (isfinite(temperature)) AS mean, count(*) FILTER (kind = 'jump') AS jump_alerts,
       count(*) FILTER (kind = 'rise') AS rise_alerts, count(*) FILTER (kind = 'silence') AS silence_alerts
FROM happened GROUP BY ALL
"""
