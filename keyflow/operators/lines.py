"""Parsing of socket-style text lines into typed readings, with a quarantine for bad lines.

A line is split at single spaces with trailing empty fields removed, exactly like the sources
the jobs were written for. Validity is decided by regular expressions before any cast, so a bad
line is never an error: it is flagged and can be set aside. Everything here is a narrow,
codegen-friendly projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import bind, split_single_space, strip_controls

# A decimal number: optional sign, digits with an optional point (or a point and digits),
# optional exponent; or NaN / Infinity with an optional sign.
DECIMAL_NUMBER = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# A decimal integer: optional sign, digits only. "\\z" is the very end: "$" would also match
# before a final line terminator, letting a trailing carriage return through.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
# Largest whole second a microsecond timestamp can hold.
_MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def parse_sensor(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id``, ``temperature``, ``seconds`` and ``valid`` parsed from ``<id> <temp> <seconds>``.

    The temperature field may carry leading or trailing control characters; the seconds field must
    be a bare 64-bit integer. Extra fields are ignored. Invalid lines get ``valid = false`` and
    null parsed fields.
    """
    d = bind(df, __f=split_single_space(F.col(line)))
    d = bind(d, __n=F.size("__f"), __id=F.get(F.col("__f"), 0),
             __t=strip_controls(F.get(F.col("__f"), 1)), __s=F.get(F.col("__f"), 2))
    seconds = F.expr("try_cast(`__s` as bigint)")
    valid = ((F.col("__n") >= 3)
             & F.coalesce(F.col("__t").rlike(DECIMAL_NUMBER), F.lit(False))
             & F.coalesce(F.col("__s").rlike(DECIMAL_INTEGER), F.lit(False))
             & seconds.isNotNull())
    return (d.withColumn("valid", valid)
            .withColumn("id", F.when(F.col("valid"), F.col("__id")))
            .withColumn("temperature", F.when(F.col("valid"), F.expr("try_cast(`__t` as double)")))
            .withColumn("seconds", F.when(F.col("valid"), seconds))
            .drop("__f", "__n", "__id", "__t", "__s"))


def parse_visit(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id``, ``count``, ``event_time`` and ``valid`` parsed from ``<id> <count> <seconds>``.

    Count and seconds are trimmed of control characters; count must fit 32 bits and seconds times
    1000 must fit 64 bits. The id is the first field exactly, possibly empty.
    """
    d = bind(df, __f=split_single_space(F.col(line)))
    d = bind(d, __n=F.size("__f"), __id=F.get(F.col("__f"), 0),
             __c=strip_controls(F.get(F.col("__f"), 1)),
             __s=strip_controls(F.get(F.col("__f"), 2)))
    d = bind(d, __ci=F.expr("try_cast(`__c` as int)"), __si=F.expr("try_cast(`__s` as bigint)"))
    valid = ((F.col("__n") >= 3)
             & F.coalesce(F.col("__c").rlike(DECIMAL_INTEGER), F.lit(False))
             & F.coalesce(F.col("__s").rlike(DECIMAL_INTEGER), F.lit(False))
             & F.col("__ci").isNotNull()
             & F.expr("try_multiply(`__si`, 1000L)").isNotNull())
    event_time = F.when(F.abs(F.col("__si")) <= _MAX_TIMESTAMP_SECONDS,
                        F.timestamp_seconds(F.col("__si")))
    return (d.withColumn("valid", valid)
            .withColumn("id", F.when(F.col("valid"), F.col("__id")))
            .withColumn("count", F.when(F.col("valid"), F.col("__ci")))
            .withColumn("event_time", F.when(F.col("valid"), event_time))
            .drop("__f", "__n", "__id", "__c", "__s", "__ci", "__si"))


def sensor_readings(sensor_lines: DataFrame) -> DataFrame:
    """Valid sensor readings: seq, received_at, id, temperature, seconds."""
    return (parse_sensor(sensor_lines).filter("valid")
            .select("seq", "received_at", "id", "temperature", "seconds"))


def sensor_quarantine(sensor_lines: DataFrame) -> DataFrame:
    """Sensor lines that do not parse, unchanged: seq, received_at, line."""
    return parse_sensor(sensor_lines).filter(~F.col("valid")).select("seq", "received_at", "line")


def visit_rows(visit_lines: DataFrame) -> DataFrame:
    """Valid visit rows: seq, received_at, id, count, event_time."""
    return (parse_visit(visit_lines).filter("valid")
            .select("seq", "received_at", "id", "count", "event_time"))


def visit_quarantine(visit_lines: DataFrame) -> DataFrame:
    """Visit lines that do not parse, unchanged: seq, received_at, line."""
    return parse_visit(visit_lines).filter(~F.col("valid")).select("seq", "received_at", "line")
