"""Jobs built from callers' own functions: row functions, ordered folds, keyed state, a custom
source and a custom sink. Each shows one extension point on real tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import event_windows as ew
from keyflow.operators import lines, user_functions
from keyflow.plans.visit_jobs import SLIDE_US, WINDOW_US
from keyflow.session import prepare, run_folder
from keyflow.sinks.user_sink import JsonLinesWriter, write_table
from keyflow.sources.tables import read_table, table_path
from keyflow.sources.user_source import ParquetSlicesSource
from keyflow.streaming.stateful import keyed_state_map

TOKEN_SCHEMA = "path string, line_no bigint, pos int, token string, length int"
STUDENT_SCHEMA = "seq bigint, id string, name string, age int, gender string"


def mentions_hello(row: dict) -> bool:
    """A caller's predicate: the line mentions ``hello`` in any case."""
    return "hello" in row["line"].lower()


def split_words(row: dict):
    """A caller's one-to-many function: the line's whitespace-separated words with positions."""
    for pos, token in enumerate(row["line"].split()):
        yield {"path": row["path"], "line_no": row["line_no"], "pos": pos, "token": token,
               "length": len(token)}


def user_row_functions(spark: SparkSession, root: str) -> DataFrame:
    """Lines that mention ``hello``, split into words by the caller's functions."""
    prepare(spark)
    text = read_table(spark, root, "text_lines")
    return user_functions.apply(text, predicate=mentions_hello, flat_mapper=split_words,
                                flat_schema=TOKEN_SCHEMA)


def keep_larger_count(acc: dict, row: dict) -> dict:
    """A caller's binary reduce: keep the row with the larger count (the earlier on ties)."""
    return acc if acc["count"] >= row["count"] else row


def user_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor and 15 s window sliding by 5 s, the caller's reduce over rows in arrival order.

    The reduce keeps the row with the largest count, so ``max_count`` is each window's maximum.
    A key is a visitor and a window, so even the busiest visitor spreads over many keys and one
    fold per key suffices.
    """
    prepare(spark)
    raw = read_table(spark, root, "visit_lines")
    rows = ew.assign_windows(lines.visit_rows(raw), WINDOW_US, SLIDE_US)
    folded = user_functions.reduce_by_key(
        rows.select("id", "window_start", "window_end", "seq", "count"),
        ["id", "window_start", "window_end"], ["seq"], keep_larger_count,
        "id string, window_start timestamp, window_end timestamp, seq bigint, count int")
    return folded.select("id", "window_start", "window_end", F.col("count").alias("max_count"))


def count_and_previous(row: dict, state):
    """A caller's stateful step: per sensor, the reading number and the previous temperature."""
    n, last = state if state is not None else (0, None)
    t = row["temperature"]
    out = {"seq": row["seq"], "id": row["id"], "temperature": t, "n": n + 1, "previous": last}
    return [out], (n + 1, t)


def keyed_stateful_map(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor reading with its number and the previous temperature, from keyed state."""
    prepare(spark)
    readings = lines.sensor_readings(read_table(spark, root, "sensor_lines"))
    return keyed_state_map(readings, ["id"], ["seq"], count_and_previous,
                           "seq bigint, id string, temperature double, n bigint, previous double")


def user_source(spark: SparkSession, root: str) -> DataFrame:
    """The sensor lines read through the caller-defined slice source."""
    prepare(spark)
    spark.dataSource.register(ParquetSlicesSource)
    return (spark.read.format(ParquetSlicesSource.name())
            .option("path", table_path(root, "sensor_lines")).load())


def user_sink(spark: SparkSession, root: str) -> DataFrame:
    """Student changes written through a caller-defined sink (one connection per partition);
    returns what the sink received."""
    prepare(spark)
    folder = run_folder(spark, "user_sink")
    write_table(read_table(spark, root, "student_changes"), lambda: JsonLinesWriter(folder))
    return spark.read.schema(STUDENT_SCHEMA).json(folder)


