"""Messages shaped like a topic reader's rows: key, value, topic, partition, offset, timestamp.

A replay after a restart delivers runs of messages again, identical in every column. A message
is identified by its source position ``(topic, partition, offset)``; payloads are never used to
deduplicate, because equal payloads at different offsets are different messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyflow.functions.text import decode_utf8
from keyflow.operators import ordered

POSITION = ("topic", "partition", "offset")


def distinct_messages(messages: DataFrame, topic: str | None = None, *,
                      require_value: bool = False) -> DataFrame:
    """One row per source position, optionally of one topic and with a non-null value.

    The filters run before the shuffle of the deduplication and reach the Parquet scan.
    """
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    if require_value:
        messages = messages.filter(F.col("value").isNotNull())
    return messages.dropDuplicates(list(POSITION))


RANGES = "topic string, partition int, first_offset bigint, last_offset bigint, deliveries bigint"


def _joined(parts: DataFrame, *keys: str) -> DataFrame:
    """Ranges that overlap or follow each other without a gap as one, separately per ``keys``."""
    by_offset = Window.partitionBy("topic", "partition", *keys).orderBy("first_offset")
    reached = F.max("last_offset").over(by_offset.rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("__opens", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
            .withColumn("__range", F.sum("__opens").over(by_offset))
            .groupBy("topic", "partition", *keys, "__range")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                 F.sum("deliveries").alias("deliveries")).drop("__range"))


def offset_ranges(messages: DataFrame, earlier: DataFrame | None = None, span: int = 1 << 18) -> DataFrame:
    """Unbroken ranges of the offsets received per partition, with the deliveries in each: columns of ``RANGES``.

    ``earlier`` has the ranges received before. Offsets are joined within spans first, so that a busy partition is
    spread over many tasks; then one task sees a partition's ranges, which are as many as its gaps and spans.
    """
    parts = (messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("deliveries"))
             .select("topic", "partition", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"),
                     "deliveries", F.floor(F.col("offset") / span).alias("__span")))
    parts = _joined(parts, "__span").drop("__span")
    return _joined(parts if earlier is None else parts.unionByName(earlier))


def outside_ranges(messages: DataFrame, ranges: DataFrame, span: int = 1 << 18) -> DataFrame:
    """One row for each message whose offset is in none of ``ranges``: what was not received before."""
    none = [F.lit(None).cast(field.dataType).alias(field.name) for field in messages.schema if field.name not in POSITION]
    rows = messages.dropDuplicates(list(POSITION)).withColumn("__last", F.lit(None).cast("bigint")).unionByName(
        ranges.select("topic", "partition", F.col("first_offset").alias("offset"), *none, F.col("last_offset").alias("__last")))
    rows = rows.withColumn("__message", F.col("__last").isNull())
    reached = ordered.running(rows, ["topic", "partition"], ["offset", "__message"], F.floor(F.col("offset") / span),
                              how="max", value="__last", out="__reached")
    return reached.filter(F.col("__message") & F.coalesce(F.col("__reached") < F.col("offset"), F.lit(True))).select(*messages.columns)


def decoded(messages: DataFrame, *, key: bool = False) -> DataFrame:
    """Replace the binary value (and key) with UTF-8 text; invalid bytes become U+FFFD."""
    out = messages.withColumn("value", decode_utf8("value"))
    if key:
        out = out.withColumn("key", decode_utf8("key"))
    return out


def read_topic(spark: SparkSession, brokers: str, topic: str, *, starting: str = "earliest",
               committed_only: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Stream a topic's messages: ``key, value, topic, partition, offset, timestamp, ...``.

    ``committed_only`` reads only messages of committed producer transactions. New partitions
    are discovered while the stream runs. Needs Spark's Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if committed_only:
        reader = reader.option("kafka.isolation.level", "read_committed")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
