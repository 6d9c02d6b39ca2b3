"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranked(df: DataFrame, keys: list[str], place: Column, ranges: int, order: list[str],
            name: str) -> DataFrame:
    """Adds each row's rank from 0 within its keys, in order of ``place`` (0 to 1) and ``order``.

    Rows are dealt to equal ranges of ``place``; a rank is the number of rows in earlier ranges
    plus the rank within the own one, so a key with very many rows is many small groups.
    """
    df = df.withColumn("_range", F.least(F.floor(place * ranges), F.lit(ranges - 1)).cast("int"))
    within = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys, "_range").count().withColumn(
        "_before", F.coalesce(F.sum("count").over(within), F.lit(0))).select(
        *[F.col(c).alias(f"_of_{c}") for c in [*keys, "_range"]], "_before")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, "_range"]]
    own = Window.partitionBy(*keys, "_range").orderBy(place, *order)
    return df.join(starts, same).withColumn(
        name, F.col("_before") + F.row_number().over(own) - 1).select(*df.drop("_range").columns, name)


def interleave_shards(df: DataFrame, shards: int = 8, *, id_col: str = "doc_id",
                      text_col: str = "text", source_col: str = "source", seed: int = 0,
                      rows_per_range: int = 20_000) -> DataFrame:
    """Deal rows to ``shards`` shards of equal row counts (at most one apart) and equal mixture.

    Rows are shuffled by a seeded hash and ranked within their source; sorted by rank over the
    source's row count, the sources interleave in proportion, and equal cuts of that order are
    the shards. Returns ``doc_id, source, size, text_crc32, law, shard, slot``: size is the UTF-8
    bytes of the text plus 1, slot counts from 0 within the shard.

    Null sources are a source of their own, null texts are empty, null ids are rows like others,
    repeated rows each get a slot, other columns are ignored, and an empty table gives no rows.
    """
    text = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8")
    rows = df.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                     (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    n = df.count()
    ranges = 64 + n // rows_per_range
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"), 11) / F.lit(2.0 ** 53)
    ties = ["doc_id", "text_crc32", "size"]
    ranked = _ranked(rows.withColumn("_place", shuffled), ["source"], F.col("_place"), ranges, ties, "_rank")
    sources = rows.groupBy("source").agg(F.count("*").alias("_of"))
    ranked = ranked.join(sources.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_place", (F.col("_rank") + 0.5) / F.col("_of"))
    ties = ["source", *ties]
    placed = _ranked(ranked.withColumn("_all", F.lit(0)), ["_all"], F.col("_place"), ranges, ties, "_at")
    total, count = F.lit(n).cast("long"), F.lit(shards).cast("long")
    shard = F.expr(f"(_at * {shards}) div {max(n, 1)}")
    return placed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("_at") - F.ceil(F.col("shard") * total / count)).cast("long").alias("slot"))
