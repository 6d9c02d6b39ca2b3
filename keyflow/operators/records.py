"""Record-level operators on student changes: dedup, null records, routing, latest-per-key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Branch tags of the gender routing: boys for exactly "M", girls for everything else.
BOYS_TAG = "男生"
GIRLS_TAG = "女生"


def dedup_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``, for inputs whose rows with equal keys are identical copies."""
    return df.dropDuplicates(list(keys))


def drop_null_records(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop rows whose ``fields`` are all null; rows with some nulls pass."""
    all_null = F.lit(True)
    for f in fields:
        all_null = all_null & F.col(f).isNull()
    return df.filter(~all_null)


def route_by_tag(df: DataFrame, tag: Column, out: str = "tag") -> DataFrame:
    """Tag each row; a branch is then ``filter(col(out) == t)``."""
    return df.withColumn(out, tag)


def gender_tag(gender: str = "gender") -> Column:
    """``男生`` when the value is exactly ``M``; ``女生`` otherwise, null included."""
    return F.when(F.col(gender).eqNullSafe(F.lit("M")), F.lit(BOYS_TAG)).otherwise(F.lit(GIRLS_TAG))


def branch(df: DataFrame, tag_value: str, tag: str = "tag") -> DataFrame:
    """The rows of one branch."""
    return df.filter(F.col(tag) == tag_value)


def latest_per_key(df: DataFrame, key: str, order: str, fields: Sequence[str]) -> DataFrame:
    """The ``fields`` of the highest-``order`` row per ``key`` (the last change wins).

    A grouped ``max_by`` of one struct: partial aggregation keeps one row per key and task
    before the shuffle, so a hot key costs no more than any other.
    """
    latest = F.max_by(F.struct(*[F.col(f) for f in fields]), F.col(order))
    return (df.groupBy(key).agg(latest.alias("__latest"))
            .select(key, *[F.col(f"__latest.{f}").alias(f) for f in fields if f != key]))


def partial_upsert(target: DataFrame, changes: DataFrame, *, key: str, order: str,
                   update: Sequence[str], insert_only: Sequence[str]) -> DataFrame:
    """The target after applying ``changes`` in ``order``: existing keys update only ``update``.

    A new key takes ``insert_only`` columns from its first change and ``update`` columns from its
    last; an existing key keeps its ``insert_only`` values and takes ``update`` values, nulls
    included, from its last change. Changes are reduced to one row per key by a grouped
    aggregate first, so the join sees each key once on each side.
    """
    agg = [F.max_by(F.col(c), F.col(order)).alias(c) for c in update]
    agg += [F.min_by(F.col(c), F.col(order)).alias(c) for c in insert_only]
    per_key = changes.groupBy(key).agg(*agg).withColumn("__changed", F.lit(True))
    t = target.withColumn("__present", F.lit(True))
    j = t.alias("t").join(per_key.alias("c"), key, "full_outer")
    cols = [F.col(key)]
    for c in target.columns:
        if c == key:
            continue
        if c in update:
            cols.append(F.when(F.col("c.__changed"), F.col(f"c.{c}"))
                        .otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("t.__present"), F.col(f"t.{c}"))
                        .otherwise(F.col(f"c.{c}")).alias(c))
    return j.select(*cols)
