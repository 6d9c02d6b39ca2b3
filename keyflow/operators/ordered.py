"""Order-dependent keyed aggregates that stay parallel when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task, so a key
with a third of a 100 TB input would be sorted by a single task. Instead each operator here works
in two passes over a *bucket*: a coarsening of the order (``seq div width``, or ``(path,
line_no div width)``) that is non-decreasing along it.

1. Within ``(key, bucket)`` a window computes the local running values. Buckets bound the size of
   every window partition, so a hot key is spread over many tasks.
2. The per-bucket totals (one row per key and bucket, tiny next to the input) get an exclusive
   prefix over buckets, which is joined back on ``(key, bucket)``.

The totals are aggregated from the input with map-side combining, so the input itself is
shuffled once, for the window. A scan reads its input twice (rows and totals), so a scan chained
on another scan's result should have that result :func:`kept`; kept rows keep their ``(key, bucket)``
partitioning, and the chained scan needs no new shuffle. Several scans of the same rows share one
shuffle if these are :func:`dealt` first. Null keys form their own group: keys are packed into a
struct, which compares nulls as equal in the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from pyspark.sql.window import Window
from pyspark.storagelevel import StorageLevel

KEY = "__key"
BUCKET = "__bucket"
DEFAULT_ROWS_PER_BUCKET = 1 << 18


def seq_bucket_width(df: DataFrame, seq: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Width in ``seq`` units that puts about ``rows_per_bucket`` rows in each bucket.

    Runs one small aggregate (min, max and count of one column). Sequence numbers may be sparse,
    so the width is scaled by their density.
    """
    row = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"), F.count(seq).alias("n")).first()
    if row is None or not row["n"]:
        return rows_per_bucket
    span = int(row["hi"]) - int(row["lo"]) + 1
    return max(1, span * rows_per_bucket // int(row["n"]))


def tasks_for(rows: int, rows_per_task: int = 1 << 17) -> int:
    """Number of tasks that sort ``rows`` rows, so that up to half a billion rows none of them gets more as rows increase."""
    return min(1 << 12, max(1, -(-rows // rows_per_task)))


def seq_bucket(seq: str, width: int) -> Column:
    """Bucket of a sequence column: ``seq div width``."""
    return F.floor(F.col(seq) / F.lit(width)).cast("bigint")


def line_bucket(path: str = "path", line_no: str = "line_no",
                lines_per_bucket: int = 1 << 16) -> Column:
    """Bucket for text ordered by ``(path, line_no, ...)``: the path and a run of its lines.

    Runs are long so that even the commonest word has few buckets per file: the bucket prefix
    of one word is computed by one task over one row per bucket.
    """
    return F.struct(F.col(path).alias("p"),
                    F.floor(F.col(line_no) / F.lit(lines_per_bucket)).cast("bigint").alias("c"))


@dataclass(frozen=True)
class Spec:
    """One running value: ``kind`` is count, sum, max or previous; ``out`` names the result.

    ``count`` counts rows. ``sum`` and ``max`` skip nulls; a sum with no value so far is 0 and such
    a max is null. ``exclusive`` leaves the current row out. ``previous`` is the value on the row
    just before, with ``has_out`` telling a first row (false) from an earlier null (true).
    """
    kind: str
    out: str
    value: str | Column | None = None
    exclusive: bool = False
    has_out: str | None = None


def prepare(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Add the key struct and bucket that :func:`scan` partitions on.

    Both are non-nullable (a struct, and a bucket with nulls mapped to a sentinel), so the join
    of per-bucket carries infers no extra filter on one side only, and the two reads of the
    input stay identical for Spark to share any exchange below them. Rows that :func:`dealt` has
    prepared for the same keys stay as they are, so that no scan shuffles them again.
    """
    if KEY in df.columns and df.schema[KEY].dataType.fieldNames() == list(keys):
        return df
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))
    if not isinstance(df.select(bucket.alias("b")).schema["b"].dataType, StructType):
        bucket = F.coalesce(bucket, F.lit(-(1 << 62)))
    return df.withColumn(KEY, key).withColumn(BUCKET, bucket)


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows computed once and kept on disk, which leaves the memory to sorts, for as long as the context lasts.

    What is made of them must be computed before the context ends. Unlike a checkpoint under adaptive execution, kept rows
    don't lose their partitioning.
    """
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()  # the two halves of a scan read the rows at once, and one would wait for the other to compute them
        yield rows
    finally:
        rows.unpersist()


def dealt(df: DataFrame, keys: Sequence[str], bucket: Column) -> AbstractContextManager[DataFrame]:
    """Rows shuffled once for several scans by the same ``keys`` and ``bucket``, and kept as by :func:`kept`."""
    return kept(prepare(df, keys, bucket).repartition(KEY, BUCKET))


def finish(df: DataFrame) -> DataFrame:
    """Drop the helper columns added by :func:`prepare`."""
    return df.drop(KEY, BUCKET)


def _val(v: str | Column) -> Column:
    return F.col(v) if isinstance(v, str) else v


def scan(prepared: DataFrame, order: Sequence[str], specs: Sequence[Spec], tasks: int | None = None) -> DataFrame:
    """Compute every spec in one windowed pass plus one join of per-bucket carries.

    ``tasks`` deals whole buckets to that many tasks; without it Spark's settings say how many there are.
    It suits scans with few keys: their carries are few, and may be sent to every task.
    """
    w_in = Window.partitionBy(KEY, BUCKET).orderBy(*order)
    dealt = prepared if tasks is None else prepared.repartition(tasks, BUCKET)
    d = dealt.withColumn("__pos", F.row_number().over(w_in))
    locals_, totals, carries = [], [], []
    # Bucket totals are aggregated from the input itself, combined map-side, so only one row
    # per (key, bucket) and task is shuffled for them; the input is shuffled once, for the window.
    for i, s in enumerate(specs):
        loc, tot = f"__l{i}", f"__t{i}"
        if s.kind == "previous":
            d = d.withColumn(loc, F.lag(_val(s.value)).over(w_in))
            # By a single number Spark needs no sort to find the last row; a struct keeps rows whose order is null.
            single = len(order) == 1 and isinstance(prepared.schema[order[0]].dataType, LongType)
            ordering = (F.coalesce(F.col(order[0]), F.lit(-(1 << 63))) if single
                        else F.struct(*[F.col(c) for c in order]))
            totals.append(F.max_by(_val(s.value), ordering).alias(tot))
        else:
            frame = (Window.unboundedPreceding, -1 if s.exclusive else 0)
            w = w_in.rowsBetween(*frame)
            if s.kind == "count":
                d = d.withColumn(loc, F.count(F.lit(1)).over(w))
                totals.append(F.count(F.lit(1)).alias(tot))
            elif s.kind == "sum":
                d = d.withColumn(loc, F.sum(_val(s.value)).over(w))
                totals.append(F.sum(_val(s.value)).alias(tot))
            elif s.kind == "max":
                d = d.withColumn(loc, F.max(_val(s.value)).over(w))
                totals.append(F.max(_val(s.value)).alias(tot))
            else:
                raise ValueError(f"unknown running value {s.kind!r}")
        locals_.append(loc)
    per_bucket = prepared.groupBy(KEY, BUCKET).agg(*totals)
    w_b = Window.partitionBy(KEY).orderBy(BUCKET)
    w_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    for i, s in enumerate(specs):
        tot, car = f"__t{i}", f"__c{i}"
        if s.kind == "previous":
            per_bucket = (per_bucket.withColumn(car, F.lag(tot).over(w_b))
                          .withColumn(f"__h{i}", F.lag(F.lit(True)).over(w_b)))
        elif s.kind in ("count", "sum"):
            per_bucket = per_bucket.withColumn(car, F.sum(tot).over(w_before))
        else:
            per_bucket = per_bucket.withColumn(car, F.max(tot).over(w_before))
        carries.append(car)
    per_bucket = per_bucket.drop(*[f"__t{i}" for i in range(len(specs))])
    if tasks is None:
        # Rare words have about as many carries as rows. Spark judges their size by the input's compressed files, and would
        # gather them on its driver to broadcast them.
        per_bucket = per_bucket.hint("merge")
    j = d.join(per_bucket, [KEY, BUCKET], "inner")
    zero = F.lit(0).cast("bigint")
    for i, s in enumerate(specs):
        loc, car = F.col(f"__l{i}"), F.col(f"__c{i}")
        if s.kind == "previous":
            first = F.col("__pos") == 1
            j = (j.withColumn(s.out, F.when(first, car).otherwise(loc))
                 .withColumn(s.has_out or f"__has{i}",
                             F.when(first, F.coalesce(F.col(f"__h{i}"), F.lit(False)))
                             .otherwise(F.lit(True)))
                 .drop(f"__h{i}"))
        elif s.kind in ("count", "sum"):
            j = j.withColumn(s.out, F.coalesce(car, zero) + F.coalesce(loc, zero))
        else:
            j = j.withColumn(s.out, F.greatest(car, loc))
        j = j.drop(f"__l{i}", f"__c{i}")
    return j.drop("__pos")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, *,
            how: str, value: str | Column | None = None, out: str = "running",
            exclusive: bool = False) -> DataFrame:
    """Running ``count``, ``sum`` or ``max`` per key in ``order``, as a new column ``out``."""
    spec = Spec(how, out, value, exclusive)
    return finish(scan(prepare(df, keys, bucket), order, [spec]))


def previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, *,
             value: str, out: str = "previous", has_out: str = "has_previous") -> DataFrame:
    """The key's ``value`` on the row just before each row in ``order``."""
    spec = Spec("previous", out, value, has_out=has_out)
    return finish(scan(prepare(df, keys, bucket), order, [spec]))


def ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
            out: str = "ordinal") -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    return running(df, keys, order, bucket, how="count", out=out)
