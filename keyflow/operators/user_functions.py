"""Callers' own logic applied to tables and streams: predicates, maps, one-to-many functions and
ordered folds.

Functions run in Python workers on Arrow record batches through ``mapInArrow``, so Spark still
partitions and shuffles the work and values such as NaN keep their identity (a pandas round
trip would turn NaN into null). Built-in operators never need these. Row functions receive one
row as a dict and return dicts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Row = dict


def arrow_schema(df: DataFrame, schema: str | StructType) -> tuple[StructType, pa.Schema]:
    """The Spark and Arrow forms of an output schema given as DDL text or a StructType."""
    struct = schema if isinstance(schema, StructType) else \
        df.sparkSession.createDataFrame([], schema).schema
    return struct, to_arrow_schema(struct)


def rows_to_batch(rows: list[Row], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def filter_rows(df: DataFrame, predicate: Callable[[Row], bool]) -> DataFrame:
    """Keep the rows for which ``predicate(row)`` is true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = pa.array([bool(predicate(r)) for r in batch.to_pylist()], type=pa.bool_())
            yield batch.filter(keep)
    return df.mapInArrow(run, df.schema)


def map_rows(df: DataFrame, fn: Callable[[Row], Row], schema: str | StructType) -> DataFrame:
    """One output row ``fn(row)`` per input row, with the given output schema."""
    struct, arrow = arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows_to_batch([fn(r) for r in batch.to_pylist()], arrow)
    return df.mapInArrow(run, struct)


def flat_map_rows(df: DataFrame, fn: Callable[[Row], Iterable[Row]],
                  schema: str | StructType) -> DataFrame:
    """Zero or more output rows ``fn(row)`` per input row, with the given output schema."""
    struct, arrow = arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows_to_batch([o for r in batch.to_pylist() for o in fn(r)], arrow)
    return df.mapInArrow(run, struct)


def fold_clustered(keys: Sequence[str], step: Callable[[Row, object], tuple[list[Row], object]],
                   arrow: pa.Schema, finish: Callable[[object], list[Row]] | None = None):
    """Run ``step(row, state) -> (rows, state)`` over rows clustered by key and sorted in order.

    State starts as None for every key and is carried across Arrow batches, so a key is never
    held in memory as a whole. ``finish(state)`` may emit rows when a key ends.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple | None = None
        state: object = None
        for batch in batches:
            out: list[Row] = []
            for r in batch.to_pylist():
                k = tuple(r[c] for c in keys)
                if k != current:
                    if current is not None and finish is not None:
                        out.extend(finish(state))
                    current, state = k, None
                emitted, state = step(r, state)
                out.extend(emitted)
            if out:
                yield rows_to_batch(out, arrow)
        if current is not None and finish is not None:
            tail = finish(state)
            if tail:
                yield rows_to_batch(tail, arrow)
    return run


def _fold_step(keys: Sequence[str], fn: Callable[[Row, Row], Row], cols: list[str]):
    def step(r: Row, acc):
        if acc is None:
            return [], {c: r[c] for c in cols}
        merged = {**r, **fn(acc, r), **{c: r[c] for c in keys}}
        return [], {c: merged[c] for c in cols}
    return step


def reduce_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  fn: Callable[[Row, Row], Row], schema: str, *,
                  bucket: Column | None = None) -> DataFrame:
    """Fold each key's rows, in ``order``, with the binary function ``fn(acc, row) -> row``.

    ``schema`` lists the key columns, the order columns and the folded value columns. With a
    ``bucket`` (a coarsening of the order, see :mod:`keyflow.operators.ordered`) ``fn`` must be
    associative: each (key, bucket) is folded in parallel and the partial results are folded
    per key in bucket order, so a hot key is spread over many tasks. Without one, each key is
    folded by one task, streaming through its rows in bounded memory.
    """
    keys, order = list(keys), list(order)
    struct, arrow = arrow_schema(df, schema)
    cols = struct.fieldNames()

    def last(acc):
        return [acc] if acc is not None else []

    if bucket is None:
        clustered = df.select(*cols).repartition(*keys).sortWithinPartitions(*keys, *order)
        return clustered.mapInArrow(fold_clustered(keys, _fold_step(keys, fn, cols), arrow, last),
                                    struct)
    with_b = df.select(*cols).withColumn("__b", bucket)
    p_struct, p_arrow = arrow_schema(with_b, with_b.schema)
    p_cols = p_struct.fieldNames()
    partial = (with_b.repartition(*keys, "__b").sortWithinPartitions(*keys, "__b", *order)
               .mapInArrow(fold_clustered(keys + ["__b"], _fold_step(keys + ["__b"], fn, p_cols),
                                          p_arrow, last), p_struct))
    return (partial.repartition(*keys).sortWithinPartitions(*keys, "__b")
            .mapInArrow(fold_clustered(keys, _fold_step(keys, fn, cols), arrow, last), struct))


def apply(df: DataFrame, *, predicate: Callable[[Row], bool] | None = None,
          mapper: Callable[[Row], Row] | None = None, map_schema: str | None = None,
          flat_mapper: Callable[[Row], Iterable[Row]] | None = None,
          flat_schema: str | None = None) -> DataFrame:
    """Apply any of a predicate, a map and a one-to-many function, in that order."""
    out = df
    if predicate is not None:
        out = filter_rows(out, predicate)
    if mapper is not None:
        out = map_rows(out, mapper, map_schema or out.schema)
    if flat_mapper is not None:
        out = flat_map_rows(out, flat_mapper, flat_schema or out.schema)
    return out
