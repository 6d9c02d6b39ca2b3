"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.session import ship_package


def finite(vector: Column) -> Column:
    """True for a vector whose components are all numbers."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def _matrices(rows: pd.DataFrame, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors by dimension, in id order, each id once (its smallest vector)."""
    for size, part in rows.groupby(rows["vector"].map(len)):
        ids = part["id"].to_numpy()
        vectors = np.floor(np.stack(part["vector"].to_numpy()).astype(np.float64) * scale)
        order = np.lexsort((*vectors.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        first = np.r_[True, ids[1:] != ids[:-1]]
        yield size, ids[first], vectors[first]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond 64 bits they are held at the largest long."""
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array(
        [[int(x) for x in row] for row in b], object).T
    return np.clip(exact, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids; ``ids`` ascend."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[-k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        places = np.r_[above, equal[:k - len(above)]]
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, *, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256, query_rows: int = 8192,
          vector_rows: int = 8192, fan_in: int = 16) -> DataFrame:
    """The k vectors with the largest inner products for each query, exactly.

    Components count as ``floor(scale * x)``, so scores are whole numbers. Queries and vectors are
    dealt to blocks by id; each pair of blocks is a tile whose matrix product one task computes,
    keeping k per query. A query's lists from ``fan_in`` tiles merge into one until one is left.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``; ties go to the smaller id.

    A query never finds its own id. Vectors that are null, empty, or hold null or non-finite
    components take no part; only vectors of the same dimension are compared. Rows that repeat
    an id count once. Fewer than k others give fewer rows, no queries or vectors give none.
    """
    ship_package(queries.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
            F.col("id").isNotNull() & finite(F.col("vector")))

    queries, vectors = usable(queries), usable(vectors)
    query_blocks = max(1, math.ceil(queries.count() / query_rows))
    shards = max(1, math.ceil(vectors.count() / vector_rows))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def tile(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        vectors_by_size = {size: rest for size, *rest in _matrices(held, scale)} if len(held) else {}
        for size, query_ids, query_vectors in _matrices(asked, scale) if len(asked) else ():
            if size not in vectors_by_size:
                continue
            ids, matrix = vectors_by_size[size]
            for start in range(0, len(query_ids), 256):
                scores = _products(query_vectors[start:start + 256], matrix)
                for query, row in zip(query_ids[start:start + 256], scores):
                    others = ids != query
                    at = _best(row[others], ids[others], k)
                    found.append(pd.DataFrame({"query_id": query, "shard": key[1], "vec_id": ids[others][at],
                                               "score": row[others][at]}))
        return pd.concat(found) if found else pd.DataFrame(
            {c: np.array([], np.int64) for c in ("query_id", "shard", "vec_id", "score")})

    asked = queries.select("*", block(query_blocks).alias("query_block"), every(shards).alias("shard"))
    held = vectors.select("*", block(shards).alias("shard"), every(query_blocks).alias("query_block"))
    lists = asked.groupBy("query_block", "shard").cogroup(held.groupBy("query_block", "shard")).applyInPandas(
        tile, "query_id long, shard int, vec_id long, score long")

    def merged(rows: DataFrame, entries: Column) -> DataFrame:
        ordered = F.array_sort(entries, lambda a, b: F.when(a.score != b.score, F.when(a.score > b.score, -1).otherwise(1))
                               .otherwise(F.when(a.vec_id < b.vec_id, -1).when(a.vec_id > b.vec_id, 1).otherwise(0)))
        return rows.groupBy("query_id", F.expr(f"shard div {fan_in}").cast("int").alias("shard")).agg(
            F.slice(ordered, 1, k).alias("best"))

    lists = merged(lists, F.collect_list(F.struct("vec_id", "score")))
    while shards > fan_in:
        shards = math.ceil(shards / fan_in)
        lists = merged(lists, F.flatten(F.collect_list("best")))
    return lists.select("query_id", F.posexplode("best").alias("rank", "entry")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "entry.vec_id", "entry.score")
