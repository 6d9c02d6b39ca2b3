"""Near-duplicate vectors by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import components, merge_labels
from keyflow.llm.staging import stage
from keyflow.llm.top_k import finite
from keyflow.session import ship_package

Split = tuple[np.ndarray, float, "Split | int", "Split | int"]


def _unit(vectors: pd.Series, size: int) -> np.ndarray:
    """Unit vectors in double precision, padded with zeros to ``size`` components."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def grow_forest(sample: np.ndarray, trees: int, leaf_share: float, spill: float, seed: int = 0) -> list[Split | int]:
    """Trees that split unit vectors at the median of random projections, down to ``leaf_share`` of them.

    Vectors within ``spill`` of a split go to both sides, in the sample as later. A node with too
    few sampled vectors, or with vectors that don't spread, stays a leaf; leaves are numbered.
    """
    rng, leaves = np.random.default_rng(seed), 0

    def grow(rows: np.ndarray) -> Split | int:
        nonlocal leaves
        if len(rows) > max(leaf_share * len(sample), 32):
            direction = rng.standard_normal(sample.shape[1])
            direction /= np.linalg.norm(direction)
            at = sample[rows] @ direction
            middle = float(np.median(at))
            left, right = rows[at <= middle + spill], rows[at >= middle - spill]
            if max(len(left), len(right)) < 0.9 * len(rows):
                return direction, middle, grow(left), grow(right)
        leaves += 1
        return leaves - 1

    return [grow(np.arange(len(sample))) for _ in range(trees)]


def leaves_of(forest: list[Split | int], vectors: np.ndarray, spill: float) -> list[list[int]]:
    """The leaves that each vector reaches, in ascending order."""
    found: list[list[int]] = [[] for _ in vectors]

    def walk(node: Split | int, rows: np.ndarray) -> None:
        if isinstance(node, int):
            for row in rows.tolist():
                found[row].append(node)
        elif len(rows):
            direction, middle, left, right = node
            at = vectors[rows] @ direction
            walk(left, rows[at <= middle + spill])
            walk(right, rows[at >= middle - spill])

    for tree in forest:
        walk(tree, np.arange(len(vectors)))
    return found


def near_vectors(vectors: DataFrame, similarity: float = 0.93, *, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", trees: int = 4, spill: float = 0.05,
                 leaf_rows: int = 1024, sample_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``; name their groups.

    A forest is grown on a bounded sample of vectors and every vector is sent down all trees.
    Vectors that share a leaf are compared exactly, so no link is false; a pair is counted in the
    first leaf that it shares. Pairs are missed only where every tree parts them: two vectors near
    the threshold fall on different sides beyond the spill in about 1 tree of 70. Equal vectors
    are one vector with copies, and a leaf of more than ``leaf_rows`` vectors is compared in blocks
    by several tasks. Returns one row per vector: ``vec_id, n_links`` (other rows linked directly)``,
    component_id`` (smallest id reachable)``, kept`` (whether that is its own).

    Vectors that are null, empty, zero or hold null or non-finite components, rows without a label
    or id, and vectors of different dimension link with nothing. Repeated rows are copies of each
    other. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).cast("string").alias("label"))
    usable = rows.where(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
                        & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = stage(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                     "vectors")
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    size = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = distinct.orderBy(F.xxhash64(F.lit(seed), "node")).limit(sample_rows).select("vector").toPandas()["vector"]
    forest = grow_forest(_unit(sample, size), trees, leaf_rows / most, spill, seed)

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaves=leaves_of(forest, _unit(batch["vector"], size), spill))

    leaves = stage(distinct.mapInPandas(
        routed, "label string, vector array<double>, node long, copies long, leaves array<int>"), "leaves")
    entries = leaves.withColumns({"leaf": F.explode("leaves"), "size": F.size("vector")})
    keys = ["label", "size", "leaf"]
    blocks = entries.groupBy(*keys).agg(F.ceil(F.count("*") / leaf_rows).cast("int").alias("blocks")).where("blocks > 1")
    entries = entries.join(blocks, keys, "left").withColumns({
        "blocks": F.coalesce("blocks", F.lit(1))}).withColumns({
        "block": F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"),
        "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))}).withColumns({
        "low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Links counted here first, and links that connect what is linked here."""
        leaf, low, high = key[2:]
        group = group.sort_values("node", ignore_index=True)
        unit, copies, block = _unit(group["vector"], size), group["copies"].to_numpy(), group["block"].to_numpy()
        labels, links, linked = np.arange(len(group)), np.zeros(len(group), np.int64), []
        for start in range(0, len(group), 512):
            near = unit[start:start + 512] @ unit.T >= similarity
            near &= (block[start:start + 512, None] == low) & (block == high)
            a, b = np.nonzero(near)
            linked.append((a + start, b))
        a, b = (np.concatenate(x) for x in zip(*linked))
        a, b = (x[a != b] for x in (a, b)) if low != high else (x[a < b] for x in (a, b))
        labels = merge_labels(labels, a, b)
        some = np.unique(np.r_[a, b])
        earlier = [[x for x in group["leaves"].iloc[i] if x < leaf] for i in some]
        known = {x: i for i, x in enumerate(sorted({x for xs in earlier for x in xs}))}
        shared = np.zeros((len(some), len(known)), np.float32)
        for row, xs in zip(shared, earlier):
            row[[known[x] for x in xs]] = 1
        first = ~((shared @ shared.T) > 0) if len(some) else np.zeros((0, 0), bool)
        new = first[np.searchsorted(some, a), np.searchsorted(some, b)]
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "root": nodes[labels], "links": links})[(links > 0) | (labels != np.arange(len(group)))]

    found = stage(entries.select(*keys, "low", "high", "block", "node", "copies", "vector", "leaves").groupBy(
        *keys, "low", "high").applyInPandas(compare, "node long, root long, links long"), "links")
    groups = components(found.select("node", "root")).withColumnRenamed("node", "_node")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(links, "node", "left").join(groups, F.col("node") == F.col("_node"), "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    return rows.join(nodes, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
                     & F.col("vec_id").isNotNull(), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))
