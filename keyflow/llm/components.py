"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.staging import stage


def _toward_smallest(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Links each node's neighbours to the smallest among the node and its neighbours.

    With ``all_neighbours`` the node's larger neighbours move; else the node and its smaller ones.
    """
    pairs = links.union(links.select("b", "a")) if all_neighbours else links
    pairs = pairs.toDF("node", "other")
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    joined = pairs.join(least, "node")
    if all_neighbours:
        moved = joined.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.where("other > least").select(F.col("other").alias("a"), F.col("least").alias("b")) \
            .union(least.select("node", "least"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``node, component`` (the smallest node reachable).

    ``links`` has two long columns; direction, repeats and nulls don't matter, and nodes without
    links have no row. Links are drawn toward the smallest neighbour in turn from both sides until
    every node hangs on its component's smallest one, in about log(n) rounds. A node with very
    many links is one key of a join and of a minimum, both of which Spark spreads over tasks.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    links = stage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stage(_toward_smallest(_toward_smallest(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking nodes ``a`` with nodes ``b``; ``labels[i]`` is the smallest node of i's group."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
