"""How filters on documents interact: what each removes in every order in which they may run."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyflow.session import ship_package

FILTERS = "ABCDE"
_SPACES = r"[\x20\x09-\x0D]+"


def _facts(text: str) -> dict:
    """Conditions on a text alone, as columns A to D."""
    words = F.array_remove(F.split(text, _SPACES), "")
    sizes = F.transform(F.array(words), lambda found: F.struct(  # binds the words, so that they are split once
        F.size(found).alias("words"), F.size(F.array_distinct(found)).alias("distinct")))[0]
    return {"_sizes": sizes, "_upper": F.length(F.regexp_replace(text, "[^A-Z]+", "")), "_length": F.length(text),
            "D": F.col(text).rlike(r"[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by language and by the filters that they fail: ``part, mask, docs, good, toxic``.

    Bit i of ``mask`` stands for the i-th filter. A fails texts under 100 words, B those of which under 80% of
    the words are different, C over 10% capitals, D any of ``#$%&*|``, and E the text of a document with a smaller id.
    ``good`` and ``toxic`` count those that ``labels`` calls so.

    Null texts and languages count as empty. Documents without an id pass E; repeated rows count each, and so
    does a label that any row of ``labels`` gives. Copies are counted by text before their smallest id is
    looked up, so a text that very many documents share is no heavier than others.
    """
    told = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        *[F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(flag) for name, flag in (("quality", "good"), ("toxic", "toxic"))])
    rows = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "part", F.sha2("text", 256).alias("copy"), *[v.alias(k) for k, v in _facts("text").items()])
    fails = [F.col("_sizes.words") < 100, 100 * F.col("_sizes.distinct") < 80 * F.col("_sizes.words"),
             100 * F.col("_upper") > 10 * F.col("_length"), F.col("D")]
    mask = sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))
    kinds = ["part", "copy", "mask", "good", "toxic"]
    counted = rows.select("doc_id", "part", "copy", mask.alias("mask")).join(told, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "part", "copy", "mask", *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in ("good", "toxic")]).groupBy(
        "doc_id", *kinds).count().groupBy(*kinds).agg(
        F.sum("count").alias("all"), F.sum(F.when(F.col("doc_id").isNull(), F.col("count")).otherwise(0)).alias("unknown"),
        F.min("doc_id").alias("first"), F.min_by("count", "doc_id").alias("at_first"))
    smallest = F.min("first").over(Window.partitionBy("copy"))
    passing = F.col("unknown") + F.when(F.col("first") == F.col("smallest"), F.col("at_first")).otherwise(0)
    both = counted.withColumn("smallest", smallest).select(*kinds, F.explode(F.array(
        F.struct(F.lit(0).alias("bit"), passing.alias("n")), F.struct(F.lit(16).alias("bit"), (F.col("all") - passing).alias("n")))).alias("e"))
    number = F.col("e.n")
    return both.groupBy("part", (F.col("mask") + F.col("e.bit")).alias("mask")).agg(
        F.sum(number).alias("docs"), *[F.sum(F.when(F.col(flag), number).otherwise(0)).alias(flag) for flag in ("good", "toxic")])


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What passes each subset of the filters; row s is for the filters whose bits s has.

    Subsets are walked in Gray-code order, in which neighbours differ by one filter. Each cell of documents
    that fail the same filters has a counter of those that are active, and what survives changes
    only by cells whose counter leaves or reaches zero.
    """
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    active, failing, alive = 0, np.zeros(len(masks), np.int64), counts.sum(axis=0)
    states[0] = alive
    for step in range(1, 1 << filters):
        bit = step & -step
        active ^= bit
        hit = (masks & bit) > 0
        if active & bit:
            alive = alive - counts[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            alive = alive + counts[hit & (failing == 0)].sum(axis=0)
        states[active] = alive
    return states


def _orders(part: str, states: np.ndarray, filters: str) -> Iterator[tuple]:
    """A row for each step of each order, from the differences between subsets."""
    number, everything = len(filters), len(states) - 1
    kept = states[:, 0]
    shares = [sum(factorial(bin(s).count("1")) * factorial(number - 1 - bin(s).count("1")) * int(kept[s] - kept[s | 1 << bit])
                  for s in range(len(states)) if not s >> bit & 1) for bit in range(number)]
    for order in permutations(range(number)):
        before = 0
        for step, bit in enumerate(order, 1):
            after = before | 1 << bit
            removed, good, toxic = (int(n) for n in states[before] - states[after])
            yield (part, "".join(filters[i] for i in order), step, int(kept[after]), removed, int(kept[0] - kept[1 << bit]) - removed,
                   int(kept[everything ^ 1 << bit] - kept[everything]), good, toxic, shares[bit])
            before = after


def audit_filters(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every order of the filters, step by step, for each ``part`` of ``cells`` (see ``failure_cells``).

    Returns ``part, filter_order, step, kept, removed, redundant`` (failing this filter, but removed before),
    ``unique_fails`` (failing no other), ``good_lost, toxic_lost`` and ``shapley`` (what this filter removes, summed
    over all orders). An empty table gives no rows.
    """
    ship_package(cells.sparkSession)
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(own: pd.DataFrame) -> pd.DataFrame:
        states = survivors(own["mask"].to_numpy(), own[["docs", "good", "toxic"]].to_numpy(), len(filters))
        return pd.DataFrame(_orders(own["part"].iloc[0], states, filters), columns=names)

    return cells.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names[3:]))
