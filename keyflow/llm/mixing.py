"""Sampling documents so that sources, languages and topics reach target shares of the tokens."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.staging import stage


def _reach(free: np.ndarray, limits: np.ndarray, place: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """Factor for each value with which its cells, none above its limit, add up to the value's goal."""
    held, factor = np.zeros(free.shape, bool), np.ones(len(goal))
    while True:
        sums = np.bincount(place[~held], free[~held], len(goal))
        left = goal - np.bincount(place[held], limits[held], len(goal))
        factor = np.where(sums > 0, np.maximum(left, 0) / np.where(sums > 0, sums, 1), factor)
        over = ~held & (free * factor[place] > limits)
        if not over.any():
            return factor
        held |= over


def rake(cells: np.ndarray, targets: list[np.ndarray], places: np.ndarray | None = None,
         limits: np.ndarray | None = None, sweeps: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Iterative proportional fitting: ``cells`` scaled until their sums by each margin meet its target.

    ``places`` holds the value of each cell in each margin; without it, the margins are the axes of
    ``cells``. Target shares of empty sums go to the others of their margin. A cell stays at its limit
    where it would pass it, and the others make up for it; so do the other values of a margin where all
    cells of one are at their limits.
    """
    places = np.indices(cells.shape) if places is None else places
    limits = np.full(cells.shape, np.inf) if limits is None else limits
    goals = []
    for place, target in zip(places, targets):
        target = np.where(np.bincount(place.ravel(), cells.ravel(), len(target)) > 0, target, 0)
        room = np.bincount(place.ravel(), limits.ravel(), len(target))
        target = target / max(target.sum(), 1e-300)
        goals.append(np.minimum(target * _reach(target, room, np.zeros(len(target), int), np.ones(1)), room))
    fitted = cells / max(cells.sum(), 1e-300)
    for _ in range(sweeps):
        worst = 0.0
        for place, goal in zip(places, goals):
            factor = _reach(fitted, limits, place, goal)
            worst = max(worst, float(np.abs(np.minimum(fitted * factor[place], limits) - np.minimum(fitted, limits)).max(initial=0)))
            fitted = np.clip(fitted * factor[place], 0, 1e100)
        if worst < tolerance:
            break
    return np.minimum(fitted, limits)


def _goals(sums: np.ndarray, values: list[str | None], named: dict[str | None, float] | None, evenness: float) -> np.ndarray:
    """Target share of each value: the named one, or its part of what the named ones leave."""
    own = (sums / max(sums.sum(), 1)) ** evenness
    if named is None:
        return own
    free = np.array([value not in named for value in values], bool)
    left = max(0.0, 1 - sum(named.values())) / max(own[free].sum(), 1e-300)
    return np.array([named.get(value, left * part) for value, part in zip(values, own)])


def mix(docs: DataFrame, margins: list[str], *, targets: dict[str, dict[str | None, float]] | None = None,
        evenness: float = 0.8, keep: float = 0.5, seed: int = 0, id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """Sample documents so that the tokens of each margin's values reach target shares.

    ``targets`` names shares by column and value; without them a value's share is its own to the
    power of ``evenness``, which lifts small ones. Values that ``targets`` leaves out of a column share
    what the named ones leave in the same way.

    Token counts of all documents, summed by the values of all margins, are raked to the targets, so that
    a share ``keep`` of all tokens is expected to stay. Combinations too rare for their part stay whole,
    and others make up for them. Only shares that ``targets`` names can lower what is kept: to what
    the named value with too few tokens allows.
    Returns ``doc_id``, the margins, ``tokens`` (words)``, probability`` and ``kept``, one row for each.

    Every value counts separately. Spark's driver holds one number for each combination of values that
    occurs, not for each that could. Null margins are a value of their own, null and empty texts have no tokens and
    follow their cell, repeated rows are kept or left together, other columns are ignored, and an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    tokens = stage(docs.select(
        F.col(id_col).cast("long").alias("_id"), F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(r"\S+")), F.lit(0)).alias("_n"),
        *[F.col(column).cast("string").alias(f"_m{at}") for at, column in enumerate(margins)]), "token-counts")
    names = [f"_m{at}" for at in range(len(margins))]
    found = tokens.groupBy(*names).agg(F.sum("_n").alias("n")).orderBy(*names).collect()
    values = [{} for _ in margins]
    places = np.array([[own.setdefault(row[name], len(own)) for row in found] for name, own in zip(names, values)], np.int64)
    cells = np.array([row.n for row in found], float)
    goals = [_goals(np.bincount(place, cells, len(own)), list(own), (targets or {}).get(column), evenness)
             for column, place, own in zip(margins, places, values)]
    total = max(cells.sum(), 1)
    for column, place, own, goal in zip(margins, places, values, goals):
        sums = np.bincount(place, cells, len(own))
        asked = np.array([value in (targets or {}).get(column, {}) for value in own], bool) & (sums > 0) & (goal > 0)
        keep = min(keep, (sums[asked] / total / (goal[asked] / goal[sums > 0].sum())).min(initial=keep))
    # Margins with named shares come last in each sweep, which meets them exactly.
    order = sorted(range(len(margins)), key=lambda at: margins[at] in (targets or {}))
    fitted = rake(cells, [goals[at] for at in order], places[order], cells / total / keep)
    chance = np.where(cells > 0, fitted * keep * total / np.maximum(cells, 1), 1.0)
    chance[chance > 1 - 1e-9] = 1  # whole but for rounding
    chances = spark.createDataFrame(
        [(*(row[name] for name in names), float(own)) for row, own in zip(found, chance)],
        ", ".join([*(f"_c{at} string" for at in range(len(margins))), "probability double"]))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id"), 11) / F.lit(2.0 ** 53)
    same = [F.col(name).eqNullSafe(F.col(f"_c{at}")) for at, name in enumerate(names)]
    return tokens.join(F.broadcast(chances), same).select(
        F.col("_id").alias("doc_id"), *[F.col(name).alias(column) for name, column in zip(names, margins)],
        F.col("_n").cast("long").alias("tokens"), "probability", (drawn < F.col("probability")).alias("kept"))


def with_topic(docs: DataFrame, vectors: DataFrame, *, id_col: str = "doc_id", vector_id_col: str = "vec_id",
               label_col: str = "label") -> DataFrame:
    """Adds ``topic``: the label of the vector with the document's id, null without one."""
    topics = vectors.groupBy(F.col(vector_id_col).cast("long").alias("_vector")).agg(F.min(label_col).alias("topic"))
    return docs.drop("topic").join(topics, F.col(id_col) == F.col("_vector"), "left").drop("_vector")
