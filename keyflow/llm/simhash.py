"""Near copies of texts by SimHash fingerprints."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import components, merge_labels
from keyflow.llm.staging import stage
from keyflow.llm.words import words
from keyflow.session import ship_package

_SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's shingles: a bit is 1 if over half of their XXH64 hashes have it.

    Fewer words than a shingle count as one shingle; a text without words has fingerprint 0.
    """
    ones, total, carried = np.zeros(64, np.int64), 0, []

    def add(found: list[int]) -> None:
        nonlocal total
        bits = np.unpackbits(np.array(found, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[:] += bits.sum(axis=0, dtype=np.int64)
        total += len(found)

    for block in words(text):
        block = carried + block
        ends = np.cumsum([len(word) + 1 for word in block])
        joined = b" ".join(block)
        if len(block) >= shingle:
            starts = [0, *ends[:len(block) - shingle].tolist()]
            add([xxhash.xxh64_intdigest(joined[start:end - 1], _SEED)
                 for start, end in zip(starts, ends[shingle - 1:].tolist())])
        carried = block[len(block) - shingle + 1:] if len(block) >= shingle else block
    if not total and carried:
        add([xxhash.xxh64_intdigest(b" ".join(carried), _SEED)])
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0]) if total else 0


def fingerprints(docs: DataFrame, shingle: int = 4, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a long with the 64 bits) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def group_bits(sample: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the 64 bits to groups of equal size, correlated bits together.

    What correlated bits tell is then told once, and the groups differ independently.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    centred = bits - bits.mean(axis=0)
    norms = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    close = np.abs(centred.T @ centred) / np.outer(norms, norms)
    free, dealt = list(range(64)), []
    for left in range(groups, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) // left:
            group.append(free.pop(int(np.argmax(close[np.ix_(free, group)].sum(axis=1)))))
        dealt.append(sorted(group))
    return dealt


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that miss no pair within ``distance`` bits.

    ``costs[i][t]`` is the cost of finding pairs that differ in at most t bits of group i. A pair
    above every threshold differs in at least the sum of (threshold + 1) bits, so that sum has to
    exceed ``distance``; -1 leaves a group out. Solved by dynamic programming over the groups.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in costs:
        best = {need: min((best[need - units][0] + ([0.0, *group][units]), [*best[need - units][1], units - 1])
                          for units in range(len(group) + 1) if need - units in best)
                for need in range(distance + 2) if any(need - units in best for units in range(len(group) + 1))}
    return best[distance + 1]


def plan_probes(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, list[int]]]:
    """Bit groups and the differences to look up in each: ``(mask, [difference, ...])``.

    The number of groups and their thresholds are those with the lowest estimated cost: one for
    each lookup, and a fiftieth for each candidate among ``total`` fingerprints. Candidates are
    estimated from the sample's pairs, and by chance agreement at least.
    """
    plans = []
    half = len(sample) // 2
    apart = sample[:half] ^ sample[half:2 * half]
    for count in range(2, distance + 2):
        groups = group_bits(sample, count)
        masks = [sum(1 << bit for bit in group) for group in groups]
        costs = []
        for group, mask in zip(groups, masks):
            seen = np.bitwise_count(apart & np.uint64(mask))
            costs.append([])
            for t in range(min(distance, 2) + 1):
                lookups = sum(math.comb(len(group), k) for k in range(t + 1))
                agreeing = max(lookups / 2 ** len(group), float((seen <= t).mean()) if half > 1000 else 0)
                costs[-1].append(lookups + total * agreeing / 50)
        if len(groups) * 3 > distance:
            plans.append((*allocate(costs, distance), groups, masks))
    _, thresholds, groups, masks = min(plans, key=lambda plan: plan[0])
    return [(mask, [0] * (t >= 0) + [1 << a for a in group if t >= 1]
             + [1 << a | 1 << b for a in group for b in group if a < b and t >= 2])
            for t, group, mask in zip(thresholds, groups, masks) if t >= 0]


def _near(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links fingerprints within ``distance`` among rows that are sorted by bucket."""
    def links(sizes: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.cumsum(sizes) - sizes
        ends = np.repeat(starts + sizes, sizes)
        small = np.repeat(sizes <= 64, sizes)
        at, lag = np.flatnonzero(small), 1
        while len(at := at[at + lag < ends[at]]):
            near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= distance]
            yield prints[near], prints[near + lag]
            lag += 1
        for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
            group, labels = prints[start:start + size], np.arange(size)
            for first in range(0, size, 256):
                a, b = np.nonzero(np.bitwise_count(group[first:first + 256, None] ^ group[None, first:]) <= distance)
                labels = merge_labels(labels, a + first, b + first)
            yield group, group[labels]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(buckets: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.flatnonzero(np.r_[True, (buckets[1:] != buckets[:-1]).any(axis=1), True]) if len(buckets) else [0]
            for a, b in links(np.diff(cuts), prints):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            columns = [np.asarray(column) for column in batch.columns]
            buckets, prints = np.stack(columns[:-1], axis=1), columns[-1].view(np.uint64)
            if not len(prints):
                continue
            if held and (buckets[-1] == held[-1][0][-1]).all():
                held.append((buckets, prints))
                continue
            last = int(np.argmax((buckets == buckets[-1]).all(axis=1)))
            held.append((buckets[:last], prints[:last]))
            yield from out(*(np.concatenate(x) for x in zip(*held)))
            held = [(buckets[last:], prints[last:])]
        if held:
            yield from out(*(np.concatenate(x) for x in zip(*held)))
    return run


def near_fingerprints(prints: DataFrame, distance: int = 4, *, sample_rows: int = 20_000,
                      hot_rows: int = 5_000) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    By the generalised pigeonhole principle, such a pair differs in few bits of one of the bit
    groups of :func:`plan_probes`, so each fingerprint is put in the buckets of its groups' values
    and of the values a few bits away, and the fingerprints that share a bucket are compared.
    A bucket of more than ``hot_rows`` rows is split by its fingerprints' other bits: they still
    differ in ``distance`` bits at most, so one of ``distance + 1`` further parts is equal.
    Of a large bucket, only links that connect it are returned, not all pairs.

    Plans are fitted to a bounded sample; every pair is found with any plan.
    """
    prints = prints.select(F.col(prints.columns[0]).alias("print")).distinct()
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("print")).limit(sample_rows).toPandas()["print"].to_numpy(np.int64)
    plan = plan_probes(sample.view(np.uint64) if total else np.zeros(1, np.uint64), total, distance)

    def signed(value: int) -> Column:
        return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")

    probes = F.array(*[F.struct(F.lit(at).alias("part"), F.col("print").bitwiseAND(signed(mask)).bitwiseXOR(
        signed(change)).alias("value")) for at, (mask, changes) in enumerate(plan) for change in changes])
    rows = prints.select("print", F.explode(probes).alias("bucket")).select(
        F.col("bucket.part").cast("long").alias("part"), "bucket.value", "print")
    hot = rows.groupBy("part", "value").count().where(F.col("count") > hot_rows).select("part", "value", F.lit(True).alias("hot"))
    finer = []
    for at, (mask, _) in enumerate(plan):
        other = [bit for bit in range(64) if not mask >> bit & 1]
        finer.append(F.array(*[F.struct(F.lit(k + 1).cast("long").alias("piece"), F.col("print").bitwiseAND(signed(
            sum(1 << bit for bit in other[k::distance + 1]))).alias("rest")) for k in range(distance + 1)]))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("piece"), F.lit(0).cast("long").alias("rest")))
    pieces = F.when(F.col("hot"), F.element_at(F.array(*finer), (F.col("part") + 1).cast("int"))).otherwise(whole)
    buckets = rows.join(hot, ["part", "value"], "left").select("part", "value", F.explode(pieces).alias("p"), "print") \
        .select("part", "value", "p.piece", "p.rest", "print")
    keys = ["part", "value", "piece", "rest"]
    return buckets.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_near(distance), "a long, b long").where("a != b")


def near_copies(docs: DataFrame, *, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints differ in at most ``distance`` bits, directly or in steps.

    Returns ``doc_id, fingerprint`` (long)``, component_id``: the smallest id of the group, which is
    the row's own id where nothing is near. Equal fingerprints are one node, so copies cost
    nothing more.

    Texts that are null, empty or all white space have fingerprint 0 and link like others;
    repeated rows are each returned; null ids never name a group that has another id; other
    columns are ignored; an empty table gives no rows.
    """
    prints = stage(fingerprints(docs, shingle, id_col=id_col, text_col=text_col), "fingerprints")
    found = components(near_fingerprints(prints.select("fingerprint"), distance))
    rooted = prints.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "fingerprint", F.coalesce("component", "fingerprint").alias("root"))
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(first, "root").select("doc_id", "fingerprint", "component_id")
