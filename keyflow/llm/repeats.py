"""Removal of long passages that occur more than once, by merging Burrows-Wheeler transforms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.staging import stage
from keyflow.session import ship_package

_CHUNK = 1 << 18
_BYTES, _OTHER_BYTES = np.random.default_rng(7).integers(0, 1 << 64, (2, 256), np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def gram_hashes(data: np.ndarray, length: int, of_byte: np.ndarray = _BYTES) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on, built from halves; ``of_byte`` has those of single bytes."""
    power, size, out, done = of_byte[data], 1, None, 0
    while True:
        if length & size:
            out = power if out is None else _joined(out[:len(power) - done], power[done:])
            done += size
        if done == length:
            return out
        power = _joined(power[:-size], power[size:])
        size *= 2


def _least(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` consecutive values."""
    size = 1
    while 2 * size <= window:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (window - size)], values[window - size:])


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows of ``length`` bytes that have the same anchor: first windows, counts, keys.

    ``data`` holds texts that end at ``ends``; windows lie within a text. A window's anchor is its
    gram with the smallest hash, so equal windows have equal anchors at equal distances.
    """
    gram = max(length // 6, 1)
    low = np.uint64((1 << 20) - 1)
    for first in range(0, len(data) - length + 1, _CHUNK):
        part = data[first:first + _CHUNK + length - 1]
        hashes = gram_hashes(part, gram)
        anchors = (_least(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), length - gram + 1) & low).astype(np.int64)
        starts = np.arange(first, first + len(anchors))
        text = np.searchsorted(ends, starts, "right")
        whole = starts + length <= ends[np.minimum(text, len(ends) - 1)]
        change = np.r_[True, (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1]), True]
        cuts = np.flatnonzero(change)
        runs, counts = cuts[:-1], np.diff(cuts)
        kept = whole[runs]
        yield starts[runs[kept]], counts[kept], hashes[anchors[runs[kept]]]


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """The order that sorts numbers below 2**32, equal ones as they stand, 16 bits at a time."""
    order = np.argsort(keys.astype(np.uint16), kind="stable").astype(np.uint32)
    if len(keys) and int(keys.max()) >> 16:
        order = order[np.argsort((keys >> 16).astype(np.uint16)[order], kind="stable")]
    return order


def repeated_windows(segments: list[bytes], length: int, shard_bytes: int = 1 << 20) -> list[np.ndarray]:
    """Whether each window of ``length`` bytes in each segment also starts elsewhere in them.

    The segments are dealt to shards. A shard's suffixes are sorted, and the letters before them
    in that order are its Burrows-Wheeler transform; a letter is a quarter of a window. All shards
    then merge without sorting suffixes again: the interleave that says which shard each merged
    suffix comes from starts in any order, and each round deals it out by the letters read
    through it, so after h rounds it is sorted by h letters. Where two neighbours first come
    apart tells how many letters they share; windows with a neighbour that shares all repeat.
    """
    letters = next(n for n in (4, 5, 3, 2, 1) if length % n == 0)
    width = length // letters
    sizes = np.array([len(segment) for segment in segments])
    data = np.frombuffer(b"".join(segment + b"\0" for segment in segments), np.uint8)
    ends = np.cumsum(sizes + 1)  # one more suffix for each segment: the empty one
    starts = ends - sizes - 1
    hashes = np.concatenate([gram_hashes(data[at:at + _CHUNK + width - 1], width)
                             for at in range(0, len(data) - width + 1, _CHUNK)])
    ranks = np.zeros(len(data), np.uint32)  # 0: no whole letter is left
    order = np.argsort(hashes)
    hashes = hashes[order]
    ranks[order] = np.cumsum(np.r_[True, hashes[1:] != hashes[:-1]], dtype=np.uint32)
    del order, hashes
    place = np.arange(len(data)) - np.repeat(starts, sizes + 1)
    ranks[place + width > np.repeat(sizes, sizes + 1)] = 0
    before = np.where(place >= width, np.roll(ranks, width), np.uint32(0))
    del place

    order, transform, source = [], [], []
    shard = starts // shard_bytes
    for number in np.unique(shard):
        own = np.flatnonzero(shard == number)
        at = np.arange(starts[own[0]], ends[own[-1]])
        for letter in reversed(range(letters)):
            later = at + letter * width
            inside = later < np.repeat(ends, sizes + 1)[at]
            at = at[_stable_order(np.where(inside, ranks[np.minimum(later, len(data) - 1)], 0))]
        order.append(at.astype(np.uint32))
        transform.append(before[at])
        source.append(np.full(len(at), len(source), np.uint16))
    order, transform, interleave = (np.concatenate(x) for x in (order, transform, source))
    del ranks, before, source

    shared = np.full(len(data) + 1, letters, np.int8)  # letters that a merged suffix shares with the one before it
    shared[[0, -1]] = 0
    for depth in range(letters):
        block = np.cumsum(shared[:-1] < depth, dtype=np.uint32)
        read = np.empty_like(transform)
        read[np.argsort(interleave, kind="stable")] = transform
        dealt = _stable_order(read)
        interleave, read, block = interleave[dealt], read[dealt], block[dealt]
        apart = np.flatnonzero((read[1:] != read[:-1]) | (block[1:] != block[:-1])) + 1
        shared[apart] = np.minimum(shared[apart], depth)
    again = np.empty(len(data), bool)
    again[order] = ((shared[:-1] >= letters) | (shared[1:] >= letters))[np.argsort(interleave, kind="stable")]
    return [again[start:start + size - length + 1] for start, size in zip(starts.tolist(), sizes.tolist())]


def _runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                texts = [text.as_py() for text in rows.column(2)]
                ends = np.cumsum([len(text) for text in texts])
                whole = b"".join(texts)
                view = memoryview(whole)
                for starts, counts, keys in anchored_runs(np.frombuffer(whole, np.uint8), ends, length):
                    text = np.searchsorted(ends, starts, "right")
                    content = [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in zip(
                        starts.tolist(), (starts + counts + length - 1).tolist())]
                    offset = starts - np.r_[0, ends][text]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(text)), rows.column(1).take(pa.array(text)), pa.array(offset),
                         pa.array(counts), pa.array(keys.view(np.int64)), pa.array(np.array(content, np.uint64).view(np.int64))],
                        ["doc_id", "text_key", "start", "windows", "key", "content"])
    return run


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted segment of a text."""
    for batch in batches:
        for text, wanted in zip(*batch.columns):
            text, wanted = text.as_py(), wanted.as_py()
            for at in range(0, len(wanted), 5000):
                part = wanted[at:at + 5000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["key"] for x in part]), pa.array([x["content"] for x in part]),
                     pa.array([x["copies"] for x in part]),
                     pa.array([text[x["start"]:x["start"] + x["windows"] + length - 1] for x in part], pa.binary())],
                    ["key", "content", "copies", "bytes"])


def _spans(marks: np.ndarray) -> tuple[list[int], list[int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, marks, False].astype(np.int8)))
    return edges[::2].tolist(), edges[1::2].tolist()


def _merged(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, contents, copies, segments = [], [], [], []
        for batch in batches:
            for held, column in zip((keys, contents, copies, segments), batch.columns):
                held.extend(column.to_pylist())
        if segments:
            spans = [_spans(np.ones_like(marks) if n > 1 else marks)
                     for marks, n in zip(repeated_windows(segments, length), copies)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(contents), pa.array([x[0] for x in spans], pa.list_(pa.int64())),
                 pa.array([x[1] for x in spans], pa.list_(pa.int64()))], ["key", "content", "first", "last"])
    return run


def _each_window(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content, copies, segment in zip(*(column.to_pylist() for column in batch.columns)):
                data = np.frombuffer(segment, np.uint8)
                windows, others = (gram_hashes(data, length, table).view(np.int64) for table in (_BYTES, _OTHER_BYTES))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(windows), x)) for x in (key, content, copies)]
                    + [pa.array(np.arange(len(windows))), pa.array(windows), pa.array(others)],
                    ["key", "content", "copies", "first", "window", "other"])
    return run


def _removed(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows, kept, spans = batch.slice(at, 1000), [], []
                for text, found in zip(*(column.to_pylist() for column in rows.columns[1:])):
                    joined: list[list[int]] = []
                    for first, last in sorted((x["first"], x["last"] + length - 1) for x in found or ()):
                        if joined and first <= joined[-1][1]:
                            joined[-1][1] = max(joined[-1][1], last)
                        else:
                            joined.append([first, last])
                    edges = [0, *(edge for span in joined for edge in span), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    spans.append([{"start": a, "end": b} for a, b in joined])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(x.as_py()) for x in rows.column(1)], pa.int64()), pa.array(kept, pa.binary()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "n_bytes", "kept", "removed"])
    return run


def _joined_evenly(runs: DataFrame, other: DataFrame, common: DataFrame) -> DataFrame:
    """Runs joined with ``other`` by the columns of ``common``, without one task getting all runs of a value in ``common``.

    These are the values of over a thousandth of all runs, so less than a thousand; what ``other`` has for them is sent to all tasks.
    """
    on, common = common.columns, F.broadcast(common)
    return runs.join(common, on, "left_anti").join(other, on).unionByName(
        runs.join(F.broadcast(other.join(common, on)), on))


def remove_repeats(docs: DataFrame, length: int = 400, *, id_col: str = "doc_id", text_col: str = "text",
                   task_bytes: int = 1 << 20, anchor_bytes: int = 1 << 20) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, matches stay within a text, and a string may repeat in the same
    text, overlapping itself. Windows that could be equal share an anchor (:func:`anchored_runs`),
    so only runs of windows whose anchor occurs twice are compared, each different one once, and
    all with one anchor by one task that merges their suffix orders (:func:`repeated_windows`), about
    ``task_bytes`` at a time. Where the runs of one anchor hold more than ``anchor_bytes``, as at the edges of a
    passage that very many texts share, their windows are counted one by one over all tasks, by 128 bits of hashes.
    Returns ``doc_id, n_bytes, kept`` (the remaining bytes, joined)``, removed`` (spans as
    ``start, end``, apart from each other).

    A null text is empty. Repeated rows are copies of each other, so what is long enough in them
    goes; null ids are rows like others; other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    text = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    runs = stage(texts.mapInArrow(
        _runs(length), "doc_id long, text_key long, start long, windows long, key long, content long"), "runs")
    many = runs.count() / 1000
    shared = runs.groupBy("key").count().where("count > 1")
    runs = stage(_joined_evenly(runs, shared.select("key"), shared.where(F.col("count") > many).select("key")), "shared-runs")
    segments = runs.groupBy("key", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "doc_id", "start", "windows")).alias("at"))
    wanted = segments.groupBy(F.col("at.text_key").alias("_key"), F.col("at.doc_id").alias("_id")).agg(F.collect_list(
        F.struct("key", "content", "copies", "at.start", "at.windows")).alias("wanted"))
    same = (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    segments = stage(texts.join(wanted, same).select("text", "wanted").mapInArrow(
        lambda batches: _cut(batches, length), "key long, content long, copies long, bytes binary"), "segments")

    size = F.sum(F.octet_length("bytes"))
    hot = segments.groupBy("key").agg(size.alias("size")).where(F.col("size") > anchor_bytes).select("key")
    total = segments.agg(size).first()[0] or 0
    merged = segments.join(hot, "key", "left_anti").repartition(max(1, math.ceil(total / task_bytes)), "key").mapInArrow(
        _merged(length), "key long, content long, first array<long>, last array<long>").select(
        "key", "content", F.explode(F.arrays_zip("first", "last")).alias("span")).select("key", "content", "span.*")
    windows = segments.join(hot, "key").mapInArrow(
        _each_window(length), "key long, content long, copies long, first long, window long, other long")
    same_window = ["key", "window", "other"]
    again = windows.groupBy(*same_window).agg(F.sum("copies").alias("n")).where("n > 1").select(*same_window)
    counted = windows.join(again, same_window).select("key", "content", "first", (F.col("first") + 1).alias("last"))
    spans = stage(merged.union(counted).groupBy("key", "content").agg(
        F.collect_list(F.struct("first", "last")).alias("spans")), "spans")

    common = segments.where(F.col("copies") > many).select("key", "content")
    found = _joined_evenly(runs, spans, common).select(
        "text_key", "doc_id", F.transform("spans", lambda x: F.struct(
            (x["first"] + F.col("start")).alias("first"), (x["last"] + F.col("start")).alias("last"))).alias("spans"))
    found = found.groupBy(F.col("text_key").alias("_key"), F.col("doc_id").alias("_id")).agg(
        F.flatten(F.collect_list("spans")).alias("spans"))
    return texts.join(found, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _removed(length), "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
