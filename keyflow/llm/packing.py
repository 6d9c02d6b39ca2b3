"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.staging import stage
from keyflow.llm.token_ids import shared_encoder


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in few sequences of ``capacity`` tokens.

    Pieces above a third of the capacity go first, longest first: at most two fit in a sequence,
    so each is matched with the longest other one that fits beside it. Shorter pieces then go,
    longest first, to the smallest gaps that hold them. Equal pieces are placed together, so the
    work depends on the capacity, not on the number of pieces. Returns places ``(length, first,
    end, sequence, offset)``: the pieces of this length ranked ``first`` to ``end - 1`` go to
    sequences numbered from ``sequence`` on, at ``offset``.
    """
    left = [0] * (capacity + 1)
    for length, count in counts.items():
        left[length] = count
    rank, places, sequences = [0] * (capacity + 1), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # first sequence and number of them, by gap

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        places.append((length, rank[length], rank[length] + count, sequence, offset))
        rank[length] += count
        left[length] -= count

    large = capacity // 3 + 1
    for length in range(capacity, large - 1, -1):
        while left[length]:
            partner = next((other for other in range(min(length, capacity - length), large - 1, -1)
                            if left[other] > (other == length)), None)
            count = left[length] if partner is None else left[length] // 2 if partner == length \
                else min(left[length], left[partner])
            place(length, count, sequences, 0)
            if partner is not None:
                place(partner, count, sequences, length)
            gaps[capacity - length - (partner or 0)].append((sequences, count))
            sequences += count
    for length in range(min(large - 1, capacity), 0, -1):
        while left[length]:
            gap = next((gap for gap in range(length, capacity + 1) if gaps[gap]), None)
            if gap is None:
                gap, new = capacity, -(-left[length] // (capacity // length))
                gaps[gap].append((sequences, new))
                sequences += new
            first, number = gaps[gap].pop()
            count = min(number, left[length])
            place(length, count, first, capacity - gap)
            gaps[gap - length].append((first, count))
            if number > count:
                gaps[gap].append((first + count, number - count))
    return places


def _pieces(tokenizer: str, end_id: int, capacity: int):
    names = ["doc_id", "piece", "start", "length", "ids", "part", "rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, ranks, rows = TaskContext.get().partitionId(), [0] * (capacity + 1), []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))], names)

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, ids[4 * start:4 * stop], part, ranks[length]))
                    ranks[length] += 1
                    if len(rows) == 2000:
                        yield out()
                        rows = []
        if rows:
            yield out()
    return run


def pack_sequences(docs: DataFrame, tokenizer: str, *, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as matching finds.

    A document is its token ids and ``end_id``. Only longer ones are cut, into full pieces after a
    first piece that may be shorter. Counts by length decide where each length goes
    (:func:`plan_sequences`); a piece finds its place by its rank among pieces of its length.
    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``; ``ids`` are little-endian
    unsigned 32-bit numbers.

    A null text is empty, so its end id is packed alone. Null ids and repeated rows are packed
    like others, other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = stage(rows.mapInArrow(
        _pieces(tokenizer, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids binary, part int, rank long"), "pieces")
    counts = pieces.groupBy("part", "length").count()
    lengths = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # At most a few places for each length and gap, whatever the number of documents.
    places = docs.sparkSession.createDataFrame(
        plan_sequences(lengths, capacity), "length long, first long, end long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(starts, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.join(F.broadcast(places), "length").where("rank >= first and rank < end").select(
        "doc_id", "piece", "start", "length", "ids",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
