"""Files of token ids: frequent ids take one byte, and control bytes give the lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.staging import stage
from keyflow.llm.token_ids import shared_encoder
from keyflow.session import ship_package

# For each control byte, which of the 4 x 4 bytes of the four numbers that it describes are written:
# two bits for each number give one less than its length.
_WRITTEN = ((np.arange(256)[:, None, None] >> np.array([0, 2, 4, 6])[:, None] & 3) >= np.arange(4)).reshape(256, 16)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers; small numbers take one byte."""
    four = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    four[:len(numbers)] = numbers
    codes = ((four >= 1 << 8).view(np.uint8) + (four >= 1 << 16) + (four >= 1 << 24)).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    size = 4 * len(numbers)
    return control.tobytes(), four.view(np.uint8)[:size][_WRITTEN[control].reshape(-1)[:size]].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers behind control and data bytes, their lengths looked up in a table."""
    out = np.zeros(4 * count, np.uint8)
    out[_WRITTEN[np.frombuffer(control, np.uint8)].reshape(-1)[:4 * count]] = np.frombuffer(data, np.uint8)
    return out.view("<u4")


_ENCODED = "part int, place long, start long, doc_id long, ids binary, counts binary"


def _encoded(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ids of each text, and at the end of a part one row with its number of ids and how often it has each."""
    names = [field.split()[0] for field in _ENCODED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, place, start, counts = TaskContext.get().partitionId(), 0, 0, np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                ids = [found + end for found in encoder.encode(x.as_py() for x in rows.column(1))]
                found = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                starts = start + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int32)), pa.array(np.arange(place, place + len(ids))),
                     pa.array(starts), rows.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], names)
                place, start = place + len(ids), start + int(lengths.sum())
        if place:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.nulls(1, pa.int64()), pa.array([start]), pa.nulls(1, pa.int64()),
                 pa.nulls(1, pa.binary()), pa.array([counts.tobytes()])], names)
    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the parts that a task reads have each id."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for part in batch.column(0):
            counts = np.frombuffer(part.as_buffer(), np.int64)
            if len(counts) > len(total):
                total = np.pad(total, (0, len(counts) - len(total)))
            total[:len(counts)] += counts
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])


_BLOCK = "part int, place long, start long, doc_ids array<long>, lengths array<int>, control binary, data binary"


def _blocks(part_starts: dict[int, int], rank: np.ndarray, block_tokens: int) -> Callable:
    def block(rows: list[tuple]) -> pa.RecordBatch:
        part, place, start = rows[0][:3]
        control, data = pack_numbers(rank[np.frombuffer(b"".join(row[4] for row in rows), "<u4")])
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([place]), pa.array([part_starts[part] + start]),
             pa.array([[row[3] for row in rows]], pa.list_(pa.int64())),
             pa.array([[len(row[4]) // 4 for row in rows]], pa.list_(pa.int32())),
             pa.array([control]), pa.array([data])],
            ["part", "place", "start", "doc_ids", "lengths", "control", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and (held >= 4 * block_tokens or (row[0], row[1]) != (rows[-1][0], rows[-1][1] + 1)):
                    yield block(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield block(rows)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", block_tokens: int = 500_000) -> None:
    """Write the token ids of all texts to ``path`` in ascending id order.

    Each text's ids are followed by ``end_id``. ``path/vocabulary`` ranks the ids by how often all
    texts use them; ``path/blocks/part=N`` holds blocks of whole documents, whose ids are written
    as ranks: one to four bytes each, their lengths in separate control bytes.

    A null text is empty, so it has the end id alone. Rows with a null id come first; repeated
    rows are each written; other columns are ignored; an empty table gives files without rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = stage(ordered.mapInArrow(_encoded(tokenizer, end_id), _ENCODED), "token-ids")
    parts = encoded.where("counts is not null")
    vocabulary = parts.select("counts").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row for each id of the tokenizer and one for each task that wrote ids.
    ids = sorted(vocabulary.collect(), key=lambda row: (-row.n, row.id))
    rank = np.zeros(max((row.id for row in ids), default=0) + 1, np.uint32)
    rank[[row.id for row in ids]] = np.arange(len(ids))
    sizes = parts.select("part", "start").orderBy("part").collect()
    part_starts = dict(zip((row.part for row in sizes), np.cumsum([0, *(row.start for row in sizes)]).tolist()))
    spark.createDataFrame([(at, row.id, row.n) for at, row in enumerate(ids)], "rank long, id long, n long") \
        .coalesce(1).write.parquet(f"{path}/vocabulary")
    encoded.where("ids is not null").drop("counts").mapInArrow(_blocks(part_starts, rank, block_tokens), _BLOCK).write.option(
        "compression", "zstd").partitionBy("part").parquet(f"{path}/blocks")
    if not ids:
        spark.createDataFrame([], _BLOCK).write.mode("append").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files at ``path``: ``doc_id, start, ids``.

    ``ids`` are little-endian unsigned 32-bit numbers and ``start`` counts the ids of all documents
    before this one.
    """
    ship_package(spark)
    ids = np.array([row.id for row in spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, control, data in zip(*batch.columns):
                lengths = np.array(lengths.as_py(), np.int64)
                raw = ids[unpack_numbers(control.as_py(), data.as_py(), int(lengths.sum()))].tobytes()
                ends = np.cumsum(lengths)
                texts = [raw[4 * (end - length):4 * end] for end, length in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - lengths), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "ids"])

    return spark.read.schema(_BLOCK).parquet(f"{path}/blocks").select(
        "start", "doc_ids", "lengths", "control", "data").mapInArrow(run, "doc_id long, start long, ids binary")
