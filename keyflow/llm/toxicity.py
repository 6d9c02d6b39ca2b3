"""Toxicity of texts, from a linear classifier on character n-grams that are scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import ship_package

_BITS = 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def ngrams(text: str | None, shortest: int = 3, longest: int = 6, piece: int = 1 << 20) -> np.ndarray:
    """Numbers of the different n-grams of bytes in a text, from 0 to 2**20 - 1, in order.

    Letters A to Z count as lower case, and texts begin and end with a space. Long texts are read in pieces that overlap.
    """
    data = _LOWER[np.frombuffer(b" " + (text or "").encode() + b" ", np.uint8)]
    found = []
    for start in range(0, max(len(data) - longest + 1, 1), piece):
        part = data[start:start + piece + longest - 1].astype(np.uint32)
        grams, hashed = [], part
        for size in range(2, longest + 1):
            hashed = hashed[:-1] * np.uint32(0x9E3779B1) + part[size - 1:] if len(part) >= size else hashed[:0]
            if size >= shortest:
                grams.append((hashed ^ hashed >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - _BITS))
        found.append(_different(np.concatenate(grams)))
    return found[0] if len(found) == 1 else _different(np.concatenate(found))


def _different(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)  # several times faster than numpy.unique here
    return numbers[np.r_[True, numbers[1:] != numbers[:-1]][:len(numbers)]]


def log_count_ratios(counts: np.ndarray, certain: float = 3.0, least: float = 1.0) -> np.ndarray:
    """Log ratio of each n-gram's share among texts of label 1 to that among label 0, each count one higher.

    Ratios of less than ``certain`` standard errors are 0, as chance explains them, and so are those below ``least``.
    """
    counts = counts + 1.0
    ratios = np.log(counts[:, 1] / counts[:, 1].sum()) - np.log(counts[:, 0] / counts[:, 0].sum())
    return np.where(np.abs(ratios) >= np.maximum(certain * np.sqrt((1 / counts).sum(axis=1)), least), ratios, 0.0)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_scaled(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, decay: float = 3.0, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on n-grams times their ratios; the last weight is the constant.

    ``rows`` has each text's n-grams. Fitted by accelerated gradient descent, whose rate follows
    from the largest eigenvalue of the scaled rows. ``decay`` pulls weights to 0, the less the more rows there are.
    """
    decay /= max(len(rows), 1)
    row = np.repeat(np.arange(len(rows)), [len(own) for own in rows])
    grams = np.concatenate([*rows, np.zeros(0, np.int64)])
    scale = ratios[grams]
    chance = (labels.sum() + 1) / (len(labels) + 2)
    point = np.r_[np.zeros(len(ratios)), np.log(chance / (1 - chance))]
    last, spread, size = point.copy(), np.ones(len(ratios) + 1), 1.0
    for _ in range(30):
        spread = spread / (np.linalg.norm(spread) or 1.0)
        seen = np.bincount(row, scale * spread[grams], len(rows)) + spread[-1]
        spread = np.r_[np.bincount(grams, scale * seen[row], len(ratios)), seen.sum()] / len(rows)
        size = float(np.linalg.norm(spread))
    rate = 1 / (0.3 * size + decay + 1e-9)
    for step in range(steps):
        ahead = point + step / (step + 3) * (point - last)
        error = _chance(np.bincount(row, scale * ahead[grams], len(rows)) + ahead[-1]) - labels
        slope = np.r_[np.bincount(grams, scale * error[row], len(ratios)) / len(rows) + decay * ahead[:-1], error.mean()]
        last, point = point, ahead - rate * slope
    return np.r_[point[:-1] * ratios, point[-1]]


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, label_rows: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """Score every document by its whole text: ``doc_id, score, predicted``.

    ``labels`` has ``doc_id, toxic`` (1 or 0). The n-grams' ratios and the classifier are fitted on a sample of
    about ``label_rows`` labelled texts, whose ids are few enough to send to all tasks. ``score`` is the chance
    of label 1, and ``predicted`` is 1 from ``threshold`` on.

    Null texts count as empty, and an empty text is scored by what is left: the constant. Repeated rows are each
    scored. Labels that are null, of documents that don't exist or without an id are left out; of several labels
    for a document the highest counts. Without labels of both kinds every score is 0.
    """
    ship_package(docs.sparkSession)
    told = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("toxic").cast("int").alias("toxic"))
    chance = F.pmod(F.xxhash64(F.lit(13), "_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = F.broadcast(told.where(chance < label_rows / max(told.count(), 1)))
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(
        sample, F.col("doc_id") == F.col("_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _BITS), np.int64)
        texts = np.zeros(2, np.int64)
        for batch in batches:
            for text, toxic in zip(*batch.columns):
                counts[toxic.as_py(), ngrams(text.as_py())] += 1
                texts[toxic.as_py()] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[used, -1]), *(pa.array(np.r_[own[used], number]) for own, number in zip(counts, texts))],
                                         ["gram", "clean", "toxic"])

    table = known.select("text", "toxic").mapInArrow(count, "gram long, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    gram, counts = table["gram"].to_numpy(), np.stack([table["clean"].to_numpy(), table["toxic"].to_numpy()], axis=1)
    texts = counts[gram < 0].sum(axis=0)
    if not texts.all():
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    full = np.zeros((1 << _BITS, 2), np.int64)
    full[gram[gram >= 0]] = counts[gram >= 0]
    ratios = log_count_ratios(full)
    kept = ratios != 0

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (ngrams(text.as_py()) for text in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([own[kept[own]].astype("<i4").tobytes() for own in found], pa.binary()),
                                              batch.column(2)], ["doc_id", "grams", "toxic"])

    found = known.select("doc_id", "text", "toxic").mapInArrow(pick, "doc_id long, grams binary, toxic int").orderBy(
        "doc_id", "grams").toArrow()
    place = np.cumsum(kept) - 1
    rows = [place[np.frombuffer(grams.as_buffer(), "<i4")] for grams in found["grams"]]
    fitted = fit_scaled(rows, found["toxic"].to_numpy().astype(float), ratios[kept])
    weights = np.zeros(1 << _BITS, np.float32)
    weights[kept], constant = fitted[:-1], float(fitted[-1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [float(weights[ngrams(text.as_py())].sum()) for text in batch.column(1)]
            scores = _chance(np.array(raw) + constant)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, predicted int")
