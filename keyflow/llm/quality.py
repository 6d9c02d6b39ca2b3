"""Quality scores of documents from two classifiers that teach each other."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.words import words
from keyflow.session import ship_package

_BUCKETS = 1 << 20
_FACTS = 1 << 12  # the last buckets, for metadata
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def _bucket(feature: bytes) -> int:
    return zlib.crc32(feature) % (_BUCKETS - _FACTS)


class TextView:
    """What a text says: its different words without their punctuation, how they start, and that punctuation."""

    def __init__(self, kept_words: int = 300_000):
        self._known: dict[bytes, tuple[int, ...]] = {}
        self._kept = kept_words

    def features(self, text: str | None) -> np.ndarray:
        found: set[int] = set()
        for part in words(text):
            part = set(part)
            for word in part.difference(self._known):
                bare = word.strip(_MARKS)
                end = word[-2:].strip(b"abcdefghijklmnopqrstuvwxyz") if word != bare else b""
                self._known[word] = tuple(map(_bucket, (b"w" + bare, b"4" + bare[:4], b"5" + bare[:5], b"p" + end)))
            for word in part:
                found.update(self._known[word])
            if len(self._known) > self._kept:
                self._known.clear()
        return np.fromiter(found, np.int64, len(found))


def metadata_features(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    """What a page is: its source, language, length, layout and variety, none of its words."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    size = max(len(data), 1)
    blank = int(((data == 32) | (data == 10)).sum())
    upper, marks = int(((data >= 65) & (data <= 90)).sum()), int(((data > 32) & (data < 48) & (data != 44) & (data != 46)).sum())
    lines = int((data == 10).sum()) + 1
    pieces = (text or "").split()
    variety = int(20 * len(set(pieces)) / (len(pieces) or 1))
    facts = [f"source {source}", f"lang {lang}", f"size {size.bit_length()}", f"line {(size // lines).bit_length()}",
             f"word {min(int(2 * size / (blank + 1)), 40)}", f"upper {min(int(100 * upper / size), 30)}", f"marks {min(int(100 * marks / size), 30)}",
             f"variety {variety} {len(pieces).bit_length()}"]
    return np.array([_BUCKETS - 1 - zlib.crc32(fact.encode()) % _FACTS for fact in facts])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, steps: int = 40, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression on features; the last weight is the constant.

    Words that fewer than three rows or over three tenths of them have are left out.
    """
    blocks = [slice(start, start + 512) for start in range(0, len(rows), 512)]
    number = np.zeros(_BUCKETS, np.int64)
    for block in blocks:
        np.add.at(number, np.concatenate(rows[block]), 1)
    kept = (number >= 3) & (number <= 0.3 * len(rows))
    kept[-_FACTS:] = number[-_FACTS:] > 0
    features, place = np.flatnonzero(kept), (np.cumsum(kept) - 1).astype(np.int32)
    own = [[place[row[kept[row]]] for row in rows[block]] for block in blocks]
    parts = [(block, [len(row) for row in part], np.concatenate(part)) for block, part in zip(blocks, own)]
    del own
    weights, constant, seen, seen_constant = np.zeros(len(features)), 0.0, np.full(len(features), 1e-3), 1e-3
    for _ in range(steps):
        slope, mean_error = decay * weights, 0.0
        for block, sizes, at in parts:  # what numpy widens for its sums stays small
            row = np.repeat(np.arange(len(sizes)), sizes)
            error = (_sigmoid(np.bincount(row, weights[at], len(sizes)) + constant) - labels[block]) / len(rows)
            slope += np.bincount(at, error[row], len(features))
            mean_error += error.sum()
        seen += slope ** 2
        seen_constant += mean_error ** 2
        weights -= 0.5 * slope / np.sqrt(seen)
        constant -= 0.5 * mean_error / np.sqrt(seen_constant)
    out = np.zeros(_BUCKETS + 1)
    out[features], out[-1] = weights, constant
    return out


def _raw(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    return np.array([weights[row].sum() for row in rows]) + weights[-1]


def calibrate(raw: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and constant that turn raw scores into log-odds of the labels seen, by Newton's method."""
    spread = raw.std() or 1.0
    x = np.c_[raw / spread, np.ones(len(raw))]
    fit = np.zeros(2)
    for _ in range(steps):
        p = _sigmoid(x @ fit)
        fit -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - labels) + 1e-2 * fit)
    return float(fit[0] / spread), float(fit[1])


class Model(NamedTuple):
    """Weights of both views, each view's calibration, and the log-odds of a good document."""

    weights: tuple[np.ndarray, np.ndarray]
    fits: tuple[tuple[float, float], tuple[float, float]]
    prior: float

    def views(self, rows: tuple[list[np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
        return [slope * _raw(weights, own) + constant
                for weights, own, (slope, constant) in zip(self.weights, rows, self.fits)]


def co_train(labelled: tuple[list, list], labels: np.ndarray, pool: tuple[list, list], rounds: int = 3,
             confident: float = 0.97) -> Model:
    """Train both views on labelled rows, and in each round on what the other view is sure of.

    A quarter of the labelled rows is kept to calibrate the views. Of the unlabelled pool, the rows
    that one view scores beyond ``confident`` either way are labelled so for the other view.
    """
    kept = np.arange(len(labels)) % 4 == 0
    pick = lambda rows, mask: [row for row, wanted in zip(rows, mask) if wanted]
    own = [pick(rows, ~kept) for rows in labelled]
    lessons: list[tuple[list, np.ndarray]] = [([], np.zeros(0)), ([], np.zeros(0))]
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    for left in reversed(range(rounds)):
        weights = tuple(fit_weights(rows + more, np.r_[labels[~kept], told]) for rows, (more, told) in zip(own, lessons))
        fits = tuple(calibrate(_raw(w, pick(rows, kept)), labels[kept]) for w, rows in zip(weights, labelled))
        model = Model(weights, fits, prior)
        if left and pool[0]:
            scores = [_sigmoid(view) for view in model.views(pool)]
            sure = [np.maximum(score, 1 - score) >= confident for score in scores]
            lessons = [(pick(pool[view], sure[1 - view]), (scores[1 - view][sure[1 - view]] > 0.5).astype(float))
                       for view in (0, 1)]
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, *, good: str = "quality = 1 and toxic = 0", label_rows: int = 12_000,
                   pool_rows: int = 3_000, rounds: int = 3, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Score every document with a text classifier and a metadata classifier that were co-trained.

    ``labels`` has ids and what the condition ``good`` needs. The classifiers are fitted on a sample of
    about ``label_rows`` labelled and ``pool_rows`` unlabelled documents; all documents are scored
    on their whole texts. Returns ``doc_id, text_score, metadata_score, score, accepted``: calibrated
    probabilities of a good document, by each view and by both, and whether both make it likelier
    than not.

    Null and empty texts are scored by their metadata, null columns are values of their own,
    repeated rows are each scored, labels that are null or name no document are left out, and an
    empty table gives no rows. Without labels every document is accepted.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    told = labels.select(F.col(id_col).cast("long").alias("_id"), F.expr(good).cast("double").alias("good")).where(
        "good is not null").groupBy("_id").agg(F.min("good").alias("good"))
    chance = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    number, known = rows.count(), told.count()
    share = max(label_rows / max(known, 1), pool_rows / max(number - known, 1))
    sample = rows.where(chance < share).join(told, F.col("doc_id") == F.col("_id"), "left").where(
        F.when(F.col("good").isNotNull(), chance < label_rows / max(known, 1)).otherwise(
            chance < pool_rows / max(number - known, 1)))

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        view = TextView()
        for batch in batches:
            for doc_id, source, lang, text, good in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()], pa.int64()), pa.array([view.features(text.as_py()).astype("<i4").tobytes()]),
                     pa.array([metadata_features(source.as_py(), lang.as_py(), text.as_py()).astype("<i4").tobytes()]),
                     pa.array([good.as_py()], pa.float64())], ["doc_id", "words", "facts", "good"])

    found = sample.select("doc_id", "source", "lang", "text", "good").mapInArrow(
        views, "doc_id long, words binary, facts binary, good double").toArrow()
    order = pc.sort_indices(found, [("doc_id", "ascending"), ("words", "ascending")]).to_pylist()
    label = found["good"].to_numpy()
    given = ~np.isnan(label)

    def features(wanted: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        return tuple([np.frombuffer(found[column][i].as_buffer(), "<i4") for i in order if wanted[i]]
                     for column in ("words", "facts"))

    if given.sum() < 8:
        return rows.select("doc_id", *[F.lit(1.0).alias(c) for c in ("text_score", "metadata_score", "score")],
                           F.lit(True).alias("accepted"))
    model = co_train(features(given), np.array([label[i] for i in order if given[i]]), features(~given), rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        view = TextView()
        for batch in batches:
            texts = [text.as_py() for text in batch.column(3)]
            both = model.views(([view.features(text) for text in texts], [
                metadata_features(*facts) for facts in zip(*(batch.column(i).to_pylist() for i in (1, 2)), texts)]))
            total = both[0] + both[1] - model.prior
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(_sigmoid(x)) for x in (*both, total)), pa.array(total >= 0)],
                ["doc_id", "text_score", "metadata_score", "score", "accepted"])

    return rows.mapInArrow(
        score, "doc_id long, text_score double, metadata_score double, score double, accepted boolean")
