"""A language model over word classes that are learned by exchange clustering."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.staging import stage
from keyflow.llm.words import words
from keyflow.session import ship_package

Batches = Iterator[pa.RecordBatch]

# Cells of the totals over all words: pairs of bytes in words seen once, then these counts.
_TOKENS, _TYPES, _ENDS, _ONCE, _TWICE, _CELLS = range(1 << 16, (1 << 16) + 6)


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, vocabulary: int, classes: int, sweeps: int = 12) -> np.ndarray:
    """Class of each word, from counts of word pairs; ``pairs[a, b]`` counts b after a.

    Each of the first ``vocabulary`` words in turn moves to the class that gives the text the
    highest likelihood, until none moves. The words after them keep a class of their own each.
    """
    own = np.r_[np.arange(vocabulary) % classes, np.arange(classes, classes + len(pairs) - vocabulary)]
    total = classes + len(pairs) - vocabulary
    member = np.zeros((len(pairs), total))
    member[np.arange(len(pairs)), own] = 1
    grid = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(vocabulary):
            after, before, itself = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            now = own[word]
            after[now] -= itself
            before[now] -= itself
            grid[now] -= after
            grid[:, now] -= before
            grid[now, now] -= itself
            held, out, into = grid[:classes], after.sum() + itself, before.sum() + itself
            gain = (_f(held + after) - _f(held)).sum(axis=1) + (_f(grid[:, :classes] + before[:, None]) - _f(grid[:, :classes])).sum(axis=0)
            same = np.arange(classes)
            cell = grid[same, same]
            gain += _f(cell + after[:classes] + before[:classes] + itself) - _f(cell + after[:classes]) \
                - _f(cell + before[:classes]) + _f(cell)
            rows, columns = grid.sum(axis=1)[:classes], grid.sum(axis=0)[:classes]
            gain -= _f(rows + out) - _f(rows) + _f(columns + into) - _f(columns)
            best = int(np.argmax(gain)) if gain.max() > gain[now] + 1e-6 else now
            grid[best] += after
            grid[:, best] += before
            grid[best, best] += itself
            member[word, now], member[word, best] = 0, 1
            own[word], moved = best, moved + (best != now)
        if not moved:
            break
    return own


def _sliced(arrays: list[pa.Array], names: list[str], rows: int = 50_000) -> Batches:
    batch = pa.RecordBatch.from_arrays(arrays, names)
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def _counted(batches: Batches) -> Batches:
    """How often each word occurs in a part of the texts; the row without a word counts the texts."""
    counts: Counter[bytes | None] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts[None] += 1
            for part in words(text.as_py()):
                counts.update(part)
            if len(counts) > 500_000:
                yield from _sliced([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()))], ["word", "n"])
                counts.clear()
    yield from _sliced([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def _byte_pairs(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring bytes in words that stand between zeros, and where each word's pairs start."""
    found = [word.replace(b"\0", b"\xff") for word in found]  # no text holds the byte FF
    line = np.frombuffer(b"\0" + b"".join([word + b"\0" for word in found]), np.uint8).astype(np.int64)
    lengths = np.array([len(word) + 1 for word in found], np.int64)
    return line[:-1] << 8 | line[1:], np.cumsum(lengths) - lengths


def _summed(min_count: int) -> Callable[[Batches], Batches]:
    """Totals over all words, and the words that occur ``min_count`` times or more."""
    def run(batches: Batches) -> Batches:
        totals = np.zeros(_CELLS, np.int64)
        for batch in batches:
            ends = batch.filter(pc.is_null(batch["word"]))["n"].to_numpy()
            batch_words = batch.filter(pc.is_valid(batch["word"]))
            n = batch_words["n"].to_numpy()
            totals[[_TOKENS, _TYPES, _ENDS, _ONCE, _TWICE]] += [
                n.sum() + ends.sum(), len(n) + len(ends), ends.sum(), (n == 1).sum(), (n == 2).sum()]
            pairs, _ = _byte_pairs(batch_words.filter(pa.array(n == 1))["word"].to_pylist())
            totals += np.bincount(pairs, minlength=_CELLS)
            often = batch_words.filter(pa.array(n >= min_count))
            yield pa.RecordBatch.from_arrays([often["word"], often["n"], pa.nulls(len(often), pa.int32())], ["word", "n", "cell"])
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(seen), pa.binary()), pa.array(totals[seen]), pa.array(seen, pa.int32())], ["word", "n", "cell"])
    return run


def _spelling(pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each byte after each other one, zero being the start and the end of a word."""
    pairs = pairs.reshape(256, 256)
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + 256)
    return np.log10((pairs + 2 * share) / (pairs.sum(axis=1, keepdims=True) + 2)).ravel()


def _cell_counts(cells: Callable[[pa.RecordBatch], np.ndarray], size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(cells(batch), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["cell", "n"])
    return run


def _grid(df: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """Counts of pairs of symbols over all rows: at most ``width`` squared, whatever the number of texts."""
    counts = df.mapInArrow(_cell_counts(cells, width ** 2), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    grid = np.zeros(width ** 2)
    grid[counts["cell"].to_numpy(np.int64)] = counts["n"]
    return grid.reshape(width, width)


def _symbol_pairs(rank: dict[bytes, int]) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Pairs of neighbours in texts: frequent words by rank, then one symbol for all others and one for the end."""
    other, end = len(rank), len(rank) + 1

    def cells(batch: pa.RecordBatch) -> np.ndarray:
        line = [np.array([end])]
        for text in batch.column(0):
            line += [np.fromiter(map(rank.get, part, repeat(other)), np.int64, len(part)) for part in words(text.as_py())]
            line.append(line[0])
        line = np.concatenate(line)
        return line[:-1] * (end + 1) + line[1:]
    return cells


_NUMBERED = "block long, doc_id long, held_out boolean, ids binary, number int, word binary, n long, near binary"


def _numbered(rank: dict[bytes, int], own: np.ndarray, block_bytes: int) -> Callable[[Batches], Batches]:
    """Texts as numbers of words in their block, and a row for each word of a block that is not in ``rank``.

    ``near`` has two bytes for each time that texts to learn from hold the word: the class after it,
    and the class before it plus the number of classes.
    """
    names = [field.split()[0] for field in _NUMBERED.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int32(), pa.binary(), pa.int64(), pa.binary()]
    top, (other, end) = len(rank), own[-2:]

    def block_rows(block: int, texts: list[tuple], numbers: dict[bytes, int]) -> Batches:
        doc_ids, held_out, ids = zip(*texts)
        known = [pa.array(doc_ids, pa.int64()), pa.array(held_out), pa.array([x.tobytes() for x in ids], pa.binary())]
        yield from _sliced([pa.array(np.full(len(ids), block)), *known, *(pa.nulls(len(ids), kind) for kind in kinds[4:])], names, 1000)
        stop = np.array([len(numbers)], "<i4")
        line = np.concatenate([stop, *(part for x, held in zip(ids, held_out) if not held for part in (x, stop))])
        about = np.r_[own[:top], np.full(len(numbers) - top, other), end][line]
        at = np.flatnonzero((line >= top) & (line < stop))
        at = at[np.argsort(line[at], kind="stable")]
        near = np.stack([about[at + 1], end + 1 + about[at - 1]], axis=1).astype(np.uint8)
        n = np.bincount(line[at] - top, minlength=len(numbers) - top)
        starts = np.r_[0, 2 * np.cumsum(n)].astype(np.int32)
        near = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(starts), pa.py_buffer(near.tobytes())])
        yield from _sliced([pa.array(np.full(len(n), block)), *(pa.nulls(len(n), kind) for kind in kinds[1:4]),
                            pa.array(np.arange(top, len(numbers), dtype=np.int32)), pa.array(list(numbers)[top:], pa.binary()),
                            pa.array(n), near], names)

    def fresh() -> dict[bytes, int]:
        numbers = defaultdict(None, rank)
        numbers.default_factory = numbers.__len__
        return numbers

    def run(batches: Batches) -> Batches:
        block, size, numbers, texts = TaskContext.get().partitionId() << 24, 0, fresh(), []
        for batch in batches:
            for doc_id, held_out, text in zip(*batch.columns):
                text = text.as_py()
                ids = [np.fromiter(map(numbers.__getitem__, part), "<i4", len(part)) for part in words(text)]
                texts.append((doc_id.as_py(), held_out.as_py(), np.concatenate(ids) if ids else np.zeros(0, "<i4")))
                size += len(text or "") + 100
                if size >= block_bytes:
                    yield from block_rows(block, texts, numbers)
                    block, size, numbers, texts = block + 1, 0, fresh(), []
        if texts:
            yield from block_rows(block, texts, numbers)
    return run


def _class_gains(moves: np.ndarray, classes: int) -> np.ndarray:
    """What one neighbour, by its code in ``near``, adds to a word's log-likelihood in each of the first ``classes``."""
    gains = []
    for grid in (moves, moves.T):
        share = (grid.sum(axis=0) + 1) / (grid.sum() + len(grid))
        gains.append(np.log((grid + 10 * share) / (grid.sum(axis=1, keepdims=True) + 10))[:classes].T)
    return np.concatenate(gains)


_SETTLED = "block long, number int, count long, kind int, spelled double"


def _settled(gains: np.ndarray, min_count: int, spelling: np.ndarray) -> Callable[[Batches], Batches]:
    """Counts and classes of words over all blocks, for the blocks that can't tell them from their own texts.

    Rows come in order of words. Of a word's rows only block, number and count are held until its last one.
    """
    cells, classes = gains.shape

    def settle(word: list[bytes], group: np.ndarray, rows: np.ndarray, count: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
        kind = classes + np.log2(np.maximum(count, 1)).astype(np.int32)
        often = count >= min_count
        if often.any():
            kind[often] = np.argmax(near[often] @ gains, axis=1)
        spelled = np.zeros(len(count))
        unseen = np.flatnonzero(count == 0)
        if len(unseen):
            pairs, starts = _byte_pairs([word[at] for at in unseen])
            spelled[unseen] = np.add.reduceat(spelling[pairs], starts)
        block, number, n = rows
        told = (count[group] != n) | (often | (count == 0))[group]
        group = group[told]
        return pa.RecordBatch.from_arrays(
            [pa.array(block[told]), pa.array(number[told], pa.int32()), pa.array(count[group]), pa.array(kind[group], pa.int32()),
             pa.array(spelled[group])], [field.split()[0] for field in _SETTLED.split(", ")])

    def run(batches: Batches) -> Batches:
        last, held, held_count, held_near = None, [], 0, 0
        for batch in batches:
            if not len(batch):
                continue
            word = batch["word"]
            first = np.r_[True, pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)]
            starts, group = np.flatnonzero(first), np.cumsum(first) - 1
            own = word.take(pa.array(starts)).to_pylist()
            rows = np.stack([batch[name].to_numpy().astype(np.int64) for name in ("block", "number", "n")])
            count = np.add.reduceat(rows[2], starts)
            codes = np.frombuffer(b"".join(batch["near"].to_pylist()), np.uint8)
            near = np.bincount(np.repeat(group, 2 * rows[2]) * cells + codes, minlength=len(own) * cells).reshape(-1, cells)
            if own[0] == last:
                count[0] += held_count
                near[0] += held_near
            elif held:
                yield settle([last], np.zeros(sum(x.shape[1] for x in held), np.int64), np.concatenate(held, axis=1),
                             np.array([held_count]), held_near[None])
                held = []
            if len(own) > 1:
                before = sum(x.shape[1] for x in held)
                end = starts[-1]
                yield settle(own[:-1], np.r_[np.zeros(before, np.int64), group[:end]], np.concatenate([*held, rows[:, :end]], axis=1),
                             count[:-1], near[:-1])
                held, rows = [], rows[:, end:]
            held.append(rows)
            last, held_count, held_near = own[-1], count[-1], near[-1]
        if held:
            yield settle([last], np.zeros(sum(x.shape[1] for x in held), np.int64), np.concatenate(held, axis=1),
                         np.array([held_count]), held_near[None])
    return run


def class_scores(docs: DataFrame, *, vocabulary: int = 1000, classes: int = 40, min_count: int = 4,
                 id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_fold: int = 2, block_bytes: int = 16 << 20) -> DataFrame:
    """Score whole texts with a class bigram model learned from all texts outside one fold.

    The ``vocabulary`` most frequent words are clustered into ``classes`` (at most 126). Every other word that
    occurs ``min_count`` times or more joins the class that makes its neighbours likeliest; rarer words, whose
    neighbours tell too little, have a class for their count. A word's probability is that of its class
    after the class before it times its share of the class's tokens. Words never seen share the class of
    words seen once, with the weight that once-seen words had when they were new.

    Texts are held out where crc32 of the id as text, modulo ``folds``, is ``held_fold``. Counts are taken
    over all other texts. Returns ``doc_id, held_out, n_tokens`` (words and one end)``, n_known`` (tokens that
    were seen)``, train_tokens, base_score`` (log10 probability by word counts plus one)``, score`` (log10
    probability by the model)`` and spelled_score``. To ``base_score`` and ``score`` all unseen words are one
    symbol, and the probabilities of all words, that symbol and the end sum to 1. ``spelled_score`` also has each
    unseen word's probability among all strings of bytes, learned from pairs of bytes in words seen once.

    A null or empty text is its end alone. Rows with a null id are learned from, repeated rows
    count each, other columns are ignored, and an empty table gives no rows.
    """
    if not 0 < classes <= 126:
        raise ValueError("classes must be 1 to 126")
    ship_package(docs.sparkSession)
    doc_id = F.col(id_col).cast("long")
    held_out = F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    texts = docs.select(doc_id.alias("doc_id"), held_out.alias("held_out"), F.col(text_col).cast("string").alias("text"))
    learned = texts.where("not held_out").select("text")

    counted = learned.mapInArrow(_counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stage(counted.mapInArrow(_summed(min_count), "word binary, n long, cell int"), "words")
    sums = counted.where("cell is not null").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # at most _CELLS rows
    totals = np.zeros(_CELLS, np.int64)
    totals[sums["cell"]] = sums["n"]
    tokens, ends, once = (int(totals[at]) for at in (_TOKENS, _ENDS, _ONCE))
    base_total = np.log10(tokens + int(totals[_TYPES]) + 1)
    spelling = _spelling(totals[:1 << 16])
    unseen = (once + 1) / (once + 2 * int(totals[_TWICE]) + 2)

    frequent = counted.where("word is not null").orderBy(F.desc("n"), "word").limit(vocabulary).toPandas()
    rank = {bytes(word): at for at, word in enumerate(frequent["word"])}
    top, top_count = len(rank), frequent["n"].to_numpy(np.int64)
    classes = min(classes, top)
    grid = _grid(learned, _symbol_pairs(rank), top + 2)
    own = exchange_classes(grid, top, classes)
    member = np.zeros((top + 2, classes + 2))
    member[np.arange(top + 2), own] = 1
    gains = _class_gains(member.T @ grid @ member, classes)

    rows = stage(texts.mapInArrow(_numbered(rank, own, block_bytes), _NUMBERED), "numbered")
    settled = rows.where("word is not null").select("word", "block", "number", "n", "near").repartition("word") \
        .sortWithinPartitions("word").mapInArrow(_settled(gains, min_count, spelling), _SETTLED)
    rare, stop = classes, classes + int(np.log2(max(min_count - 1, 1))) + 1
    scored = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, spelled_score double"
    names = [field.split()[0] for field in scored.split(", ")]

    def lines(texts: pa.Table, settled: pa.Table) -> pa.Table:
        """Texts as classes, with the parts of their scores that depend on the counts of words."""
        ids = [np.frombuffer(x, "<i4") for x in texts["ids"].to_pylist()]
        held_out = texts["held_out"].to_pylist()
        size = max(top, *(int(x.max(initial=-1)) + 1 for x in ids))
        # What no other block holds, and is rare, has the counts of this block.
        count = np.bincount(np.concatenate([np.zeros(0, "<i4"), *(x for x, held in zip(ids, held_out) if not held)]), minlength=size)
        kind, spelled = np.zeros(size, "<u2"), np.zeros(size)
        number = settled["number"].to_numpy()
        kind[top:] = classes + np.log2(np.clip(count[top:], 1, max(min_count - 1, 1))).astype(np.int64)
        count[:top], kind[:top] = top_count, own[:top]
        count[number], kind[number], spelled[number] = (settled[name].to_numpy() for name in ("count", "kind", "spelled"))
        emitted = np.log10(np.maximum(count, 1))
        once_seen = kind == rare
        emitted[once_seen] = np.where(count[once_seen] > 0, np.log10((1 - unseen) / max(once, 1)), np.log10(unseen))
        base = np.log10(count + 1) - base_total
        score = np.array([emitted[x].sum() for x in ids])
        return pa.table([
            texts["doc_id"], texts["held_out"], pa.array([len(x) + 1 for x in ids]),
            pa.array([int((count[x] > 0).sum()) + (ends > 0) for x in ids]), pa.array(np.full(len(ids), tokens)),
            pa.array([float(base[x].sum() + np.log10(ends + 1) - base_total) for x in ids]), pa.array(score),
            pa.array(score + [spelled[x].sum() for x in ids]), pa.array([kind[x].tobytes() for x in ids], pa.binary())], [*names, "kinds"])

    blocks = rows.where("word is null").select("block", "doc_id", "held_out", "ids").groupBy("block")
    classed = stage(blocks.cogroup(settled.groupBy("block")).applyInArrow(lines, scored + ", kinds binary"), "classes")
    width = stop + 1

    def steps(kinds: pa.Scalar) -> np.ndarray:
        line = np.r_[stop, np.frombuffer(kinds.as_py(), "<u2").astype(np.int64), stop]
        return line[:-1] * width + line[1:]

    grid = _grid(classed.where("not held_out").select("kinds"), lambda batch: np.concatenate([steps(x) for x in batch["kinds"]]), width)
    held = grid.sum(axis=0)
    used = held + 1
    used[np.setdiff1d(np.flatnonzero(held == 0), [rare, stop])] = 0  # no word is left in these classes
    share = used / used.sum()
    step = np.log10(np.maximum(grid + 10 * share, 1e-300) / (grid.sum(axis=1, keepdims=True) + 10))
    within = np.log10(np.maximum(held, 1))
    within[[rare, stop]] = 0
    step = (step - within).ravel()

    def score(batches: Batches) -> Batches:
        for batch in batches:
            moved = pa.array([float(step[steps(x)].sum()) for x in batch["kinds"]], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], pc.add(batch["score"], moved), pc.add(batch["spelled_score"], moved)], names)

    return classed.mapInArrow(score, scored)
