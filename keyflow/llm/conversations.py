"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Each turn is kept (free), given another role (1) or deleted (2), and empty turns may be
inserted (5); a turn that is cut off costs 5 more unless it is deleted. The cheapest edits are found by dynamic programming
over four states: what the turns so far end with. Of equally cheap edits, those whose initials sort first are taken.

Costs are computed backward and edits chosen forward. Instead of a cost vector for each turn, only those at
checkpoints are stored, about a square root of the turns apart, and the ones between are computed again on the
way forward. A conversation of any length is cut into blocks that are repaired in parallel: the costs
across a block form a small matrix, and the products of these matrices are the checkpoints between blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.staging import stage
from keyflow.session import ship_package

_SPACE = " \t\n\x0b\x0c\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # what the turns so far end with
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # where an inserted turn, or one with a new role, leads
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_INITIALS = "sua?"
_FAULTS = ("", "blank", "duplicate", "truncated")
_NEVER = 1 << 40
_DONE = (0, 10, 5, 0)  # what the end costs in each state: turns inserted until it may end

Costs = tuple[int, int, int, int]


def _edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that a turn allows: initial, cost and the state after it."""
    initial, fault = _INITIALS[code >> 2], _FAULTS[code & 3]
    yield "D", 2, state
    if fault in ("", "truncated"):
        extra = 5 if fault else 0
        if (state, initial) in _KEPT:
            yield "K", extra, _KEPT[state, initial]
        yield "R", extra + 1, _NEXT[state]


@lru_cache(1 << 16)
def _before(code: int, after: Costs) -> tuple[Costs, int]:
    """Costs before a turn, from those after it; the least is taken off and returned beside them."""
    costs = [min(cost + after[then] for _, cost, then in _edits(code, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, 5 + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(_NEVER if cost >= _NEVER // 2 else cost - least for cost in costs), least


@lru_cache(1 << 16)
def _choose(code: int, after: Costs, state: int) -> tuple[str, int]:
    """The first tight edits by their initials, up to the one that takes the turn, and the state after them."""
    before, least = _before(code, after)
    left, inserted = before[state] + least, ""
    while True:
        tight = [(edit, then) for edit, cost, then in _edits(code, state) if cost + after[then] == left]
        if before[_NEXT[state]] + least + 5 == left:
            tight.append(("I", _NEXT[state]))
        edit, state = min(tight)
        inserted += edit
        if edit != "I":
            return inserted, state
        left -= 5


def _costs(codes: bytes, after: Costs) -> tuple[Costs, int]:
    total = 0
    for code in reversed(codes):
        after, least = _before(code, after)
        total += least
    return after, total


def crossing_costs(codes: bytes) -> list[int]:
    """Least costs from each state before the turns to each state after them, row by row."""
    columns = []
    for state in range(4):
        costs, total = _costs(codes, tuple(0 if other == state else _NEVER for other in range(4)))
        columns.append([min(cost + total, _NEVER) for cost in costs])
    return [column[state] for state in range(4) for column in columns]


def tight_edits(codes: bytes, state: int = _START, after: Costs = _DONE, ends: bool = True) -> tuple[str, int]:
    """Initials of the cheapest edits from ``state`` on, and the state after them.

    ``after`` has the costs of what follows; ``ends`` says that nothing does.
    """
    low = min(after)
    costs, width = tuple(min(cost - low, _NEVER) for cost in after), isqrt(len(codes)) + 1
    checkpoints = []
    for start in reversed(range(0, len(codes), width)):
        checkpoints.append((start, costs))
        costs, _ = _costs(codes[start:start + width], costs)
    out = []
    for start, costs in reversed(checkpoints):
        block, vectors = codes[start:start + width], []
        for code in reversed(block):
            vectors.append(costs)
            costs, _ = _before(code, costs)
        for code in block:
            edits, state = _choose(code, vectors.pop(), state)
            out.append(edits)
    while ends and state in (_SYSTEM, _USER):
        out.append("I")
        state = _NEXT[state]
    return "".join(out), state


def _blocks(block_rows: int, id_type: pa.DataType):
    """Cuts turns in order into blocks of one conversation, each with what it takes to join it to its neighbours."""

    def describe(conv: object, place: int, codes: bytes) -> dict:
        kinds = np.frombuffer(codes, np.uint8)
        who, faults = kinds >> 2, np.bincount(kinds & 3, minlength=4)
        return {"conv_id": conv, "place": place, "codes": codes, "blank": int(faults[1]), "duplicate": int(faults[2]),
                "truncated": int(faults[3]), "illegal": int(_illegal(who[:-1], who[1:]).sum()), "crossing": crossing_costs(codes)}

    schema = pa.schema([("conv_id", id_type), ("place", pa.int64()), ("codes", pa.binary()), *[(c, pa.int64()) for c in (
        "blank", "duplicate", "truncated", "illegal")], ("crossing", pa.list_(pa.int64()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, first, codes = None, 0, bytearray()
        for batch in batches:
            ids, found = batch.column(0).to_pylist(), []
            for own, place, code in zip(ids, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if codes and (own != conv or place != first + len(codes) or len(codes) == block_rows):
                    found.append(describe(conv, first, bytes(codes)))
                    codes = bytearray()
                if not codes:
                    conv, first = own, place
                codes.append(code)
            yield pa.RecordBatch.from_pylist(found, schema)
        if codes:
            yield pa.RecordBatch.from_pylist([describe(conv, first, bytes(codes))], schema)

    return cut


def _illegal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether a turn of role ``right`` may not follow one of role ``left``."""
    return ~((right == 1) & ((left == 0) | (left == 2)) | (right == 2) & (left == 1))


def _costs_after(blocks: pd.DataFrame) -> pd.DataFrame:
    """For each block of a conversation, the costs of all that follows, and a bad change of roles before it."""
    blocks = blocks.sort_values("place")
    costs, after = np.array(_DONE), []
    for crossing in reversed(blocks.crossing.tolist()):
        after.append(costs.tolist())
        costs = np.minimum((np.reshape(crossing, (4, 4)) + costs).min(axis=1), _NEVER)
    bad = np.r_[False, _illegal(blocks["last"].to_numpy()[:-1], blocks["first"].to_numpy()[1:])]
    return pd.DataFrame({"at": blocks.place, "after": after[::-1], "ends": np.arange(len(blocks)) == len(blocks) - 1,
                         "bad": bad.astype(np.int64)})


def _states(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each block of a conversation starts."""
    blocks, state, found = blocks.sort_values("place"), _START, []
    for exits in blocks.exits:
        found.append(state)
        state = int(exits[state])
    return pd.DataFrame({"at": blocks.place, "state": np.array(found, np.int32)})


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block for every state in which it may start."""
    for batch in batches:
        rows = []
        for place, codes, after, ends in zip(*(column.to_pylist() for column in batch.columns)):
            walks = [tight_edits(codes, state, tuple(after or _DONE), ends is not False)
                     for state in (range(4) if after else (_START,))]
            rows.append({"at": place, "walks": [edits for edits, _ in walks], "exits": [state for _, state in walks]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("at", pa.int64()), ("walks", pa.list_(pa.string())), ("exits", pa.list_(pa.int32()))]))


def _spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit: the turn's place, the edit's number in its block, its initial, its new role and its cost."""
    names = {_USER: "user", _ASSISTANT: "assistant"}
    for batch in batches:
        for place, codes, state, edits in zip(*(column.to_pylist() for column in batch.columns)):
            at, places, roles, costs = 0, [], [], []
            for edit in edits:
                turn = min(at, len(codes) - 1)
                places.append(place + turn)
                if edit == "I":
                    state, cost = _NEXT[state], 5
                else:
                    cost, state = next((cost, then) for other, cost, then in _edits(codes[turn], state) if other == edit)
                    at += 1
                roles.append(names[state] if edit in "IR" else None)
                costs.append(cost)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int64()), pa.array(range(len(edits)), pa.int32()), pa.array(list(edits), pa.string()),
                 pa.array(roles, pa.string()), pa.array(costs, pa.int64())], ["place", "number", "edit", "new_role", "cost"])


class Repair:
    """Turns in order (``turns``), blocks of them with their edits (``blocks``), and all edits (``edits``).

    ``turns`` has ``conv_id, turn, role, text`` and may have more columns. Turns follow each other by number,
    those without one first, and turns of equal number as in the table. Null roles and texts count as empty, null
    ids as one conversation. An empty table gives empty results.

    ``edits`` has a row for each edit: ``conv_id, place, number`` (their order within a conversation), ``edit``
    (K, R, D or I), ``cost``, and the repaired turn's ``role`` and ``text`` (those deleted keep their own).
    """

    def __init__(self, turns: DataFrame, block_rows: int = 1 << 16):
        ship_package(turns.sparkSession)
        text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("_row")]
        self.turns = stage(
            turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
            .withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
            .drop("_row").withColumn("place", F.monotonically_increasing_id()), "turns")
        self.blocks = self._repaired(self._cut(block_rows))

    def _codes(self) -> DataFrame:
        """Each turn's role and first fault in a number, by its place."""
        first = self.turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("_first")).select("_first")
        end = F.rtrim("text", F.lit(_SPACE))
        initial = F.substring("role", 1, 1)
        fault = F.when(end == "", 1).when(F.col("_first").isNull(), 2).when(~F.substring(end, -1, 1).isin(*".!?"), 3).otherwise(0)
        who = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
        return self.turns.join(first, F.col("place") == F.col("_first"), "left").select(
            "conv_id", "place", (who * 4 + fault).alias("code"))

    def _cut(self, block_rows: int) -> DataFrame:
        codes = self._codes().repartitionByRange("place").sortWithinPartitions("place")
        id_type = self.turns.schema["conv_id"].dataType
        from pyspark.sql.pandas.types import to_arrow_type
        return stage(codes.mapInArrow(
            _blocks(block_rows, to_arrow_type(id_type)), f"conv_id {id_type.simpleString()}, place long, codes binary, blank long, "
            "duplicate long, truncated long, illegal long, crossing array<long>"), "turn-blocks")

    def _repaired(self, blocks: DataFrame) -> DataFrame:
        who = lambda at: F.shiftright(F.conv(F.hex(F.substring("codes", at, 1)), 16, 10).cast("int"), 2)
        cut = blocks.groupBy(F.col("conv_id").alias("_conv")).count().where("count > 1")
        parts = blocks.join(cut, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")
        after = parts.select("conv_id", "place", "crossing", who(1).alias("first"), who(-1).alias("last")).groupBy(
            "conv_id").applyInPandas(_costs_after, "at long, after array<long>, ends boolean, bad long")
        known = stage(blocks.join(after, F.col("place") == F.col("at"), "left").drop("at", "crossing"), "turn-costs")
        walks = stage(known.select("place", "codes", "after", "ends").mapInArrow(
            _walk, "at long, walks array<string>, exits array<int>"), "turn-walks")
        joined = known.join(walks, F.col("place") == F.col("at")).drop("at")
        states = joined.where("after is not null").select("conv_id", "place", "exits").groupBy("conv_id").applyInPandas(
            _states, "at long, state int")
        state = F.coalesce("state", F.lit(_START))
        return stage(joined.join(states, F.col("place") == F.col("at"), "left").select(
            "conv_id", "place", "codes", "blank", "duplicate", "truncated",
            (F.col("illegal") + F.coalesce("bad", F.lit(0))).alias("illegal"), state.alias("state"),
            F.get("walks", state).alias("edits")), "turn-edits")

    @property
    def edits(self) -> DataFrame:
        edits = self.blocks.select("place", "codes", "state", "edits").mapInArrow(
            _spell_out, "place long, number int, edit string, new_role string, cost long")
        added = F.col("edit") == "I"
        return edits.join(self.turns, "place").select(
            "conv_id", "place", "number", "edit", "cost", F.coalesce("new_role", "role").alias("role"),
            F.when(added, "").otherwise(F.col("text")).alias("text"))


def _digests(id_type: pa.DataType):
    """SHA-256 and cost of each conversation from its edits in order, a batch at a time."""
    schema = pa.schema([("_conv", id_type), ("cost", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, cost, sha, lines = None, 0, None, 0
        for batch in batches:
            done = []
            for own, edit, price, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if sha is None or own != conv:
                    if sha is not None:
                        done.append({"_conv": conv, "cost": cost, "repaired_sha256": sha.hexdigest()})
                    conv, cost, sha, lines = own, 0, hashlib.sha256(), 0
                cost += price
                if edit != "D":
                    sha.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            yield pa.RecordBatch.from_pylist(done, schema)
        if sha is not None:
            yield pa.RecordBatch.from_pylist([{"_conv": conv, "cost": cost, "repaired_sha256": sha.hexdigest()}], schema)

    return digest


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = 1 << 16) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair, and a digest of the repaired text.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` turns by
    their first fault, ``illegal`` changes of roles, ``cost``, ``audit`` (the edits' initials in order)
    and ``repaired_sha256`` over lines of ``role:text``. Every ``conv_id`` of ``conversations`` has a row, also those without turns.

    An audit has a letter for each turn and a digest needs all text in order, so one task forms these
    for a conversation; it reads a stream and holds no more than a batch of it.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    repair = Repair(turns, block_rows)
    id_type = repair.turns.schema["conv_id"].dataType
    order = ["conv_id", "place", "number"]
    digests = repair.edits.repartition("conv_id").sortWithinPartitions(*order).select(
        "conv_id", "edit", "cost", "role", "text").mapInArrow(
        _digests(to_arrow_type(id_type)), f"_conv {id_type.simpleString()}, cost long, repaired_sha256 string")
    parts = F.sort_array(F.collect_list(F.struct("place", "edits")))
    found = repair.blocks.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")],
        F.array_join(F.transform(parts, lambda part: part["edits"]), "").alias("audit"))
    gaps = repair.turns.groupBy(F.col("conv_id").alias("_own")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    same = lambda name: F.col("conv_id").eqNullSafe(F.col(name))
    report = found.join(digests, same("_conv")).join(gaps, same("_own"))
    columns: list[Column] = [*[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")]
    if conversations is None:
        return report.select("conv_id", *columns)
    report = report.drop("_conv", "_own").withColumnRenamed("conv_id", "_conv")
    return conversations.select("conv_id").distinct().join(report, same("_conv"), "left").select("conv_id", *columns)
