"""Repair of conversations against a plain search over all edits, on turns made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from keyflow.llm.conversations import Repair, audit_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, edits string"


def cheapest(turns):
    """Cost and edits of the cheapest repair, the first by its initials, over suffixes of the turns."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {(len(turns), ""): (0, ""), (len(turns), "a"): (0, ""), (len(turns), "u"): (5, "I"), (len(turns), "s"): (10, "II")}
    for at in reversed(range(len(turns))):
        role, fault = turns[at]
        own = {}
        for state in follows:
            options = [(2 + best[at + 1, state][0], "D" + best[at + 1, state][1])]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                for new in follows[state]:
                    rest = best[at + 1, new]
                    if role[:1] == new:
                        options.append((extra + rest[0], "K" + rest[1]))
                    if new != "s":
                        options.append((extra + 1 + rest[0], "R" + rest[1]))
            own[state] = min(options)
        for _ in range(4):
            for state in follows:
                new = follows[state][-1]
                own[state] = min(own[state], (own[new][0] + 5, "I" + own[new][1]))
        best.update({(at, state): option for state, option in own.items()})
    return best[0, ""]


def expected(rows):
    """The report on one conversation's ``(turn, role, text)`` in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    cost, audit = cheapest([(role, fault) for (_, role, _), fault in zip(rows, faults)])
    lines, left, state = [], list(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else left.pop(0)[1:]
        if edit != "D":
            state = "s" if edit == "K" and role[:1] == "s" else "a" if state == "u" else "u"
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text}")
    numbers = {turn for turn, _, _ in rows if turn is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, number):
    """Turns with every fault, unknown roles, missing numbers and repeated rows."""
    texts = ["Yes.", "No!", "Why?  \n", "", " \t\r", "cut off", "Été.", "x" * 3000 + ".", "a b"]
    rows = []
    for at in range(number):
        role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "User"]) if rng.random() < 0.5 else ("user", "assistant")[at % 2]
        rows.append((None if rng.random() < 0.05 else at + at // 7, role, rng.choice(texts) if rng.random() < 0.5 else f"Turn {at}."))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("block_rows", [5, 1 << 16])
def test_repairs_match_a_search_over_all_edits(spark, block_rows):
    rng = random.Random(3)
    conversations = {None if i == 9 else i: made_up(rng, rng.choice([0, 1, 2, 3, 6, 12, 40] if i else [400])) for i in range(60)}
    rows = [(conv, *row, 7, "") for conv, own in conversations.items() for row in own]
    turns = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    names = spark.createDataFrame([(conv,) for conv in conversations] + [(3,)], "conv_id long")
    got = {row.conv_id: tuple(row)[1:] for row in audit_conversations(turns, names, block_rows).collect()}
    assert got == {conv: expected(sorted(own, key=lambda row: -1 if row[0] is None else row[0])) for conv, own in conversations.items()}


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hi there."), (1, 2, "assistant", ""), (1, 3, "user", "Thanks!")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = Repair(turns).edits.orderBy("place", "number").select("edit", "role", "text", "cost").collect()
    assert [tuple(row) for row in got] == [("D", "user", "Hello.", 2), ("K", "user", "Hi there.", 0), ("D", "assistant", "", 2),
                                           ("R", "assistant", "Thanks!", 1)]


def test_no_turns_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(none).count() == 0 and Repair(none).edits.count() == 0
    one = audit_conversations(none, spark.createDataFrame([(5,)], "conv_id long")).where(F.col("audit") == "").collect()
    assert tuple(one[0]) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
