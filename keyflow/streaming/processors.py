"""Keyed processors with timers for :func:`keyflow.streaming.stateful.keyed_process`."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone

from keyflow.operators.alerts import RISE_MESSAGE_INFIX, RISE_MESSAGE_SUFFIX
from keyflow.streaming.stateful import Context, KeyedProcessor



def _time(ms: int) -> datetime:
    return datetime.fromtimestamp(ms / 1000, timezone.utc)


RISE_OUTPUT_SCHEMA = "id string, fired_at timestamp, message string"


class RiseAlert(KeyedProcessor):
    """A rise arms a timer ``interval_ms`` ahead on the processing clock, a fall cancels it, and
    expiry emits an alert at the deadline. Equal readings, and rises with a timer pending, change
    nothing; comparisons with NaN are false."""

    def __init__(self, value: str = "temperature", interval_ms: int = 5_000):
        self.value = value
        self.interval_ms = interval_ms

    def process(self, key: tuple, row: dict, ctx: Context) -> Iterable[dict]:
        t = float(row[self.value])
        prev = ctx.state.get("prev")
        comparable = prev is not None and not math.isnan(t) and not math.isnan(prev)
        if prev is None or (comparable and t < prev):
            ctx.delete_timer()
        elif comparable and t > prev and ctx.timer is None:
            ctx.set_timer(ctx.now_ms + self.interval_ms)
        ctx.state["prev"] = t
        return ()

    def on_timer(self, key: tuple, deadline_ms: int, ctx: Context) -> Iterable[dict]:
        return [{"id": key[0], "fired_at": _time(deadline_ms),
                 "message": f"{key[0]}{RISE_MESSAGE_INFIX}{deadline_ms}{RISE_MESSAGE_SUFFIX}"}]


QUIET_OUTPUT_SCHEMA = "id string, last_seq bigint, quiet_since timestamp"


class QuietSensor(KeyedProcessor):
    """Reports a sensor that sent nothing for ``quiet_ms`` of processing time after a reading."""

    def __init__(self, quiet_ms: int = 5_000):
        self.quiet_ms = quiet_ms

    def process(self, key: tuple, row: dict, ctx: Context) -> Iterable[dict]:
        ctx.state["last_seq"] = int(row["seq"])
        ctx.state["at"] = ctx.now_ms
        ctx.delete_timer()
        ctx.set_timer(ctx.now_ms + self.quiet_ms)
        return ()

    def on_timer(self, key: tuple, deadline_ms: int, ctx: Context) -> Iterable[dict]:
        return [{"id": key[0], "last_seq": ctx.state.get("last_seq"),
                 "quiet_since": _time(ctx.state.get("at", deadline_ms))}]
