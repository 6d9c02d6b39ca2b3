"""Bucketed running values against a plain Python model, on random keys, values and buckets."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import ordered
from keyflow.operators.ordered import Spec

VALUES = st.one_of(st.none(), st.integers(-50, 50).map(float), st.just(float("nan")))
ROWS = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", None]), VALUES),
                min_size=1, max_size=60)


def _model(rows):
    """Per key in seq order: count, sum (nulls skipped), max before, previous value, has-previous."""
    out, state = {}, {}
    for seq, (k, v) in enumerate(rows):
        n, total, best, last, seen = state.get(k, (0, 0.0, None, None, False))
        out[seq] = (n + 1, total + (0.0 if v is None else v), best, last, seen)
        if v is not None:
            best = v if best is None or (not math.isnan(best) and (math.isnan(v) or v > best)) \
                else best
        state[k] = (n + 1, total + (0.0 if v is None else v), best, v, True)
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, width=st.integers(1, 9))
def test_scan_matches_model(spark, rows, width):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)],
                               "seq bigint, k string, v double")
    p = ordered.prepare(df, ["k"], ordered.seq_bucket("seq", width))
    got = ordered.finish(ordered.scan(p, ["seq"], [
        Spec("count", "n"), Spec("sum", "s", "v"), Spec("max", "m", "v", exclusive=True),
        Spec("previous", "prev", "v", has_out="has")])).collect()
    want = _model(rows)
    assert len(got) == len(rows)
    for r in got:
        n, total, best, last, seen = want[r.seq]
        assert r.n == n
        assert _same(r.s, total) or (math.isnan(total) and math.isnan(r.s))
        assert _same(r.m, best)
        assert _same(r.prev, last) and r.has == seen


def test_running_counts_of_rare_words_are_not_broadcast(spark):
    rows = spark.range(1000).select("id", F.concat(F.lit("w"), F.col("id") % 500).alias("word"))
    got = ordered.running(rows, ["word"], ["id"], ordered.seq_bucket("id", 100), how="count", out="n")
    assert {(r.id, r.n) for r in got.collect()} == {(i, i // 500 + 1) for i in range(1000)}
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def _shuffles(df):
    """Shuffles in a plan, without those that made the kept rows it reads."""
    found, below = 0, None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if below is None or depth <= below:
            below = depth if "InMemoryRelation" in line else None
            found += "Exchange" in line
    return found


def test_scans_of_dealt_rows_shuffle_only_carries(spark):
    """Keys may be null, and a row may come twice."""
    rows = [(i, [None, "", "a"][i % 3], i * 7 % 11) for i in range(100)]
    df, bucket = spark.createDataFrame([*rows, rows[-1]], "seq bigint, k string, v bigint"), ordered.seq_bucket("seq", 10)
    want = ordered.running(df, ["k"], ["seq"], bucket, how="max", value="v", out="m")
    with ordered.dealt(df, ["k"], bucket) as dealt:
        got = ordered.running(dealt, ["k"], ["seq"], bucket, how="max", value="v", out="m")
        assert got.columns == want.columns
        assert _shuffles(want) == 4 and _shuffles(got) == 2, "one by key and one back to the rows"
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
        other = ordered.running(dealt, ["v"], ["seq"], bucket, how="count", out="n").agg(F.max("n")).first()[0]
    assert other == df.groupBy("v").count().agg(F.max("count")).first()[0], "other keys get their own shuffle"
    assert not dealt.storageLevel.useDisk
