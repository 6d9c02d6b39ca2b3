"""Small hand-built inputs with known results, for each operator family.

All rows here are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from keyflow.functions import render
from keyflow.functions.text import split_single_space
from keyflow.operators import alerts, event_windows as ew, lines, ordered, records, tokens
from keyflow.plans.student_jobs import index_rows, kv_rows, latest_students
from keyflow.sources import topics

LOG = ["hello rivers and hello hills", "rivers run", "hello hello", "run rivers run"]


@pytest.fixture()
def log_lines(spark):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(LOG)], "seq bigint, line string")


def _tokens(log_lines):
    return tokens.tokens_single_space(log_lines, "line", keep=("seq",))


def test_batch_word_count(spark, log_lines):
    got = {r.word: r.n for r in tokens.count_words(_tokens(log_lines)).collect()}
    assert got == {"hello": 4, "rivers": 3, "run": 3, "and": 1, "hills": 1}


def test_running_counts_in_token_order(spark, log_lines):
    counted = tokens.running_word_count(_tokens(log_lines), ("seq", "pos"), F.lit(0))
    got = [r.n for r in counted.orderBy("seq", "pos").collect()]
    assert got == [1, 1, 1, 2, 1, 2, 1, 3, 4, 2, 3, 3]


def test_running_counts_across_many_buckets(spark):
    # One hot key over many buckets and a second key: every bucket boundary must carry.
    rows = [(i, "hot" if i % 5 else "cold") for i in range(1, 401)]
    df = spark.createDataFrame(rows, "seq bigint, k string")
    got = ordered.ordinal(df, ["k"], ["seq"], ordered.seq_bucket("seq", 7))
    seen = {}
    for r in got.orderBy("seq").collect():
        seen[r.k] = seen.get(r.k, 0) + 1
        assert r.ordinal == seen[r.k]


def test_keep_first_reduce_pairs(spark, log_lines):
    pairs = tokens.first_value_pairs(_tokens(log_lines)).collect()
    assert len(pairs) == 12 and {r.n for r in pairs} == {1}


def test_stopword_filter(spark, log_lines):
    kept = tokens.drop_stopwords(_tokens(log_lines)).orderBy("seq", "pos")
    assert [r.token for r in kept.collect()] == ["rivers", "and", "hills", "rivers", "run", "run",
                                                 "rivers", "run"]
    edge = spark.createDataFrame([("HeLLo",), ("\thello",), ("hello,",), ("",)], "token string")
    assert sorted(r.token for r in tokens.drop_stopwords(edge).collect()) == ["", "hello,"]


def test_prefix_relay(spark, log_lines):
    out = tokens.prefix_tokens(tokens.drop_empty(_tokens(log_lines))).orderBy("seq", "pos")
    values = [r.value for r in out.collect()]
    assert len(values) == 12 and values[:2] == ["new: hello", "new: rivers"]


def test_count_windows(spark, log_lines):
    toks = _tokens(log_lines)
    two = tokens.count_windows(toks, ["token"], ["seq", "pos"], F.lit(0), 2).collect()
    assert sorted((r.token, r.n) for r in two) == [("hello", 2), ("hello", 2), ("rivers", 2),
                                                       ("run", 2)]
    four = tokens.count_windows(toks, ["token"], ["seq", "pos"], F.lit(0), 4).collect()
    assert [(r.token, r.n) for r in four] == [("hello", 4)]


def test_single_space_split_edges(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a\tb\r",)], "s string")
    got = [r.a for r in df.select(split_single_space("s").alias("a")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb\r"]]


STUDENTS = [(1, "7", "Odile", 31, "F"), (2, "8", "Bram", 24, "M"), (3, "9", "Ines", 45, "F"),
            (4, "7", "Odile", 32, "M"), (5, "10", "Tove", 19, "F"), (6, "8", "Bram", 25, "M")]
STUDENT_SCHEMA = "seq bigint, id string, name string, age int, gender string"


def test_three_sinks_disagree_on_first_student(spark):
    changes = spark.createDataFrame(STUDENTS, STUDENT_SCHEMA)
    empty = spark.createDataFrame([], "id string, name string, age int, gender string")
    table = {r.id: r for r in records.partial_upsert(
        empty, changes, key="id", order="seq", update=["age"],
        insert_only=["name", "gender"]).collect()}
    assert len(table) == 4 and table["8"].age == 25
    assert (table["7"].name, table["7"].age, table["7"].gender) == ("Odile", 32, "F")
    latest = latest_students(changes)
    kv = {r.field: r.value for r in kv_rows(latest).collect()}
    assert kv["7"] == "Student(7,Odile,32,M)"
    docs = {r.doc_id: r.doc for r in index_rows(latest).collect()}
    assert docs["7"] == '{"id":"7","name":"Odile","age":32,"gender":"M"}'


def test_upsert_keeps_existing_names_and_nulls_age(spark):
    target = spark.createDataFrame([("1", "ann", 10, "F"), ("2", "bo", 11, "M")],
                                   "id string, name string, age int, gender string")
    changes = spark.createDataFrame([(3, "1", "ANN", None, "M"), (1, "1", "x", 12, "M"),
                                     (2, "3", "cy", 9, None), (4, "3", "cy2", 8, "F")],
                                    STUDENT_SCHEMA)
    got = {r.id: tuple(r) for r in records.partial_upsert(
        target, changes, key="id", order="seq", update=["age"],
        insert_only=["name", "gender"]).collect()}
    assert got == {"1": ("1", "ann", None, "F"), "2": ("2", "bo", 11, "M"),
                   "3": ("3", "cy", 8, None)}


def test_gender_route_and_running_age(spark):
    roster = [(1, "a1", "Pia", 40, "M"), (2, "a2", "Rolf", 12, "F"), (3, "a3", "Ula", 33, "M"),
              (4, "a4", "Sten", 27, "M"), (5, "a5", "Maj", 50, "F"), (6, "a6", "Lars", 8, "F"),
              (7, "a7", "x", 5, "m"), (8, "a8", "y", 6, "X")]
    df = spark.createDataFrame(roster, STUDENT_SCHEMA)
    tags = {r.seq: r.tag for r in records.route_by_tag(df, records.gender_tag()).collect()}
    assert [tags[i] for i in range(1, 9)] == ["男生", "女生", "男生", "男生", "女生", "女生",
                                              "女生", "女生"]
    sums = ordered.running(df, ["gender"], ["seq"], ordered.seq_bucket("seq", 2), how="sum",
                           value=F.col("age").cast("bigint"), out="s")
    got = {r.seq: r.s for r in sums.collect()}
    assert [got[i] for i in range(1, 7)] == [40, 12, 73, 100, 62, 70]


def _sensor(spark, rows):
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(rows)],
                               "seq bigint, line string")
    return lines.parse_sensor(df).filter("valid")


def test_jump_alerts(spark):
    readings = _sensor(spark, ["s1 35.0 1", "s1 45.0 2", "s2 5.0 3", "s1 34.5 4", "s2 -6.0 5"])
    bucket = ordered.seq_bucket("seq", 2)
    zero = alerts.jump_alerts(readings, bucket, initial=0.0).orderBy("seq").collect()
    assert [(r.temperature, r.previous) for r in zero] == [(35.0, 0.0), (34.5, 45.0), (-6.0, 5.0)]
    assert {r.message for r in zero} == {alerts.JUMP_MESSAGE_ZERO_SEEDED}
    plain = alerts.jump_alerts(readings, bucket).orderBy("seq").collect()
    assert [(r.temperature, r.previous) for r in plain] == [(34.5, 45.0), (-6.0, 5.0)]
    assert {r.message for r in plain} == {alerts.JUMP_MESSAGE}


def test_nan_reading_and_the_next_never_alert(spark):
    readings = _sensor(spark, ["s 1.0 1", "s NaN 2", "s 50.0 3", "s 100.0 4", "s Infinity 5",
                               "s Infinity 6", "s 1.0 7"])
    got = alerts.jump_alerts(readings, F.lit(0)).orderBy("seq").collect()
    assert [r.seq for r in got] == [4, 5, 7]


def test_sensor_line_validity(spark):
    df = spark.createDataFrame(
        [(1, "s1 35.0"), (2, "s1 hot 1"), (3, "s1  35.0 1"), (4, "s1 35.0 1 extra"),
         (5, "s1 35,5 1"), (6, "s1 35.0 1\r"), (7, "s1 \t+12.5\t 1"), (8, " s1 35.0 1"),
         (9, "s1 1e3 -7"), (10, "s1 .5 1"), (11, "s1 35.0 99999999999999999999")],
        "seq bigint, line string")
    valid = {r.seq: r.valid for r in lines.parse_sensor(df).collect()}
    assert valid == {1: False, 2: False, 3: False, 4: True, 5: False, 6: False, 7: True,
                     8: False, 9: True, 10: True, 11: False}


def test_visit_line_validity(spark):
    df = spark.createDataFrame(
        [(1, " 1 5 7"), (2, "1 many 7"), (3, "1 -3 7"), (4, "1 2.5 7"), (5, "1 3000000000 7"),
         (6, "1 1e3 7"), (7, "1 0x1F 7"), (8, "1 5 7\r"), (9, "1 5 9223372036854775807"),
         (10, "1 5 9223372036854775")], "seq bigint, line string")
    got = {r.seq: (r["valid"], r["id"], r["count"]) for r in lines.parse_visit(df).collect()}
    assert got[1] == (True, "", 1)
    assert [got[i][0] for i in range(2, 11)] == [False, True, False, False, False, False, True,
                                                  False, True]


def _rises(spark, readings, interval):
    rows = [(k, t, s) for k, rs in readings.items() for t, s in rs]
    df = spark.createDataFrame([(i + 1, k, float(t), s) for i, (k, t, s) in enumerate(rows)],
                               "seq bigint, id string, temperature double, seconds bigint")
    fired = alerts.rise_alerts(df, ordered.seq_bucket("seq", 3), F.col("seconds") * 1000, interval)
    out = {}
    for r in fired.collect():
        out.setdefault(r.id, []).append(r.fired)
    return {k: sorted(v) for k, v in out.items()}


def test_rise_alert_rules(spark):
    readings = {"a": [(10, 0), (11, 1)], "b": [(10, 0), (11, 1), (9, 3)],
                "c": [(10, 0), (11, 1), (11, 3)], "d": [(10, 0), (11, 1), (12, 3), (13, 7)],
                "e": [(10, 0), (10, 1)], "f": [(10, 0), (11, 1), (9, 6)]}
    assert _rises(spark, readings, 5000) == {"a": [6000], "c": [6000], "d": [6000, 12000],
                                             "f": [6000]}


def _rise_model(rows, interval):
    """Plain Python statement of the rise timer: the rules applied row by row."""
    fired, state = [], {}
    for k, t, c_raw in rows:
        prev, due, clock = state.get(k, (None, None, None))
        c = c_raw if clock is None else max(clock, c_raw)
        if due is not None and due <= c:
            fired.append((k, due))
            due = None
        ok = prev is not None and not math.isnan(t) and not math.isnan(prev)
        if prev is None or (ok and t < prev):
            due = None
        elif ok and t > prev and due is None:
            due = c + interval
        state[k] = (t, due, c)
    fired.extend((k, due) for k, (_, due, _) in state.items() if due is not None)
    return sorted(fired)


@pytest.mark.parametrize("block,falls", [(1 << 16, True), (1, True), (3, True), (4, False), (25, False)])
def test_rise_alert_matches_model_on_random_rows(spark, block, falls):
    """Also where a block ends within a rise, and for sensors that hardly ever fall."""
    import random
    rnd = random.Random(7)
    rows, clock = [], {}
    for _ in range(600):
        k = rnd.choice("aab")
        clock[k] = clock.get(k, 0) + rnd.choice([0, 1, 2, 3, 6]) * (1 if rnd.random() > .1 else -1)
        level = 0.0 if falls or rnd.random() < .01 else len(rows) * 10.0
        rows.append((k, level + rnd.choice([1.0, 2.0, 2.0, 3.0, float("nan")]), clock[k]))
    df = spark.createDataFrame([(i + 1, k, t, c) for i, (k, t, c) in enumerate(rows)],
                               "seq bigint, id string, temperature double, c bigint")
    fired = alerts.rise_alerts(df, ordered.seq_bucket("seq", 50), F.col("c"), 5, rises_per_block=block)
    got = sorted((r.id, r.fired) for r in fired.collect())
    assert got == _rise_model(rows, 5)


VISITS = ["1 1 101", "1 2 111", "1 9 102", "2 4 131", "1 7 103"]


def _visits(spark, rows):
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(rows)],
                               "seq bigint, line string").withColumn("received_at",
                                                                     F.current_timestamp())
    return lines.visit_rows(df)


def _window_max(df):
    return {(r.id, int(r.window_start.timestamp())): r.max_count
            for r in ew.window_max(df).collect()}


def test_sliding_windows_without_and_with_lateness(spark):
    rows = ew.assign_windows(_visits(spark, VISITS), 15_000_000, 5_000_000)
    assert _window_max(rows) == {("1", 90): 9, ("1", 95): 9, ("1", 100): 9, ("1", 105): 2,
                                 ("1", 110): 2, ("2", 120): 4, ("2", 125): 4, ("2", 130): 4}
    marked = ew.with_watermark(_visits(spark, VISITS), F.lit(0), delay_us=1_000_000)
    late = ew.assign_windows(marked, 15_000_000, 5_000_000).filter(ew.joins_window())
    assert _window_max(late) == {("1", 90): 1, ("1", 95): 1, ("1", 100): 9, ("1", 105): 2,
                                 ("1", 110): 2, ("2", 120): 4, ("2", 125): 4, ("2", 130): 4}


def test_marker_watermark_replay(spark):
    rows = _visits(spark, ["1 1 100", "2 5 101", "2 6 900", "1 1 200", "2 1 950", "2 7 130"])
    marked = ew.with_watermark(rows, F.lit(0), delay_us=60_000_000, marker=F.col("id") == "1")
    got = _window_max(ew.assign_windows(marked, 15_000_000, 5_000_000).filter(ew.joins_window()))
    # The last row (time 130) arrives after marker time 200: watermark 140 drops all its windows.
    assert ("2", 120) not in got and ("2", 125) not in got
    assert got[("2", 90)] == 5 and got[("1", 100)] == 1 and got[("2", 950)] == 1


def test_numbered_messages_each_once(spark):
    msgs = [(None, f'{{"value":"{i}"}}'.encode(), "ledger_in", 0, i - 1) for i in range(1, 21)]
    msgs += msgs[3:8]  # a replayed run
    msgs.append((None, b'{"value":"7"}', "ledger_in", 0, 20))  # same payload, new offset
    df = spark.createDataFrame(msgs, "key binary, value binary, topic string, partition int, "
                                     "offset bigint")
    distinct = topics.decoded(topics.distinct_messages(df, "ledger_in", require_value=True))
    assert distinct.count() == 21
    from keyflow.functions import json as js
    extracted = distinct.select(js.field_text(F.col("value"), js.parse(F.col("value")), "value")
                                .alias("v")).collect()
    assert sorted(int(r.v) for r in extracted) == sorted(list(range(1, 21)) + [7])


def test_json_round_trip_and_time_text(spark):
    df = spark.createDataFrame([("44", "Greta", 61)], "id string, name string, age int")
    text = df.select(render.json_object(["id", "name", "age"]).alias("j")).first().j
    assert text == '{"id":"44","name":"Greta","age":61}'
    back = df.select(render.json_object(["id", "name", "age"]).alias("j")).select(
        F.from_json("j", "id string, name string, age int").alias("r")).first().r
    assert tuple(back) == ("44", "Greta", 61)
    t = spark.range(1).select(F.date_format(F.timestamp_seconds(F.lit(0)),
                                            "yyyy-MM-dd HH:mm:ss").alias("t")).first().t
    assert t == "1970-01-01 00:00:00"
