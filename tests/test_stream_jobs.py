"""Streaming jobs against their batch forms, in one micro-batch and in several."""

import json
import random
import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.functions import json as js
from keyflow.operators import alerts
from keyflow.plans import sensor_jobs, stream_jobs, student_jobs, text_jobs, topic_jobs, visit_jobs
from keyflow.session import prepare, run_folder
from keyflow.sinks.batch_log import BatchLog
from keyflow.sources import topics
from keyflow.sources.tables import read_table
from keyflow.streaming import runner
from keyflow.streaming.batch_state import AddedTotals, VersionedState
from keyflow.streaming.stateful import KeyedProcessor, keyed_process
from tests.conftest import rows_of_spark


def same(a, b):
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    ra, rb = rows_of_spark(a, cols), rows_of_spark(b, cols)
    assert len(ra) == len(rb)
    assert ra == rb


def parts(spark, root, table, order, n=4):
    """A folder with n files of consecutive ranges of the table, the oldest range first."""
    folder = run_folder(spark, f"parts-{table}")
    rows = read_table(spark, root, table)
    part = F.ntile(n).over(Window.orderBy(*order))
    ranges = rows.withColumn("part", part).persist()
    for i in range(n):
        ranges.filter(F.col("part") == i + 1).drop("part").coalesce(1).write.mode("append").parquet(folder)
    ranges.unpersist()
    return folder


def test_streaming_word_count_equals_batch(spark, root):
    same(stream_jobs.streaming_word_count(spark, root), text_jobs.running_word_count(spark, root))


def test_streaming_word_count_in_several_batches(spark, root):
    folder = parts(spark, root, "text_lines", ["path", "line_no"])
    got = stream_jobs.streaming_word_count(spark, root, folder=folder, max_files_per_trigger=1)
    same(got, text_jobs.running_word_count(spark, root))


def test_word_totals_stream_equals_word_count(spark, root):
    folder = parts(spark, root, "text_lines", ["path", "line_no"], 3)
    got = stream_jobs.word_totals_stream(spark, root, folder=folder, max_files_per_trigger=1)
    same(got, text_jobs.word_count(spark, root))


def test_resumable_word_count_continues_counts(spark, root):
    same(stream_jobs.resumable_word_count(spark, root), text_jobs.running_word_count(spark, root))


def test_word_count_text_sink_lines(spark, root):
    want = text_jobs.running_word_count(spark, root).select(
        F.concat(F.lit("("), "word", F.lit(","), F.col("n").cast("string"), F.lit(")")).alias("line"))
    same(stream_jobs.word_count_text_sink(spark, root), want)


def test_text_file_print(spark, root):
    got = stream_jobs.text_file_print(spark, root)
    want = read_table(spark, root, "text_lines").select(
        "path", "line_no", "line", F.concat(F.lit("stream> "), "line").alias("rendered"))
    same(got, want)


@pytest.mark.parametrize("name", ["streaming_jump_alert", "streaming_jump_alert_zero"])
def test_streaming_jumps_equal_batch(spark, root, name):
    batch = getattr(sensor_jobs, name.replace("streaming_", "sensor_"))(spark, root)
    same(getattr(stream_jobs, name)(spark, root), batch)
    folder = parts(spark, root, "sensor_lines", ["seq"])
    same(getattr(stream_jobs, name)(spark, root, folder=folder, max_files_per_trigger=1), batch)


def test_streaming_sliding_max_between_bounds(spark, root):
    folder = parts(spark, root, "visit_lines", ["seq"])
    got = stream_jobs.streaming_sliding_visit_max(spark, root, folder=folder,
                                                  max_files_per_trigger=1)
    low = visit_jobs.sliding_visit_max(spark, root).withColumnRenamed("max_count", "low")
    high = visit_jobs.sliding_visit_max_all(spark, root).withColumnRenamed("max_count", "high")
    keys = ["id", "window_start"]
    assert got.groupBy(keys).count().filter("count > 1").count() == 0
    j = (high.select(*keys, "high").join(low.select(*keys, "low"), keys, "left")
         .join(got.select(*keys, "max_count"), keys, "left"))
    assert j.filter(F.col("low").isNotNull() & F.col("max_count").isNull()).count() == 0
    assert j.filter(F.col("max_count") > F.col("high")).count() == 0
    assert j.filter(F.col("max_count") < F.col("low")).count() == 0
    assert got.join(high, keys, "left_anti").count() == 0


@pytest.mark.parametrize("name,batch", [
    ("streaming_kv_upsert", student_jobs.student_kv_upsert),
    ("streaming_index_upsert", student_jobs.student_index_upsert),
    ("streaming_student_upsert", student_jobs.student_partial_upsert)])
def test_streaming_upserts_equal_batch(spark, root, name, batch):
    # Parts in file order (not seq order), so late lower seqs arrive after higher ones.
    folder = run_folder(spark, "parts-student_changes")
    read_table(spark, root, "student_changes").repartition(3).write.parquet(folder)
    got = getattr(stream_jobs, name)(spark, root, folder=folder, max_files_per_trigger=1)
    same(got, batch(spark, root))


def test_topic_append_once_keeps_each_message_once(spark, root):
    got = stream_jobs.topic_append_once(spark, root)
    assert got.filter(F.col("insert_time").isNull()).count() == 0
    want = (topic_jobs.topic_replay_dedup(spark, root)
            .filter((F.col("topic") == "ledger_in") & F.col("value").isNotNull())
            .select(F.make_valid_utf8(F.col("value").cast("string")).alias("value")))
    same(got.select("value"), want)


def test_topic_json_relay_relays_each_message_once(spark, root):
    got = stream_jobs.topic_json_relay(spark, root)
    want = (topic_jobs.topic_replay_dedup(spark, root)
            .filter((F.col("topic") == "roster_json") & F.col("value").isNotNull())
            .select("partition", "offset",
                    F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
                    F.make_valid_utf8(F.col("value").cast("string")).alias("value")))
    same(got, want)


def test_relay_refuses_its_own_topic(spark, root):
    with pytest.raises(ValueError):
        stream_jobs.topic_json_relay(spark, root, target_topic="roster_json")


def test_processing_time_timers_fire_after_the_input(spark, root):
    alerts_ = stream_jobs.streaming_rise_alert(spark, root).collect()
    assert alerts_, "a rise left pending at the end of the input fires after 5 s"
    for r in alerts_:
        ms = int(r.fired_at.timestamp() * 1000)
        assert r.message == f"{r.id}在{ms}温度连续上升"
    quiet = stream_jobs.keyed_timer_process(spark, root)
    ids = {r.id for r in quiet.collect()}
    readings = sensor_jobs.parse_sensor_lines(spark, root)
    assert ids == {r.id for r in readings.select("id").distinct().collect()}


@pytest.mark.parametrize("name, job, batch", [
    ("text_lines", stream_jobs.word_totals_stream, text_jobs.word_count),
    ("sensor_lines", stream_jobs.streaming_jump_alert, sensor_jobs.sensor_jump_alert),
    ("student_changes", stream_jobs.streaming_kv_upsert, student_jobs.student_kv_upsert)])
def test_streams_read_tables_in_parts(spark, root, tmp_path, name, job, batch):
    spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    want = batch(spark, root)
    got = job(spark, str(tmp_path)).select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_trailing_text_is_no_json_object(spark):
    rows = spark.createDataFrame([('{"value":"1"}',), ('{"value":"1"} more',), ('{"value":"1"}{}',), ("[1]",), ("",)], "t string")
    got = [r.o for r in rows.select(js.is_object(js.parse(F.col("t"))).alias("o")).collect()]
    assert got == [True, False, False, False, False]


@pytest.mark.parametrize("table, order, job, batch", [
    ("text_lines", ["path", "line_no"], stream_jobs.streaming_word_count, text_jobs.running_word_count),
    ("sensor_lines", ["seq"], stream_jobs.streaming_jump_alert, sensor_jobs.sensor_jump_alert),
    ("sensor_lines", ["seq"], stream_jobs.sensor_silence_alert, sensor_jobs.sensor_silences)])
def test_failed_job_resumes_without_loss_or_repeats(spark, root, monkeypatch, table, order, job, batch):
    folder, run = parts(spark, root, table, order), run_folder(spark, "resumed")
    write = VersionedState.write

    def fail_in_third_batch(self, state, batch_id):
        if batch_id == 2:
            raise OSError("lost after the output was written, before the state was")
        write(self, state, batch_id)

    monkeypatch.setattr(VersionedState, "write", fail_in_third_batch)
    with pytest.raises(StreamingQueryException):
        job(spark, root, folder=folder, max_files_per_trigger=1, run=run)
    monkeypatch.undo()
    want = batch(spark, root)
    same(job(spark, root, folder=folder, max_files_per_trigger=1, run=run), want)
    same(job(spark, root, folder=folder, max_files_per_trigger=1, run=run), want)


def test_silence_stream_computes_readings_once(spark, root, monkeypatch):
    kept, find = [], alerts.silences

    def silences(readings, *args):
        kept.append(readings.storageLevel.useDisk)
        return find(readings, *args)

    monkeypatch.setattr(alerts, "silences", silences)
    same(stream_jobs.sensor_silence_alert(spark, root), sensor_jobs.sensor_silences(spark, root))
    assert kept[0], "the scan reads readings twice, which would find their clocks again"


def test_upserts_go_on_with_later_changes(spark, root):
    folder, run = run_folder(spark, "changes"), run_folder(spark, "resumed")
    changes = read_table(spark, root, "student_changes")
    for rest in (1, 0):  # higher seqs may come first
        changes.filter(F.col("seq") % 2 == rest).write.mode("append").parquet(folder)
        got = stream_jobs.streaming_student_upsert(spark, root, folder=folder, run=run)
    same(got, student_jobs.student_partial_upsert(spark, root))


def test_numbers_keep_their_text(spark):
    texts = ['{"value":1.10}', '{"value": 1e3 }', '{"a":"x\\"value\\":2","b":{"value":7.0},"value":-0.50}', '{"value":"1.10"}',
             '{"value":[1.5,"a"]}', '{"value":{"n":1}}', '{"value":null}', '{"value":true}', '{"value":12345678901234567890123}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in rows.orderBy("i").select(js.field_text(F.col("t"), js.parse(F.col("t")), "value").alias("v")).collect()]
    assert got == ["1.10", "1e3", "-0.50", "1.10", '[1.5,"a"]', '{"n":1}', None, "true", "12345678901234567890123"]


def test_rise_alert_stream_equals_batch(spark, root):
    want = sensor_jobs.sensor_rise_alert_event_clock(spark, root)
    same(stream_jobs.sensor_rise_alert_replay_stream(spark, root), want)
    folder, run = parts(spark, root, "sensor_lines", ["seq"]), run_folder(spark, "resumed")
    for _ in range(2):  # the second start finds nothing new
        same(stream_jobs.sensor_rise_alert_replay_stream(spark, root, folder=folder, max_files_per_trigger=1, run=run), want)


def test_rise_alert_deadline_survives_batches(spark):
    """A deadline is set in the first batch and reached, replaced or cancelled in later ones."""
    folder, run = run_folder(spark, "readings"), run_folder(spark, "resumed")
    batches = [["a 1 0", "a 2 1", "b 1 0", "b 2 1", "c 1 0", "c 2 1"], ["a 3 9", "b 1 3", "c 2 4"], ["a 1 10", "c 1 6"]]
    seq = 0
    for batch in batches:
        rows = []
        for line in batch:
            seq += 1
            rows.append((seq, line))
        (spark.createDataFrame(rows, "seq bigint, line string").selectExpr("seq", "timestamp_seconds(seq) AS received_at", "line")
         .write.mode("append").parquet(folder))
        got = stream_jobs.sensor_rise_alert_replay_stream(spark, "", folder=folder, run=run)
        pending_or_fired = sorted((r.id, r.fired_ms) for r in got.collect())
    assert pending_or_fired == [("a", 6000), ("c", 6000)]


def test_late_rows_and_maxima_of_one_run(spark, root):
    folder, run = parts(spark, root, "visit_lines", ["seq"]), run_folder(spark, "resumed")
    for _ in range(2):
        late = stream_jobs.late_visit_side_stream(spark, root, folder=folder, max_files_per_trigger=1, run=run)
        same(late, visit_jobs.late_visit_rows(spark, root))
        same(stream_jobs.visit_maxima(spark, run), visit_jobs.sliding_visit_max(spark, root))


def test_roster_stream_merges_usable_messages_and_sets_others_aside(spark, root):
    decoded = topic_jobs.roster_json_decode(spark, root)
    table = {r.id: (r.name, r.age, r.gender) for r in read_table(spark, root, "student_table").collect()}
    aside = set()
    for r in sorted(decoded.collect(), key=lambda r: (r.offset, r.partition)):
        if not r.valid or r.id is None or r.age is None:
            aside.add((r.partition, r.offset))
        elif r.id in table:
            table[r.id] = (table[r.id][0], r.age, table[r.id][2])
        else:
            table[r.id] = (r.name, r.age, r.gender)
    folder, run = run_folder(spark, "messages"), run_folder(spark, "resumed")
    read_table(spark, root, "topic_messages").repartition(3).write.parquet(folder)
    for _ in range(2):  # all messages are delivered a second time
        got = stream_jobs.roster_topic_upsert(spark, root, folder=folder, max_files_per_trigger=1, run=run)
        assert {r.id: (r.name, r.age, r.gender) for r in got.collect()} == table
        assert got.count() == len(table)
        read_table(spark, root, "topic_messages").write.mode("append").parquet(folder)
    quarantine = spark.read.parquet(f"{run}/roster").filter("NOT usable")
    assert {(r.partition, r.offset) for r in quarantine.collect()} == aside
    assert quarantine.filter("value IS NULL").isEmpty()


@pytest.mark.parametrize("files", [1, 5])
def test_windows_of_a_stream_equal_the_replay_in_any_batches(spark, root, files):
    folder, run = parts(spark, root, "visit_lines", ["seq"], files), run_folder(spark, "resumed")
    for _ in range(2):
        got = stream_jobs.streaming_sliding_visit_max(spark, root, folder=folder, max_files_per_trigger=1, run=run)
        same(got, visit_jobs.sliding_visit_max(spark, root))
    closed = stream_jobs.streaming_sliding_visit_max(spark, root, folder=folder, run=run, flush=False)
    assert got.exceptAll(closed).count() > 0 and closed.exceptAll(got).isEmpty()
    same(stream_jobs.streaming_marker_visit_max(spark, root, folder=folder, max_files_per_trigger=1),
         visit_jobs.marker_watermark_visit_max(spark, root))


@pytest.mark.parametrize("files", [1, 5])
def test_unfinished_count_windows_wait_for_later_batches(spark, root, files):
    folder, run = parts(spark, root, "visit_lines", ["seq"], files), run_folder(spark, "resumed")
    for _ in range(2):
        got = stream_jobs.streaming_visit_count_windows(spark, root, folder=folder, max_files_per_trigger=1, run=run)
        same(got.drop("last_seq"), visit_jobs.visit_count_windows(spark, root))
    assert got.select("last_seq").distinct().count() == got.count()


def test_a_batch_appears_once_and_whole(spark):
    log = BatchLog(run_folder(spark, "log"), "n bigint")
    assert log.read(spark).columns == ["n", "batch_id"] and log.read(spark).isEmpty()
    fails = spark.range(5).select(F.raise_error(F.lit("lost")).cast("bigint").alias("n"))
    with pytest.raises(Exception):
        log.write(fails, 0)
    assert log.read(spark).isEmpty()
    log.write(spark.range(5).select(F.col("id").alias("n")), 0)
    seen = log.read(spark)
    log.write(spark.range(9).select(F.col("id").alias("n")), 0)  # run again: what readers see stays
    assert seen.count() == log.read(spark).count() == 5
    with pytest.raises(FileNotFoundError):
        log.read(spark, [1])


def test_totals_are_written_as_additions(spark):
    state = AddedTotals(run_folder(spark, "totals"), "word string, total bigint", "word")
    want = {}
    for batch in range(11):
        assert {r.word: r.total for r in state.before(spark, batch).collect()} == want
        new = {"the": 2, f"w{batch}": 1}
        state.write(spark.createDataFrame(list(new.items()), "word string, total bigint"), batch)
        want = {word: want.get(word, 0) + new.get(word, 0) for word in {**want, **new}}
    assert state.tables(11) == [10, 9, 7] and state.log.read(spark, [10]).count() == 2


def test_offset_ranges_equal_plain_sets(spark):
    rng = random.Random(2)
    received, ranges = [], None
    for _ in range(3):
        batch = [("t", p, rng.choice([rng.randrange(40), rng.randrange(200, 1000)])) for p in (0, 1) for _ in range(60)]
        messages = spark.createDataFrame([(*row, "x") for row in batch], "topic string, partition int, offset bigint, value string")
        if ranges is not None:
            new = {(r.partition, r.offset) for r in topics.outside_ranges(messages, ranges, span=16).collect()}
            assert new == {row[1:] for row in batch} - {row[1:] for row in received}
        received += batch
        ranges = topics.offset_ranges(messages, ranges, span=16)
        got = sorted((r.partition, r.first_offset, r.last_offset, r.deliveries) for r in ranges.collect())
        want = []
        for p in (0, 1):
            for offset in sorted({row[2] for row in received if row[1] == p}):
                if not want or want[-1][0] != p or want[-1][2] != offset - 1:
                    want.append([p, offset, offset, 0])
                want[-1][2] = offset
                want[-1][3] += sum(row[1:] == (p, offset) for row in received)
        assert got == [tuple(row) for row in want]


def test_topic_streams_take_each_message_once(spark, root):
    folder, run = run_folder(spark, "messages"), run_folder(spark, "resumed")
    messages = read_table(spark, root, "topic_messages")
    for part in (F.col("offset") % 1000 < 600, F.lit(True)):  # the second start delivers the first part again
        messages.filter(part).write.mode("append").parquet(folder)
        audit = stream_jobs.topic_delivery_audit(spark, root, folder=folder, run=f"{run}/audit")
        pairs = stream_jobs.topic_token_pairs(spark, root, folder=folder, run=f"{run}/pairs")
        counts = stream_jobs.topic_running_word_count(spark, root, folder=folder, run=f"{run}/counts")
    same(pairs, topic_jobs.topic_token_pairs(spark, root))
    totals = lambda rows: rows.groupBy("word").agg(F.max("n").alias("n"), F.count_distinct("n").alias("steps"), F.count("*").alias("rows"))
    same(totals(counts), totals(topic_jobs.topic_running_word_count(spark, root)))
    assert audit.agg(F.sum("deliveries")).first()[0] == spark.read.parquet(folder).count()
    assert audit.agg(F.sum("messages")).first()[0] == topic_jobs.topic_replay_dedup(spark, root).count()


def test_stores_drift_apart_by_their_rules(spark, root):
    folder = run_folder(spark, "changes")
    read_table(spark, root, "student_changes").repartition(3).write.parquet(folder)
    got = stream_jobs.student_store_drift(spark, root, folder=folder, max_files_per_trigger=1)
    table = {r.id: (r.name, r.age, r.gender) for r in student_jobs.student_partial_upsert(spark, root).collect()}
    index = {r.doc_id: tuple(json.loads(r.doc)[f] for f in ("name", "age", "gender"))
             for r in student_jobs.student_index_upsert(spark, root).collect()}
    want = {(i, i in index, *row, *index.get(i, (None,) * 3)) for i, row in table.items() if index.get(i) != row}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want) > 0


def test_jobs_hand_their_batches_to_a_writer(spark, root):
    got = []
    job = stream_jobs.topic_append_once(spark, root, writer=lambda batch, batch_id: got.extend(batch.select("value").collect()))
    assert sorted(r.value for r in got) == sorted(r.value for r in job.collect())


class Reminders(KeyedProcessor):
    """Sets a timer for each number in a row, and reports those that expire with the rows seen so far."""

    def process(self, key, row, ctx):
        ctx.state["seen"] = [*ctx.state.get("seen", []), row["seq"]]
        for wait in row["waits"]:
            ctx.set_timer(ctx.now_ms + wait)
        return ()

    def on_timer(self, key, deadline_ms, ctx):
        return [{"id": key[0], "seen": ctx.state["seen"], "left": len(ctx.timers)}]


def test_several_timers_of_a_key_survive_a_restart(spark):
    prepare(spark)
    folder, run = run_folder(spark, "rows"), run_folder(spark, "reminders")
    schema = "seq bigint, id string, waits array<int>"

    def start():
        stream = keyed_process(spark.readStream.schema(schema).parquet(folder), ["id"], ["seq"], Reminders(), "id string, seen array<bigint>, left int")
        return runner.to_files(stream, f"{run}/out", f"{run}/checkpoint", trigger={"processingTime": "5 seconds"})

    rows = [(2, "a", [1, 9000]), (1, "a", [9000, 9500]), (3, "b", [])]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(folder)
    runner.run_for(start(), 0)
    runner.run_for(start(), 10)  # nothing new arrives; the timers fire
    got = spark.read.parquet(f"{run}/out").collect()
    assert sorted((r.id, r.seen, r.left) for r in got) == [("a", [1, 2], left) for left in range(3)]


def test_query_ends_when_its_batches_follow_each_other_without_a_break(spark):
    prepare(spark)
    folder, run = run_folder(spark, "rows"), run_folder(spark, "busy")
    schema = "seq bigint, id string, waits array<int>"
    spark.createDataFrame([(n, "a", [1] if n == 599 else []) for n in range(600)], schema).repartition(3).write.parquet(folder)
    stream = keyed_process(spark.readStream.schema(schema).parquet(folder), ["id"], ["seq"], Reminders(), "id string, seen array<bigint>, left int")
    query = runner.to_files(stream, f"{run}/out", f"{run}/checkpoint", trigger={"processingTime": "0 seconds"})
    waiting = threading.Thread(target=runner.run_for, args=(query, 0), daemon=True)
    waiting.start()
    waiting.join(60)
    ended = not waiting.is_alive()
    query.stop()
    assert ended
    assert [r.seen for r in spark.read.parquet(f"{run}/out").collect()] == [list(range(600))]
