"""Streaming jobs: each reads its table as a stream, runs to the end of the available input
with checkpoints in the shared folder, and returns what its sink received, as a table.

A job keeps its checkpoint, state and output in the folder ``run``. Given the folder of an earlier
run, it goes on where that one ended, stopped or failed; without one it gets a fresh folder under
``spark.checkpoint.dir``. ``trigger`` (say ``{"processingTime": "5 seconds"}``) keeps a job running
on new input until it is stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import render
from keyflow.operators import alerts, lines, ordered, records, tokens
from keyflow.plans import sensor_jobs, student_jobs, topic_jobs, visit_jobs
from keyflow.plans.student_jobs import FIELDS
from keyflow.session import prepare, run_folder
from keyflow.sinks.batch_log import BatchLog
from keyflow.sinks.stores import check_relay_topics
from keyflow.sources import topics
from keyflow.sources.growing_files import GrowingLinesSource
from keyflow.sources.tables import read_table, stream_table
from keyflow.streaming import batch_state, runner, stateful
from keyflow.streaming.batch_state import AddedTotals, SlidingMaxima, VersionedState
from keyflow.streaming.processors import (QUIET_OUTPUT_SCHEMA, RISE_OUTPUT_SCHEMA, QuietSensor,
                                          RiseAlert)

TEXT_PRINT_LABEL = "stream"
BYTES_PER_BUCKET = 64 << 20
Writer = Callable[[DataFrame, int], None]  # takes a batch and its number, as the writers in keyflow.sinks do


def _send(log: BatchLog, spark: SparkSession, writer: Writer | None, batch_id: int) -> None:
    """Hand a batch as it was logged to the caller's writer, also when the batch is run again."""
    if writer is not None:
        writer(log.read(spark, [batch_id]).drop("batch_id"), batch_id)


def _text_tokens(stream: DataFrame) -> DataFrame:
    toks = tokens.tokens_whitespace(stream, "line", keep=("path", "line_no"))
    return toks.withColumnRenamed("token", "word")


def _run_text_counts(stream: DataFrame, run: str, trigger: dict | None = None,
                     kind: type[BatchLog] = BatchLog) -> BatchLog:
    """Run the streaming word count into a batch log under ``run``; return the log."""
    log = kind(f"{run}/out", "path string, line_no bigint, pos int, word string, n bigint")
    state = AddedTotals(f"{run}/state", "word string, total bigint", "word")
    handler = batch_state.running_count_handler(
        log, state, key="word", order=("path", "line_no", "pos"), bucket_of=ordered.line_bucket,
        select=("path", "line_no", "pos", "word", "n"))
    runner.finish(runner.to_batches(_text_tokens(stream), handler, f"{run}/checkpoint", trigger=trigger))
    return log


def streaming_word_count(spark: SparkSession, root: str, *,
                         max_files_per_trigger: int | None = None,
                         folder: str | None = None,
                         run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Running count per word over text lines read as a stream: ``path, line_no, pos, word, n``."""
    prepare(spark)
    run = run or run_folder(spark, "streaming_word_count")
    stream = stream_table(spark, root, "text_lines", max_files_per_trigger=max_files_per_trigger,
                          folder=folder)
    log = _run_text_counts(stream, run, trigger)
    return log.read(spark).select("path", "line_no", "pos", "word", "n")


def word_totals_stream(spark: SparkSession, root: str, *,
                       max_files_per_trigger: int | None = None,
                       folder: str | None = None,
                       run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Word totals kept by a streaming aggregation in update mode: ``word, n``.

    Each micro-batch emits the words whose totals changed, with their new totals, to a batch
    log; the latest row per word is the word count of all input so far. Spark's aggregation
    state holds one row per word and combines each batch map-side before its shuffle.
    """
    prepare(spark)
    run = run or run_folder(spark, "word_totals_stream")
    stream = stream_table(spark, root, "text_lines", max_files_per_trigger=max_files_per_trigger,
                          folder=folder)
    totals = _text_tokens(stream).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    log = BatchLog(f"{run}/out", "word string, n bigint")
    runner.finish(runner.to_batches(totals, log, f"{run}/checkpoint", output_mode="update",
                                    trigger=trigger))
    return log.latest(spark, ["word"])


def follow_log_files(spark: SparkSession, folder: str, *, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Lines of the growing text files below ``folder``, each taken in once: ``path, line_no, start_byte, line``.

    A line is read when its line feed has arrived. :func:`followed_words` has the totals of the words so far.
    """
    prepare(spark)
    run = run or run_folder(spark, "follow_log_files")
    spark.dataSource.register(GrowingLinesSource)
    stream = spark.readStream.format(GrowingLinesSource.name()).option("path", folder).load()
    log = BatchLog(f"{run}/lines", "path string, line_no bigint, start_byte bigint, line string")
    number = batch_state.running_count_handler(
        log, AddedTotals(f"{run}/line_counts", "path string, total bigint", "path"), key="path", order=("start_byte",),
        bucket_of=lambda: F.floor(F.col("start_byte") / BYTES_PER_BUCKET), select=("path", "line_no", "start_byte", "line"), n="line_no")
    words = _followed_totals(run)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        number(batch, batch_id)
        found = _text_tokens(log.read(spark, [batch_id]))
        words.write(found.groupBy("word").agg(F.count(F.lit(1)).alias("total")), batch_id)

    runner.finish(runner.to_batches(stream, take_in, f"{run}/checkpoint", trigger=trigger))
    return log.read(spark).drop("batch_id")


def _followed_totals(run: str) -> AddedTotals:
    return AddedTotals(f"{run}/words", "word string, total bigint", "word")


def followed_words(spark: SparkSession, run: str) -> DataFrame:
    """Word totals of all lines that a run of :func:`follow_log_files` has taken in: ``word, n``."""
    return _followed_totals(run).last(spark).withColumnRenamed("total", "n")


def resumable_word_count(spark: SparkSession, root: str) -> DataFrame:
    """The streaming word count stopped after part of its input and resumed from its checkpoint.

    The first run sees the lines of the first file (by path); the rest of the files land while
    the job is stopped, and the second run continues from the retained checkpoint and from the
    word totals the last committed batch left. Each batch's output replaces its own earlier
    attempt, so nothing is lost or repeated across the restart.
    """
    prepare(spark)
    run = run_folder(spark, "resumable_word_count")
    lines_ = read_table(spark, root, "text_lines")
    is_first = F.col("path").eqNullSafe(lines_.agg(F.min("path")).first()[0])
    for landing in (is_first, ~is_first):
        lines_.filter(landing).write.mode("append").parquet(f"{run}/inbox")
        log = _run_text_counts(spark.readStream.schema(lines_.schema).parquet(f"{run}/inbox"), run)
    return log.read(spark).select("path", "line_no", "pos", "word", "n")


class _CountLines(BatchLog):
    """A batch log of text files with a line ``(word,n)`` for each count."""

    def save(self, batch: DataFrame, folder: str) -> None:
        line = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
        batch.select(line.alias("line")).write.text(folder)

    def load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.text(folders).select(F.col("value").alias("line"))


def word_count_text_sink(spark: SparkSession, root: str, *, run: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Running word counts that the stream writes as text lines ``(word,n)``; returns the lines read back."""
    prepare(spark)
    run = run or run_folder(spark, "word_count_text_sink")
    return _run_text_counts(stream_table(spark, root, "text_lines"), run, trigger, _CountLines).read(spark)


def text_file_print(spark: SparkSession, root: str, *, run: str | None = None,
                    trigger: dict | None = None) -> DataFrame:
    """Each line read once as a stream with its print form ``stream> <line>``."""
    prepare(spark)
    run = run or run_folder(spark, "text_file_print")
    stream = stream_table(spark, root, "text_lines")
    printed = stream.select("path", "line_no", "line",
                            render.labelled(TEXT_PRINT_LABEL, F.col("line")).alias("rendered"))
    runner.finish(runner.to_files(printed, f"{run}/out", f"{run}/checkpoint", trigger=trigger))
    return spark.read.parquet(f"{run}/out")


def _sensor_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None,
                   folder: str | None) -> DataFrame:
    raw = stream_table(spark, root, "sensor_lines", max_files_per_trigger=max_files_per_trigger,
                       folder=folder)
    return lines.sensor_readings(raw)


def _stream_jumps(spark: SparkSession, root: str, initial: float | None, job: str,
                  max_files_per_trigger: int | None, folder: str | None, run: str | None,
                  trigger: dict | None) -> DataFrame:
    prepare(spark)
    run = run or run_folder(spark, job)
    readings = _sensor_stream(spark, root, max_files_per_trigger, folder)
    log = BatchLog(f"{run}/out", "seq bigint, id string, message string, temperature double, "
                                 "previous double")
    state = VersionedState(f"{run}/state", "id string, last double")
    handler = batch_state.jump_alert_handler(log, state, initial=initial)
    runner.finish(runner.to_batches(readings, handler, f"{run}/checkpoint", trigger=trigger))
    return log.read(spark).select("seq", "id", "message", "temperature", "previous")


def streaming_jump_alert(spark: SparkSession, root: str, *,
                         max_files_per_trigger: int | None = None,
                         folder: str | None = None,
                         run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Jump alerts on the sensor stream; a sensor's first reading only sets its state."""
    return _stream_jumps(spark, root, None, "streaming_jump_alert", max_files_per_trigger, folder,
                         run, trigger)


def streaming_jump_alert_zero(spark: SparkSession, root: str, *,
                              max_files_per_trigger: int | None = None,
                              folder: str | None = None,
                              run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Jump alerts on the sensor stream with the first reading compared against 0.0."""
    return _stream_jumps(spark, root, 0.0, "streaming_jump_alert_zero", max_files_per_trigger,
                         folder, run, trigger)


def _silence_handler(out: BatchLog, state: VersionedState) -> Writer:
    """``foreachBatch`` handler for silences over sensor lines ``seq, received_at, line``.

    ``state`` holds ``id, seq, clock, told``: each sensor's last reading and whether the silence after it was
    found, and the clock of all lines in a row without an id.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        prior = state.before(batch.sparkSession, batch_id)
        batch = batch.persist()
        try:
            start = prior.where("id IS NULL").agg(F.max("clock")).first()[0]
            latest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
            now = max((x for x in (start, latest) if x is not None), default=0)
            bucket = ordered.seq_bucket("seq", ordered.seq_bucket_width(batch, "seq"))
            readings = sensor_jobs.on_arrival_clock(batch, bucket, start).withColumn("told", F.lit(False))
            with ordered.kept(readings.unionByName(prior.where("id IS NOT NULL"))) as readings:
                found = alerts.silences(readings, bucket, now, sensor_jobs.SILENCE_US).persist()
                out.write(sensor_jobs.silence_rows(found.where("silent AND NOT told")), batch_id)
                last = found.where("last").select("id", "seq", "clock", (F.col("told") | F.col("silent")).alias("told"))
                clock = batch.sparkSession.range(1).select(
                    F.lit(None).cast("string").alias("id"), F.lit(0).cast("bigint").alias("seq"),
                    F.lit(now).cast("bigint").alias("clock"), F.lit(True).alias("told"))
                state.write(last.unionByName(clock), batch_id)
                found.unpersist()
        finally:
            batch.unpersist()

    return handle


def sensor_silence_alert(spark: SparkSession, root: str, *,
                         max_files_per_trigger: int | None = None,
                         folder: str | None = None,
                         run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Sensors without a valid reading for over an hour, on the sensor stream: ``id, last_seq, silent_since, alert_at``.

    A silence is reported once, by the first batch whose lines arrive late enough, though the sensor is still silent.
    """
    prepare(spark)
    run = run or run_folder(spark, "sensor_silence_alert")
    log = BatchLog(f"{run}/out", "id string, last_seq bigint, silent_since timestamp, alert_at timestamp")
    state = VersionedState(f"{run}/state", "id string, seq bigint, clock bigint, told boolean")
    stream = stream_table(spark, root, "sensor_lines", max_files_per_trigger=max_files_per_trigger, folder=folder)
    runner.finish(runner.to_batches(stream, _silence_handler(log, state), f"{run}/checkpoint", trigger=trigger))
    return log.read(spark).drop("batch_id")


def sensor_rise_alert_replay_stream(spark: SparkSession, root: str, *,
                                    max_files_per_trigger: int | None = None,
                                    folder: str | None = None,
                                    run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Rise alerts on the sensor stream with event time as the clock: ``id, fired_ms, message``.

    Each batch goes on from the last temperatures, clocks and pending deadlines that the one before
    it left. The result ends with the deadlines still pending; later input may yet cancel those, so
    they stay in the state and aren't written as fired.
    """
    prepare(spark)
    run = run or run_folder(spark, "sensor_rise_alert_replay_stream")
    readings = sensor_jobs.on_event_clock(_sensor_stream(spark, root, max_files_per_trigger, folder))
    log = BatchLog(f"{run}/out", "id string, fired bigint")
    state = VersionedState(f"{run}/state", "id string, last double, clock bigint, due bigint")
    handler = batch_state.rise_alert_handler(log, state, sensor_jobs.RISE_INTERVAL_MS)
    runner.finish(runner.to_batches(readings, handler, f"{run}/checkpoint", trigger=trigger))
    pending = state.last(spark).filter("due IS NOT NULL").select("id", F.col("due").alias("fired"))
    return sensor_jobs.rise_rows(log.read(spark).select("id", "fired").unionByName(pending))


def _timer_job(spark: SparkSession, root: str, job: str, processor, schema: str,
               linger_s: float) -> DataFrame:
    prepare(spark)
    run = run_folder(spark, job)
    readings = _sensor_stream(spark, root, None, None).select("id", "seq", "temperature")
    alerts_ = stateful.keyed_process(readings, ["id"], ["seq"], processor, schema)
    query = runner.to_files(alerts_, f"{run}/out", f"{run}/checkpoint",
                            trigger={"processingTime": "5 seconds"})
    runner.run_for(query, linger_s)
    return spark.read.schema(schema).parquet(f"{run}/out")


def streaming_rise_alert(spark: SparkSession, root: str) -> DataFrame:
    """Rise alerts on the live sensor stream with 5 s processing-time timers."""
    return _timer_job(spark, root, "streaming_rise_alert", RiseAlert(), RISE_OUTPUT_SCHEMA, 7.0)


def keyed_timer_process(spark: SparkSession, root: str) -> DataFrame:
    """A caller-defined timer processor on the sensor stream: sensors quiet for 5 s after a
    reading are reported when their timer expires."""
    return _timer_job(spark, root, "keyed_timer_process", QuietSensor(), QUIET_OUTPUT_SCHEMA, 7.0)


def _visit_windows(run: str, delay_us: int = visit_jobs.BOUNDED_DELAY_US, late: BatchLog | None = None,
                   marker: Column | None = None) -> SlidingMaxima:
    return SlidingMaxima(run, size_us=visit_jobs.WINDOW_US, slide_us=visit_jobs.SLIDE_US, delay_us=delay_us, late=late, marker=marker)


def _run_visits(spark: SparkSession, root: str, handler, run: str, max_files_per_trigger: int | None,
                folder: str | None, trigger: dict | None) -> None:
    visits = lines.visit_rows(stream_table(spark, root, "visit_lines", folder=folder,
                                           max_files_per_trigger=max_files_per_trigger))
    runner.finish(runner.to_batches(visits, handler, f"{run}/checkpoint", trigger=trigger))


def streaming_sliding_visit_max(spark: SparkSession, root: str, *,
                                max_files_per_trigger: int | None = None,
                                folder: str | None = None,
                                run: str | None = None, trigger: dict | None = None,
                                flush: bool = True) -> DataFrame:
    """Sliding visit maximum on the visit stream, each window emitted when the 1 s watermark passes its end.

    The windows still open at the end of the input end the result; they stay open for later
    input, and with ``flush=False`` they are left out.
    """
    prepare(spark)
    run = run or run_folder(spark, "streaming_sliding_visit_max")
    windows = _visit_windows(run)
    _run_visits(spark, root, windows, run, max_files_per_trigger, folder, trigger)
    return windows.read(spark, flush)


def streaming_marker_visit_max(spark: SparkSession, root: str, *,
                               max_files_per_trigger: int | None = None,
                               folder: str | None = None,
                               run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Sliding visit maximum on the visit stream where only visitor ``1`` advances the watermark, to its time minus 60 s."""
    prepare(spark)
    run = run or run_folder(spark, "streaming_marker_visit_max")
    windows = _visit_windows(run, visit_jobs.PERIODIC_DELAY_US, marker=F.col("id") == visit_jobs.MARKER_ID)
    _run_visits(spark, root, windows, run, max_files_per_trigger, folder, trigger)
    return windows.read(spark)


def late_visit_side_stream(spark: SparkSession, root: str, *,
                           max_files_per_trigger: int | None = None,
                           folder: str | None = None,
                           run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The (row, window) pairs that the sliding maximum on the visit stream leaves out as late.

    The stream writes them to a side table, ``late`` in the run's folder, and the maxima of the
    same run to ``windows``, which :func:`visit_maxima` reads. Every pair is in one of the two.
    """
    prepare(spark)
    run = run or run_folder(spark, "late_visit_side_stream")
    late = BatchLog(f"{run}/late", "seq bigint, id string, count int, event_time timestamp, "
                                   "watermark timestamp, window_start timestamp")
    _run_visits(spark, root, _visit_windows(run, late=late), run, max_files_per_trigger, folder, trigger)
    return late.read(spark).drop("batch_id")


def visit_maxima(spark: SparkSession, run: str) -> DataFrame:
    """The window maxima so far of a run of :func:`late_visit_side_stream`."""
    return _visit_windows(run).read(spark)


def streaming_visit_count_windows(spark: SparkSession, root: str, *,
                                  max_files_per_trigger: int | None = None,
                                  folder: str | None = None,
                                  run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The count sum of each full run of four visits per visitor, on the visit stream: ``id, win, count_sum, last_seq``.

    A window is emitted once, when its fourth visit arrives, in whichever batch that is.
    """
    prepare(spark)
    run = run or run_folder(spark, "streaming_visit_count_windows")
    log = BatchLog(f"{run}/out", "id string, win bigint, count_sum bigint, last_seq bigint")
    state = VersionedState(f"{run}/state", "id string, done bigint, waiting array<struct<seq:bigint,count:int>>")
    _run_visits(spark, root, batch_state.count_windows_handler(log, state, 4), run, max_files_per_trigger, folder, trigger)
    return log.read(spark).drop("batch_id")


def _student_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None,
                    folder: str | None) -> DataFrame:
    return (stream_table(spark, root, "student_changes",
                         max_files_per_trigger=max_files_per_trigger, folder=folder)
            .filter(F.col("id").isNotNull()))


def _latest_stream(changes: DataFrame) -> DataFrame:
    """Per id, the highest-seq change so far, kept in streaming aggregation state."""
    latest = F.max_by(F.struct(*[F.col(f) for f in FIELDS]), F.col("seq"))
    return (changes.groupBy("id").agg(latest.alias("__l"), F.max("seq").alias("seq"))
            .select("seq", *[F.col(f"__l.{f}").alias(f) for f in FIELDS]))


def _upsert_to_log(spark: SparkSession, job: str, updates: DataFrame, shape, run: str | None,
                   trigger: dict | None, writer: Writer | None = None) -> BatchLog:
    run = run or run_folder(spark, job)
    log = BatchLog(f"{run}/store")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(shape(batch), batch_id)
        _send(log, spark, writer, batch_id)

    runner.finish(runner.to_batches(updates, upsert, f"{run}/checkpoint", output_mode="update", trigger=trigger))
    return log


def streaming_kv_upsert(spark: SparkSession, root: str, *,
                        max_files_per_trigger: int | None = None,
                        folder: str | None = None,
                        run: str | None = None, trigger: dict | None = None,
                        writer: Writer | None = None) -> DataFrame:
    """Keeps hash ``student`` current from the change stream; the highest seq per id wins."""
    prepare(spark)
    updates = _latest_stream(_student_stream(spark, root, max_files_per_trigger, folder))

    log = _upsert_to_log(spark, "streaming_kv_upsert", updates, lambda b: student_jobs.kv_rows(b, "seq"), run, trigger, writer)
    return log.latest(spark, ["hash", "field"], order="seq").drop("seq")


def streaming_index_upsert(spark: SparkSession, root: str, *,
                           max_files_per_trigger: int | None = None,
                           folder: str | None = None,
                           run: str | None = None, trigger: dict | None = None,
                           writer: Writer | None = None) -> DataFrame:
    """Keeps index ``student_test`` current from the change stream; the highest seq per id wins."""
    prepare(spark)
    updates = _latest_stream(_student_stream(spark, root, max_files_per_trigger, folder))

    log = _upsert_to_log(spark, "streaming_index_upsert", updates, lambda b: student_jobs.index_rows(b, "seq"), run, trigger, writer)
    return log.latest(spark, ["index", "doc_id"], order="seq").drop("seq")


def streaming_student_upsert(spark: SparkSession, root: str, *,
                             max_files_per_trigger: int | None = None,
                             folder: str | None = None,
                             run: str | None = None, trigger: dict | None = None,
                             writer: Writer | None = None) -> DataFrame:
    """Applies the change stream to ``student_table`` with the partial upsert, batch by batch.

    Streaming state keeps, per id, the age of its highest-seq change and the name and gender of
    its lowest-seq change, so late lower seqs never overwrite newer ages. Each batch's updated
    ids go to a batch log (replays overwrite their own batch); the target is the original table
    with the newest update per id applied: existing ids take only the age.
    """
    prepare(spark)
    changes = _student_stream(spark, root, max_files_per_trigger, folder)
    updates = changes.groupBy("id").agg(
        F.max_by("age", "seq").alias("age"), F.min_by("name", "seq").alias("name"),
        F.min_by("gender", "seq").alias("gender"), F.max("seq").alias("seq"))
    log = _upsert_to_log(spark, "streaming_student_upsert", updates, lambda b: b, run, trigger, writer)
    return _students_after(spark, root, log.latest(spark, ["id"], order="seq"))


def _students_after(spark: SparkSession, root: str, newest: DataFrame) -> DataFrame:
    """``student_table`` after changes: those it has take the ``age``, others are inserted with all fields."""
    newest = newest.withColumn("__changed", F.lit(True))
    target = read_table(spark, root, "student_table").withColumn("__present", F.lit(True))
    j = target.alias("t").join(newest.alias("c"), "id", "full_outer")
    present = F.col("t.__present").isNotNull()
    return j.select(
        "id",
        F.when(present, F.col("t.name")).otherwise(F.col("c.name")).alias("name"),
        F.when(F.col("c.__changed").isNotNull(), F.col("c.age")).otherwise(F.col("t.age"))
        .alias("age"),
        F.when(present, F.col("t.gender")).otherwise(F.col("c.gender")).alias("gender"))


def student_store_drift(spark: SparkSession, root: str, *,
                        max_files_per_trigger: int | None = None,
                        folder: str | None = None,
                        run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Students on whom a table and a search index disagree that one change stream keeps current.

    Each batch goes to three targets in the run's folder: ``table`` takes new students whole and then only their
    age, the hash ``hash`` and the index ``index`` take the last change whole. Returned are the students that the index lacks or holds
    with other values: ``id, in_index`` and the fields in both.
    """
    prepare(spark)
    run = run or run_folder(spark, "student_store_drift")
    changes = _student_stream(spark, root, max_files_per_trigger, folder)
    order = F.col("seq")
    updates = changes.groupBy("id").agg(
        F.max_by(F.struct(*FIELDS[1:]), order).alias("last"), F.max_by("age", order).alias("age"),
        F.min_by("name", order).alias("name"), F.min_by("gender", order).alias("gender"), F.max("seq").alias("seq"))
    changed, table, hashes, index = (BatchLog(f"{run}/{name}") for name in ("changed", "table", "hash", "index"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        changed.write(batch, batch_id)  # the streaming state is read once, for all three
        batch = changed.read(spark, [batch_id]).drop("batch_id")
        last = batch.select("seq", "id", "last.*")
        table.write(batch.drop("last"), batch_id)
        hashes.write(student_jobs.kv_rows(last, "seq"), batch_id)
        index.write(student_jobs.index_rows(last, "seq"), batch_id)

    runner.finish(runner.to_batches(updates, keep, f"{run}/checkpoint", output_mode="update", trigger=trigger))
    students = _students_after(spark, root, table.latest(spark, ["id"], order="seq")).alias("t")
    found = index.latest(spark, ["index", "doc_id"], order="seq").select(
        F.from_json("doc", student_jobs.STUDENT_JSON_SCHEMA).alias("d")).select("d.*").alias("i")
    same = F.lit(True)
    for field in FIELDS:
        same = same & F.col(f"t.{field}").eqNullSafe(F.col(f"i.{field}"))
    return students.join(found, F.col("t.id") == F.col("i.id"), "left").filter(~same).select(
        "t.id", F.col("i.id").isNotNull().alias("in_index"),
        *[F.col(f"{side}.{field}").alias(f"{name}_{field}") for side, name in (("t", "table"), ("i", "index")) for field in FIELDS[1:]])


def roster_topic_upsert(spark: SparkSession, root: str, *,
                        max_files_per_trigger: int | None = None,
                        folder: str | None = None,
                        run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """``student_table`` kept current from the roster topic: known ids take the age, new ids are inserted.

    The stream sorts messages into ``roster/usable=true`` and, for those without an id or an age,
    the quarantine ``roster/usable=false`` with the payload. The table is then merged from the
    usable ones, first to last by offset, and written to ``student_table`` in the run's folder. A
    message delivered again changes nothing, as its place among the others is the same.
    """
    prepare(spark)
    run = run or run_folder(spark, "roster_topic_upsert")
    msgs = (stream_table(spark, root, "topic_messages", max_files_per_trigger=max_files_per_trigger, folder=folder)
            .filter((F.col("topic") == topic_jobs.ROSTER) & F.col("value").isNotNull()))
    usable = F.col("valid") & F.col("id").isNotNull() & F.col("age").isNotNull()
    sorted_ = topic_jobs.roster_records(msgs, keep=("value",)).withColumn("usable", usable)
    schema = sorted_.schema
    runner.finish(runner.to_files(sorted_.withColumn("value", F.when(~F.col("usable"), F.col("value"))),
                                  f"{run}/roster", f"{run}/checkpoint", trigger=trigger, partition_by=["usable"]))
    changes = (spark.read.schema(schema).parquet(f"{run}/roster").filter("usable")
               .select("id", "name", "age", "gender", F.struct("offset", "partition").alias("place")))
    merged = records.partial_upsert(read_table(spark, root, "student_table"), changes, key="id", order="place",
                                    update=["age"], insert_only=["name", "gender"])
    merged.write.mode("overwrite").parquet(f"{run}/student_table")
    return spark.read.parquet(f"{run}/student_table")


def _run_topic(spark: SparkSession, root: str, topic: str | None, run: str, handle: Writer, max_files_per_trigger: int | None,
               folder: str | None, trigger: dict | None) -> VersionedState:
    """Give each message of a topic, or of all, to ``handle`` once; returns the ranges of offsets received."""
    messages = stream_table(spark, root, "topic_messages", folder=folder, max_files_per_trigger=max_files_per_trigger)
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    ranges = VersionedState(f"{run}/received", topics.RANGES)
    runner.finish(runner.to_batches(messages, batch_state.once_handler(ranges, handle), f"{run}/checkpoint", trigger=trigger))
    return ranges


def topic_delivery_audit(spark: SparkSession, root: str, *, max_files_per_trigger: int | None = None,
                         folder: str | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Unbroken ranges of offsets received per partition: ``topic, partition, first_offset, last_offset, messages, deliveries``.

    Offsets between two ranges never arrived; more deliveries than messages are repeated ones.
    """
    prepare(spark)
    run = run or run_folder(spark, "topic_delivery_audit")
    ranges = _run_topic(spark, root, None, run, lambda batch, batch_id: None, max_files_per_trigger, folder, trigger)
    return ranges.last(spark).select("topic", "partition", "first_offset", "last_offset",
                                     (F.col("last_offset") - F.col("first_offset") + 1).alias("messages"), "deliveries")


def topic_append_once(spark: SparkSession, root: str, *, max_files_per_trigger: int | None = None, folder: str | None = None,
                      run: str | None = None, trigger: dict | None = None, writer: Writer | None = None) -> DataFrame:
    """Ledger payloads delivered to a table once each, with an insert time: ``value, insert_time``.

    Each micro-batch is published as one batch of the target. ``writer`` gets the same rows with their ``partition``
    and ``offset``: a :class:`~keyflow.sinks.relational.TransactionalAppendWriter` appends them to a
    database table in one transaction.
    """
    prepare(spark)
    run = run or run_folder(spark, "topic_append_once")
    log = BatchLog(f"{run}/table", "partition int, offset bigint, value string, insert_time timestamp")

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = topics.decoded(batch.filter(F.col("value").isNotNull()))
        log.write(rows.select("partition", "offset", "value", F.current_timestamp().alias("insert_time")), batch_id)
        _send(log, spark, writer, batch_id)

    _run_topic(spark, root, topic_jobs.LEDGER, run, append, max_files_per_trigger, folder, trigger)
    return log.read(spark).select("value", "insert_time")


def topic_json_relay(spark: SparkSession, root: str, *, max_files_per_trigger: int | None = None, folder: str | None = None,
                     target_topic: str = "roster_json_relay", run: str | None = None,
                     trigger: dict | None = None, writer: Writer | None = None) -> DataFrame:
    """Roster messages relayed once each to another topic: ``partition, offset, key, value``.

    The relay keeps the source position with every record; the output topic here is a log of
    topic-shaped batches, each of which appears once. ``writer`` gets the same records.
    """
    check_relay_topics(topic_jobs.ROSTER, target_topic)
    prepare(spark)
    run = run or run_folder(spark, "topic_json_relay")
    log = BatchLog(f"{run}/{target_topic}", "partition int, offset bigint, key string, value string, topic string")

    def relay(batch: DataFrame, batch_id: int) -> None:
        rows = topics.decoded(batch.filter(F.col("value").isNotNull()), key=True)
        log.write(rows.select("partition", "offset", "key", "value", F.lit(target_topic).alias("topic")), batch_id)
        _send(log, spark, writer, batch_id)

    _run_topic(spark, root, topic_jobs.ROSTER, run, relay, max_files_per_trigger, folder, trigger)
    return log.read(spark).select("partition", "offset", "key", "value")


def topic_token_pairs(spark: SparkSession, root: str, *, max_files_per_trigger: int | None = None, folder: str | None = None,
                      run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """``(word, 1)`` per token of the chatter stream, as the keep-first rolling reduce emits."""
    prepare(spark)
    run = run or run_folder(spark, "topic_token_pairs")
    log = BatchLog(f"{run}/out", "partition int, offset bigint, pos int, word string, n int")

    def pairs(batch: DataFrame, batch_id: int) -> None:
        log.write(topic_jobs.token_pairs(batch), batch_id)

    _run_topic(spark, root, topic_jobs.CHATTER, run, pairs, max_files_per_trigger, folder, trigger)
    return log.read(spark).drop("batch_id")


def topic_running_word_count(spark: SparkSession, root: str, *, max_files_per_trigger: int | None = None,
                             folder: str | None = None, run: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Running count per word of the chatter stream: ``partition, offset, pos, word, n``.

    Counts go on from batch to batch and, within one, by partition, offset and place.
    """
    prepare(spark)
    run = run or run_folder(spark, "topic_running_word_count")
    columns = ("partition", "offset", "pos", "word", "n")
    log = BatchLog(f"{run}/out", "partition int, offset bigint, pos int, word string, n bigint")
    counts = batch_state.running_count_handler(
        log, AddedTotals(f"{run}/state", "word string, total bigint", "word"), key="word", order=columns[:3],
        bucket_of=topic_jobs.offset_bucket, select=columns)
    _run_topic(spark, root, topic_jobs.CHATTER, run, lambda batch, batch_id: counts(
        topic_jobs.chatter_tokens(batch).withColumnRenamed("token", "word"), batch_id), max_files_per_trigger, folder, trigger)
    return log.read(spark).select(*columns)
