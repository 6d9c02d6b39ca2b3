"""Replay-safe writers with in-process stand-ins, the associative fold, and plan shapes."""

import json
import os
import sqlite3
import tempfile

import pytest
from pyspark.sql import functions as F

from keyflow.operators import ordered, user_functions
from keyflow.plans import sensor_jobs, stream_jobs, student_jobs, text_jobs, topic_jobs, visit_jobs
from keyflow.sinks.relational import TransactionalAppendWriter
from keyflow.sinks.stores import KeyValueWriter, SearchIndexWriter, VersionedHashes, VersionedIndex


class FileHashClient:
    """A stand-in key-value client that appends each set field to a JSON-lines file."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        with open(self.path, "a", encoding="utf-8") as f:
            for k, v in mapping.items():
                f.write(json.dumps([name, k, v]) + "\n")


class FileIndexClient:
    """A stand-in search client that appends indexed documents to a JSON-lines file."""

    def __init__(self, path):
        self.path = path

    def bulk_index(self, index, docs):
        with open(self.path, "a", encoding="utf-8") as f:
            for doc_id, doc in docs:
                f.write(json.dumps([index, doc_id, doc]) + "\n")


def _final(path):
    state = {}
    with open(path, encoding="utf-8") as f:
        for line in f:
            a, b, c = json.loads(line)
            state[(a, b)] = c
    return state


def test_key_value_and_index_writers_are_idempotent(spark, root):
    folder = tempfile.mkdtemp(prefix="kf-stores-")
    kv_path, ix_path = os.path.join(folder, "kv.jsonl"), os.path.join(folder, "ix.jsonl")
    kv = student_jobs.student_kv_upsert(spark, root)
    ix = student_jobs.student_index_upsert(spark, root)
    kv_writer = KeyValueWriter(lambda: FileHashClient(kv_path))
    ix_writer = SearchIndexWriter(lambda: FileIndexClient(ix_path))
    for _ in range(2):  # the second call replays the batch
        kv_writer(kv, 0)
        ix_writer(ix, 0)
    want_kv = {(r.hash, r.field): r.value for r in kv.collect()}
    want_ix = {(r["index"], r["doc_id"]): r["doc"] for r in ix.collect()}
    assert _final(kv_path) == want_kv
    assert _final(ix_path) == want_ix


def test_relational_append_is_once_per_batch(spark, root):
    db = os.path.join(tempfile.mkdtemp(prefix="kf-db-"), "target.db")

    def connect():
        return sqlite3.connect(db, timeout=30)

    with connect() as c:
        c.execute("CREATE TABLE ledger_rows (value TEXT, insert_time TEXT)")
        c.execute('CREATE TABLE ledger_rows_staging (query_id TEXT, batch_id INTEGER, attempt TEXT, "partition" INTEGER, '
                  '"offset" INTEGER, value TEXT)')
        c.execute("CREATE TABLE keyflow_batches (query_id TEXT, batch_id INTEGER, "
                  "PRIMARY KEY (query_id, batch_id))")
    msgs = (topic_jobs.topic_replay_dedup(spark, root)
            .filter((F.col("topic") == "ledger_in") & F.col("value").isNotNull())
            .select('partition', 'offset', F.col("value").cast("string").alias("value")))
    raw = (spark.read.parquet(os.path.join(root, "topic_messages.parquet"))
           .filter((F.col("topic") == "ledger_in") & F.col("value").isNotNull())
           .select('partition', 'offset', F.col("value").cast("string").alias("value")))
    writer = TransactionalAppendWriter(connect, "ledger_rows", ["value"], ["partition", "offset"],
                                       insert_time_column="insert_time")
    writer(raw, 0)   # replayed deliveries inside the batch are removed by position
    writer(raw, 0)   # a replayed batch is skipped
    with connect() as c:
        n = c.execute("SELECT count(*) FROM ledger_rows").fetchone()[0]
        nulls = c.execute("SELECT count(*) FROM ledger_rows WHERE insert_time IS NULL").fetchone()
    assert n == msgs.count()
    assert nulls[0] == 0


def test_associative_fold_over_buckets_equals_single_fold(spark):
    rows = [(i, "hot" if i % 4 else "cold", (i * 37) % 11) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v int")

    def add(acc, row):
        return {"k": row["k"], "seq": row["seq"], "v": acc["v"] + row["v"]}

    schema = "k string, seq bigint, v int"
    one = user_functions.reduce_by_key(df, ["k"], ["seq"], add, schema)
    many = user_functions.reduce_by_key(df, ["k"], ["seq"], add, schema,
                                        bucket=ordered.seq_bucket("seq", 13))
    want = {"hot": sum(v for _, k, v in rows if k == "hot"),
            "cold": sum(v for _, k, v in rows if k == "cold")}
    assert {r.k: r.v for r in one.collect()} == want
    assert {r.k: r.v for r in many.collect()} == want


BUILT_IN = [text_jobs.word_count, text_jobs.running_word_count, text_jobs.word_count_windows,
            sensor_jobs.keyed_sequence, sensor_jobs.sensor_jump_alert,
            sensor_jobs.sensor_last_state, visit_jobs.sliding_visit_max,
            visit_jobs.visit_count_windows, student_jobs.gender_running_age,
            student_jobs.student_partial_upsert, topic_jobs.roster_json_decode,
            topic_jobs.topic_running_word_count]


@pytest.mark.parametrize("job", BUILT_IN, ids=[j.__name__ for j in BUILT_IN])
def test_built_in_jobs_stay_in_the_jvm(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("PythonUDF", "MapInPandas", "MapInArrow", "ArrowEvalPython",
                        "FlatMapGroupsInPandas", "BatchEvalPython"):
        assert python_node not in plan


def test_running_scans_read_the_input_once_per_shuffle(spark, root):
    plan = text_jobs.running_word_count(spark, root)._jdf.queryExecution() \
        .executedPlan().toString()
    # The input is shuffled for the window; bucket totals travel as a partial aggregate.
    assert "partial_count" in plan


def test_relational_upsert_applies_student_changes(spark, root):
    from keyflow.sinks.relational import TransactionalUpsertWriter
    db = os.path.join(tempfile.mkdtemp(prefix="kf-db-"), "students.db")

    def connect():
        return sqlite3.connect(db, timeout=30)

    table = spark.read.parquet(os.path.join(root, "student_table.parquet")).collect()
    with connect() as c:
        c.execute("CREATE TABLE student (id TEXT PRIMARY KEY, name TEXT, age INTEGER, "
                  "gender TEXT)")
        c.executemany("INSERT INTO student VALUES (?, ?, ?, ?)", [tuple(r) for r in table])
        c.execute("CREATE TABLE student_staging (query_id TEXT, batch_id INTEGER, attempt TEXT, id TEXT, name TEXT, "
                  "age INTEGER, gender TEXT)")
        c.execute("CREATE TABLE keyflow_batches (query_id TEXT, batch_id INTEGER, "
                  "PRIMARY KEY (query_id, batch_id))")
    changes = spark.read.parquet(os.path.join(root, "student_changes.parquet")) \
        .filter(F.col("id").isNotNull())
    per_id = changes.groupBy("id").agg(F.max_by("age", "seq").alias("age"),
                                       F.min_by("name", "seq").alias("name"),
                                       F.min_by("gender", "seq").alias("gender"))
    writer = TransactionalUpsertWriter(connect, "student", "id", ["name", "age", "gender"],
                                       ["age"])
    writer(per_id, 0)
    writer(per_id, 0)  # a replayed batch is skipped
    with connect() as c:
        got = sorted(c.execute("SELECT id, name, age, gender FROM student").fetchall(),
                     key=lambda r: r[0])
    want = sorted((tuple(r) for r in student_jobs.student_partial_upsert(spark, root).collect()),
                  key=lambda r: r[0])
    assert got == want


def test_side_outputs_are_written_in_one_pass(spark, root):
    from keyflow.session import run_folder
    folder = run_folder(spark, "side-outputs")
    visit_jobs.write_sliding_visit_max(spark, root, f"{folder}/windows", f"{folder}/late")
    assert spark.read.parquet(f"{folder}/windows").count() == \
        visit_jobs.sliding_visit_max(spark, root).count()
    assert spark.read.parquet(f"{folder}/late").count() == \
        visit_jobs.late_visit_rows(spark, root).count()
    sensor_jobs.write_parsed_sensor_lines(spark, root, f"{folder}/sensors")
    readings = spark.read.parquet(f"{folder}/sensors/kind=readings")
    rejected = spark.read.parquet(f"{folder}/sensors/kind=quarantine")
    assert readings.count() == sensor_jobs.parse_sensor_lines(spark, root).count()
    assert rejected.count() == sensor_jobs.sensor_line_quarantine(spark, root).count()


def test_what_a_failed_attempt_staged_is_never_published(spark):
    db = os.path.join(tempfile.mkdtemp(prefix="kf-db-"), "target.db")

    def connect():
        return sqlite3.connect(db, timeout=30)

    with connect() as c:
        c.execute("CREATE TABLE target (value TEXT)")
        c.execute("CREATE TABLE target_staging (query_id TEXT, batch_id INTEGER, attempt TEXT, place INTEGER, value TEXT)")
        c.execute("CREATE TABLE keyflow_batches (query_id TEXT, batch_id INTEGER, PRIMARY KEY (query_id, batch_id))")
    rows = lambda *values: spark.createDataFrame(list(enumerate(values)), "place int, value string").coalesce(1)
    first, second = (TransactionalAppendWriter(connect, "target", ["value"], ["place"], query_id=name) for name in "ab")
    with pytest.raises(Exception):
        first(rows("lost", "lost too", None).withColumn("value", F.coalesce("value", F.raise_error(F.lit("stopped")))), 0)
    first._stage(rows("left behind"), 0, "an earlier attempt")
    first(rows("a0"), 0)
    first(rows("a0"), 0)
    second(rows("b0"), 0)  # another query's batch of the same number
    with connect() as c:
        assert sorted(c.execute("SELECT value FROM target").fetchall()) == [("a0",), ("b0",)]
        assert c.execute("SELECT count(*) FROM target_staging").fetchone() == (0,)


class VersionedStore:
    """A stand-in for both stores: a SQLite file that compares versions as their servers do."""

    def __init__(self, path):
        self.con = sqlite3.connect(path, timeout=60)
        self.con.execute("CREATE TABLE IF NOT EXISTS kept (target, key, value, version, PRIMARY KEY (target, key))")

    def _put(self, target, key, value, version):
        return self.con.execute(
            "INSERT INTO kept VALUES (?, ?, ?, ?) ON CONFLICT DO UPDATE SET value = excluded.value, "
            "version = excluded.version WHERE excluded.version >= version", (target, key, value, version)).rowcount

    def eval(self, script, n_keys, name, versions, *args):
        assert (script, n_keys, versions) == (VersionedHashes.SET_NEWER, 2, f"{name}:version")
        for i in range(0, len(args), 3):
            self._put(name, *args[i:i + 3])

    def bulk(self, operations):
        items = []
        for action, doc in zip(operations[::2], operations[1::2]):
            to = action["index"]
            assert to["version_type"] == "external_gte"
            if doc.get("broken"):
                items.append({"index": {"status": 400, "error": "broken"}})
            else:
                put = self._put(to["_index"], to["_id"], json.dumps(doc), to["version"])
                items.append({"index": {"status": 200 if put else 409}})
        return {"items": items}

    def close(self):
        self.con.commit()
        self.con.close()


def _kept(path):
    con = sqlite3.connect(path)
    rows = {(t, k): (value, version) for t, k, value, version in con.execute("SELECT * FROM kept")}
    con.close()
    return rows


def test_late_retries_bring_no_old_record_back(spark, tmp_path):
    path = str(tmp_path / "store.db")
    hashes = KeyValueWriter(lambda: VersionedHashes(VersionedStore(path)), batch_size=2, version="seq")
    index = SearchIndexWriter(lambda: VersionedIndex(VersionedStore(path)), batch_size=2, version="seq")
    batches = [[("a", 1, 1), ("b", 2, 2), ("a", 3, 3)], [("a", 5, 5), ("c", 4, 4)]]

    def write(batch_id):
        rows = spark.createDataFrame(batches[batch_id], "id string, n int, seq bigint")
        hashes(rows.selectExpr("'h' hash", "id field", "string(n) value", "seq"), batch_id)
        index(rows.selectExpr("'i' index", "id doc_id", "to_json(struct(n)) doc", "seq"), batch_id)

    for batch_id in (0, 1, 0, 0):  # the first batch is retried after the second
        write(batch_id)
    newest = {"a": 5, "b": 2, "c": 4}
    assert _kept(path) == {("h", k): (str(n), n) for k, n in newest.items()} | {
        ("i", k): (json.dumps({"n": n}), n) for k, n in newest.items()}


def test_documents_that_an_index_refuses_raise(tmp_path):
    client = VersionedIndex(VersionedStore(str(tmp_path / "store.db")))
    with pytest.raises(RuntimeError, match="1 documents"):
        client.bulk_index_newer("i", [("a", "{}", 1), ("b", '{"broken": true}', 2)])


def test_student_stream_writes_with_versions(spark, root, tmp_path):
    path = str(tmp_path / "store.db")
    writer = KeyValueWriter(lambda: VersionedHashes(VersionedStore(path)), version="seq")
    want = stream_jobs.streaming_kv_upsert(spark, root, writer=writer).collect()
    assert {k: value for k, (value, _) in _kept(path).items()} == {(r.hash, r.field): r.value for r in want}
