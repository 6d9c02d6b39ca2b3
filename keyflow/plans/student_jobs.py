"""Jobs over ``student_changes`` (seq, id, name, age, gender) and ``student_table``.

Rows sharing a ``seq`` are producer retries of one change and identical; changes apply in ``seq``
order, which is not file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import render
from keyflow.operators import ordered, records
from keyflow.session import prepare
from keyflow.sources.tables import read_table

FIELDS = render.STUDENT_FIELDS
KV_HASH = "student"
SEARCH_INDEX = "student_test"
PRINT_LABEL = "student: "
STUDENT_JSON_SCHEMA = "id string, name string, age int, gender string"


def _changes(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "student_changes")


def student_change_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per seq: producer retries collapsed."""
    return records.dedup_by(_changes(spark, root), ["seq"])


def drop_null_records(spark: SparkSession, root: str) -> DataFrame:
    """Every change except empty records (id, name, age and gender all null)."""
    return records.drop_null_records(_changes(spark, root), FIELDS)


def gender_route(spark: SparkSession, root: str) -> DataFrame:
    """Every change tagged ``男生`` (gender exactly ``M``) or ``女生`` (everything else)."""
    return records.route_by_tag(_changes(spark, root), records.gender_tag())


def gender_running_age(spark: SparkSession, root: str) -> DataFrame:
    """Running sum of non-null ages per gender (null is its own group), one row per seq."""
    changes = records.dedup_by(_changes(spark, root), ["seq"])
    bucket = ordered.seq_bucket("seq", ordered.seq_bucket_width(changes, "seq"))
    summed = ordered.running(changes, ["gender"], ["seq"], bucket, how="sum",
                             value=F.col("age").cast("bigint"), out="age_sum")
    return summed.select("seq", "gender", "age_sum")


def student_partial_upsert(spark: SparkSession, root: str) -> DataFrame:
    """``student_table`` after the changes: existing ids update only age, new ids insert whole."""
    target = read_table(spark, root, "student_table")
    changes = _changes(spark, root).filter(F.col("id").isNotNull())
    return records.partial_upsert(target, changes, key="id", order="seq",
                                  update=["age"], insert_only=["name", "gender"])


def student_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each student's record: ``id, version, name, age, gender, from_seq, to_seq``.

    A version lasts over successive changes with the same values; the current one has no ``to_seq``.
    """
    changes = records.dedup_by(_changes(spark, root).where("id IS NOT NULL"), ["seq"]).withColumn(
        "record", F.struct("name", "age", "gender"))
    width = ordered.seq_bucket_width(changes, "seq")
    bucket = ordered.seq_bucket("seq", width)
    seen = ordered.previous(changes, ["id"], ["seq"], bucket, value="record", out="before", has_out="known")
    opened = seen.where(~F.col("known") | ~F.col("before").eqNullSafe(F.col("record"))).select(
        *FIELDS, "seq", (-F.col("seq")).alias("back")).checkpoint()
    numbered = ordered.ordinal(opened, ["id"], ["seq"], bucket, out="version")
    # Read backwards, the version before is the next one.
    until = ordered.previous(numbered, ["id"], ["back"], ordered.seq_bucket("back", width), value="seq", out="to_seq")
    return until.select("id", "version", "name", "age", "gender", F.col("seq").alias("from_seq"), "to_seq")


def latest_students(changes: DataFrame) -> DataFrame:
    """The highest-seq change per non-null id."""
    return records.latest_per_key(changes.filter(F.col("id").isNotNull()), "id", "seq", FIELDS)


def kv_rows(latest: DataFrame, *keep: str) -> DataFrame:
    """Key-value rows ``hash, field, value`` with value ``Student(id,name,age,gender)``."""
    return latest.select(F.lit(KV_HASH).alias("hash"), F.col("id").alias("field"),
                         render.student_text().alias("value"), *keep)


def index_rows(latest: DataFrame, *keep: str) -> DataFrame:
    """Search documents ``index, doc_id, doc`` with the four fields as JSON (nulls as null)."""
    return latest.select(F.lit(SEARCH_INDEX).alias("index"), F.col("id").alias("doc_id"),
                         render.json_object(FIELDS).alias("doc"), *keep)


def student_kv_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The key-value hash ``student`` after all changes: the last change per id wins."""
    return kv_rows(latest_students(_changes(spark, root)))


def student_index_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The search index ``student_test`` after all changes: the last change per id wins."""
    return index_rows(latest_students(_changes(spark, root)))


def student_json_publish(spark: SparkSession, root: str) -> DataFrame:
    """One unkeyed JSON message per change: ``seq, value``."""
    changes = records.dedup_by(_changes(spark, root), ["seq"])
    return changes.select("seq", render.json_object(FIELDS).alias("value"))


def student_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each change encoded as JSON and decoded back: ``seq, json, id, name, age, gender``."""
    encoded = student_json_publish(spark, root).withColumnRenamed("value", "json")
    decoded = F.from_json("json", STUDENT_JSON_SCHEMA)
    return encoded.select("seq", "json", decoded.alias("__d")).select(
        "seq", "json", *[F.col(f"__d.{f}").alias(f) for f in FIELDS])


def student_list_print(spark: SparkSession, root: str) -> DataFrame:
    """Every change rendered as a print line ``student: > Student(...)``, in seq order."""
    rendered = render.labelled(PRINT_LABEL, render.student_text())
    return _changes(spark, root).select("seq", rendered.alias("rendered"))


# DuckDB statements over the same tables that state the results above.
_DEDUP = "SELECT DISTINCT seq, id, name, age, gender FROM student_changes"
_NULLS = "coalesce({}::VARCHAR, 'null')"

STUDENT_CHANGE_DEDUP_SQL = _DEDUP

DROP_NULL_RECORDS_SQL = """
SELECT * FROM student_changes
WHERE NOT (id IS NULL AND name IS NULL AND age IS NULL AND gender IS NULL)
"""

GENDER_ROUTE_SQL = """
SELECT *, CASE WHEN gender IS NOT DISTINCT FROM 'M' THEN '男生' ELSE '女生' END AS tag
FROM student_changes
"""

GENDER_RUNNING_AGE_SQL = f"""
SELECT seq, gender, coalesce(sum(age) OVER (PARTITION BY gender ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS age_sum
FROM ({_DEDUP})
"""

STUDENT_PARTIAL_UPSERT_SQL = """
WITH c AS (SELECT id, arg_max_null(age, seq) AS age, arg_min_null(name, seq) AS name,
                  arg_min_null(gender, seq) AS gender
           FROM student_changes WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(t.id, c.id) AS id,
       CASE WHEN t.id IS NOT NULL THEN t.name ELSE c.name END AS name,
       CASE WHEN c.id IS NOT NULL THEN c.age ELSE t.age END AS age,
       CASE WHEN t.id IS NOT NULL THEN t.gender ELSE c.gender END AS gender
FROM student_table t FULL OUTER JOIN c ON t.id = c.id
"""

_LATEST = """
WITH l AS (SELECT id, arg_max(name, seq) AS name, arg_max(age, seq) AS age,
                  arg_max(gender, seq) AS gender
           FROM (SELECT *, max(seq) OVER (PARTITION BY id) AS top FROM student_changes
                 WHERE id IS NOT NULL) WHERE seq = top GROUP BY id)
"""

STUDENT_KV_UPSERT_SQL = _LATEST + f"""
SELECT 'student' AS hash, id AS field,
       'Student(' || {_NULLS.format('id')} || ',' || {_NULLS.format('name')} || ','
       || {_NULLS.format('age')} || ',' || {_NULLS.format('gender')} || ')' AS value FROM l
"""

STUDENT_LIST_PRINT_SQL = f"""
SELECT seq, 'student: > Student(' || {_NULLS.format('id')} || ',' || {_NULLS.format('name')} || ','
       || {_NULLS.format('age')} || ',' || {_NULLS.format('gender')} || ')' AS rendered
FROM student_changes
"""

_JSON = "json_object('id', id, 'name', name, 'age', age, 'gender', gender)::VARCHAR"

STUDENT_INDEX_UPSERT_SQL = _LATEST + f"""
SELECT 'student_test' AS index, id AS doc_id, {_JSON} AS doc FROM l
"""

STUDENT_JSON_PUBLISH_SQL = f"SELECT seq, {_JSON} AS value FROM ({_DEDUP})"

STUDENT_JSON_ROUND_TRIP_SQL = f"SELECT seq, {_JSON} AS json, id, name, age, gender FROM ({_DEDUP})"

STUDENT_HISTORY_SQL = """
WITH changes AS (SELECT DISTINCT seq, id, name, age, gender FROM student_changes WHERE id IS NOT NULL),
opened AS (SELECT * FROM changes WINDOW w AS (PARTITION BY id ORDER BY seq)
           QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
                OR age IS DISTINCT FROM lag(age) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w)
SELECT id, row_number() OVER w AS version, name, age, gender, seq AS from_seq, lead(seq) OVER w AS to_seq
FROM opened WINDOW w AS (PARTITION BY id ORDER BY seq)
"""
