"""Jobs over ``topic_messages``: replay removal, token relays, JSON decoding, ingest times.

Topics: ``ledger_in`` (numbered JSON payloads), ``roster_json`` (student records keyed by id)
and ``chatter`` (lines of words).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import json as js
from keyflow.operators import tokens
from keyflow.sources import topics
from keyflow.session import prepare
from keyflow.sources.tables import read_table

CHATTER = "chatter"
LEDGER = "ledger_in"
ROSTER = "roster_json"
RELAY_PREFIX = "new: "
INGEST_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
OFFSETS_PER_BUCKET = 1 << 16


def _messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "topic_messages")


def topic_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per source position (topic, partition, offset), replays removed."""
    return topics.distinct_messages(_messages(spark, root))


def chatter_tokens(messages: DataFrame) -> DataFrame:
    """Non-empty single-space tokens of distinct chatter messages: partition, offset, pos, token."""
    msgs = topics.decoded(topics.distinct_messages(messages, CHATTER, require_value=True))
    toks = tokens.tokens_single_space(msgs, "value", keep=("partition", "offset"))
    return tokens.drop_empty(toks)


def topic_token_pairs(spark: SparkSession, root: str) -> DataFrame:
    """``(word, 1)`` per chatter token, as the keep-first rolling reduce emits."""
    return token_pairs(_messages(spark, root))


def token_pairs(messages: DataFrame) -> DataFrame:
    """``partition, offset, pos, word, n`` with ``n`` 1 for each token of the chatter among ``messages``."""
    pairs = tokens.first_value_pairs(chatter_tokens(messages))
    return pairs.select("partition", "offset", "pos", F.col("token").alias("word"), "n")


def topic_prefix_relay(spark: SparkSession, root: str) -> DataFrame:
    """``new: <token>`` per chatter token, the messages a one-pass relay publishes."""
    relayed = tokens.prefix_tokens(chatter_tokens(_messages(spark, root)), RELAY_PREFIX)
    return relayed.select("partition", "offset", "pos", "value")


def offset_bucket() -> Column:
    """Bucket for messages ordered by partition and offset: the partition and a run of its offsets."""
    return F.struct(F.col("partition").alias("p"),
                    F.floor(F.col("offset") / OFFSETS_PER_BUCKET).cast("bigint").alias("o"))


def topic_running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running count per chatter word in (partition, offset, pos) order: the real count."""
    toks = chatter_tokens(_messages(spark, root))
    counted = tokens.running_word_count(toks, ("partition", "offset", "pos"), offset_bucket())
    return counted.select("partition", "offset", "pos", F.col("token").alias("word"), "n")


def ledger_value_extract(spark: SparkSession, root: str) -> DataFrame:
    """The ``value`` field of each ledger message as text: ``partition, offset, extracted``."""
    msgs = topics.decoded(topics.distinct_messages(_messages(spark, root), LEDGER,
                                                   require_value=True))
    doc = js.parse(F.col("value"))
    return msgs.select("partition", "offset",
                       js.field_text(F.col("value"), doc, "value").alias("extracted"))


def roster_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed student fields of roster messages, a table or a stream, with a ``valid`` flag for the payload.

    ``keep`` names columns to keep besides, as decoded text.
    """
    d = (topics.decoded(messages, key=True).withColumn("__k", js.parse(F.col("key")))
         .withColumn("__v", js.parse(F.col("value"))))
    valid = js.is_object(F.col("__v"))
    key_id = F.when(js.is_object(F.col("__k")), js.string_field(F.col("__k"), "id"))
    v = F.col("__v")
    return d.select("topic", "partition", "offset", key_id.alias("key_id"), valid.alias("valid"),
                    F.when(valid, js.string_field(v, "id")).alias("id"),
                    F.when(valid, js.string_field(v, "name")).alias("name"),
                    F.when(valid, js.int_field(v, "age")).alias("age"),
                    F.when(valid, js.string_field(v, "gender")).alias("gender"), *keep)


def roster_json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Roster messages decoded into typed student rows, with a ``valid`` flag for the payload."""
    return roster_records(topics.distinct_messages(_messages(spark, root), ROSTER, require_value=True))


def stamp_ingest_time(spark: SparkSession, root: str) -> DataFrame:
    """Each message with an ingest time from its timestamp column, also as UTC text."""
    msgs = topics.distinct_messages(_messages(spark, root))
    return msgs.select("topic", "partition", "offset", F.col("timestamp").alias("ingest_time"),
                       F.date_format("timestamp", INGEST_TEXT_FORMAT).alias("ingest_text"))


# DuckDB statements over the same tables that state the results above. Payload decoding with
# replacement of invalid bytes is the function utf8_lossy, which the caller registers.
TOPIC_REPLAY_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages
"""

_CHATTER = """
WITH m AS (SELECT DISTINCT "partition", "offset", utf8_lossy(value) AS v FROM topic_messages
           WHERE topic = 'chatter' AND value IS NOT NULL),
s AS (SELECT "partition", "offset", CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = ''
             THEN []::VARCHAR[] ELSE string_split(rtrim(v, ' '), ' ') END AS a FROM m),
t AS (SELECT "partition", "offset", unnest(range(len(a)))::INTEGER AS pos, unnest(a) AS word
      FROM s),
k AS (SELECT * FROM t WHERE word <> '')
"""

TOPIC_TOKEN_PAIRS_SQL = _CHATTER + 'SELECT "partition", "offset", pos, word, 1 AS n FROM k'

TOPIC_PREFIX_RELAY_SQL = _CHATTER + """
SELECT "partition", "offset", pos, 'new: ' || word AS value FROM k
"""

TOPIC_RUNNING_WORD_COUNT_SQL = _CHATTER + """
SELECT "partition", "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY "partition", "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n FROM k
"""

LEDGER_VALUE_EXTRACT_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", utf8_lossy(value) AS v FROM topic_messages
           WHERE topic = 'ledger_in' AND value IS NOT NULL)
SELECT "partition", "offset",
       CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN
            CASE json_type(v, '$.value') WHEN 'VARCHAR' THEN json_extract_string(v, '$.value')
                 WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.value')::VARCHAR END END AS extracted
FROM m
"""

ROSTER_JSON_DECODE_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", utf8_lossy(key) AS k, utf8_lossy(value) AS v
           FROM topic_messages WHERE topic = 'roster_json' AND value IS NOT NULL),
j AS (SELECT topic, "partition", "offset", CASE WHEN json_valid(k) THEN k END AS k,
             CASE WHEN json_valid(v) THEN v END AS v FROM m),
o AS (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS valid,
             coalesce(json_type(k) = 'OBJECT', false) AS kvalid FROM j)
SELECT topic, "partition", "offset",
       CASE WHEN kvalid AND json_type(k, '$.id') = 'VARCHAR' THEN json_extract_string(k, '$.id') END AS key_id,
       valid,
       CASE WHEN valid AND json_type(v, '$.id') = 'VARCHAR' THEN json_extract_string(v, '$.id') END AS id,
       CASE WHEN valid AND json_type(v, '$.name') = 'VARCHAR' THEN json_extract_string(v, '$.name') END AS name,
       CASE WHEN valid AND json_type(v, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(v, '$.age') AS INTEGER) END AS age,
       CASE WHEN valid AND json_type(v, '$.gender') = 'VARCHAR' THEN json_extract_string(v, '$.gender') END AS gender
FROM o
"""

STAMP_INGEST_TIME_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp"::TIMESTAMP AS ingest_time,
       strftime("timestamp"::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS ingest_text
FROM topic_messages
"""
