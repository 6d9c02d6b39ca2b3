"""Writers for external stores: key-value hashes, search indexes, topics and relational tables.

Each store client is supplied by the caller, so no address or credential is built in. The
writers reduce a batch to one row per key first and send it from the executors in bulk,
partition by partition. Clients for live services are imported only when used.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _send_in_bulk(batch: DataFrame, columns: list[str], connect: Callable[[], Any], size: int,
                  put: Callable[[Any, str, list[tuple]], None]) -> None:
    """From each partition, ``put(client, target, rows)`` at most ``size`` rows of one target at a time.

    The first of ``columns`` names the target; the rows hold the others.
    """
    def send(rows: Iterable) -> None:
        client = connect()
        try:
            pending: dict[str, list[tuple]] = {}
            for target, *row in rows:
                held = pending.setdefault(target, [])
                held.append(tuple(row))
                if len(held) >= size:
                    put(client, target, pending.pop(target))
            for target, held in pending.items():
                put(client, target, held)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    batch.select(*columns).foreachPartition(send)


def _newest(rows: list[tuple]) -> list[tuple]:
    """Of rows ``key, value, version``, the one with the highest version for each key."""
    best: dict[str, tuple] = {}
    for row in rows:
        if row[0] not in best or row[2] >= best[row[0]][2]:
            best[row[0]] = row
    return list(best.values())


class KeyValueWriter:
    """``foreachBatch`` writer setting hash fields: rows ``hash, field, value``.

    ``connect()`` runs on the executors and returns a client with ``hset(hash, mapping)``, such
    as a Redis client. Setting a field is idempotent, so replayed batches change nothing.

    With ``version``, a column of whole numbers that is never null, a field is set only if the store holds no newer
    one, so a retry that arrives late never brings an old record back. The client then needs
    ``hset_newer(hash, [(field, value, version), ...])``, as :class:`VersionedHashes` has.
    """

    def __init__(self, connect: Callable[[], Any], batch_size: int = 1000, version: str | None = None):
        self.connect = connect
        self.batch_size = batch_size
        self.version = version

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["hash", "field", "value"]
        if self.version:
            _send_in_bulk(batch, [*columns, self.version], self.connect, self.batch_size,
                          lambda client, name, rows: client.hset_newer(name, _newest(rows)))
        else:
            _send_in_bulk(batch, columns, self.connect, self.batch_size,
                          lambda client, name, rows: client.hset(name, mapping=dict(rows)))


class SearchIndexWriter:
    """``foreachBatch`` writer indexing documents: rows ``index, doc_id, doc`` (JSON text).

    ``connect()`` returns a client with ``bulk_index(index, [(doc_id, doc), ...])``. Indexing
    under the document id replaces the document, so replays are idempotent.

    With ``version``, a column of whole numbers from 0 that is never null, a document is replaced only if the index
    holds no newer one. The client then needs ``bulk_index_newer(index, [(doc_id, doc, version), ...])``, as
    :class:`VersionedIndex` has.
    """

    def __init__(self, connect: Callable[[], Any], batch_size: int = 500, version: str | None = None):
        self.connect = connect
        self.batch_size = batch_size
        self.version = version

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["index", "doc_id", "doc"]
        if self.version:
            _send_in_bulk(batch, [*columns, self.version], self.connect, self.batch_size,
                          lambda client, name, rows: client.bulk_index_newer(name, _newest(rows)))
        else:
            _send_in_bulk(batch, columns, self.connect, self.batch_size,
                          lambda client, name, rows: client.bulk_index(name, rows))


class VersionedHashes:
    """Sets the fields of Redis hashes unless they hold newer values.

    The version of each field lies in a second hash, named like the first with ``:version`` added. The server
    compares and sets in one step, so writers can't overtake each other. It compares numbers exactly up to 2**53.
    """

    SET_NEWER = """
        for i = 1, #ARGV, 3 do
            local held = redis.call('HGET', KEYS[2], ARGV[i])
            if not held or tonumber(held) <= tonumber(ARGV[i + 2]) then
                redis.call('HSET', KEYS[1], ARGV[i], ARGV[i + 1])
                redis.call('HSET', KEYS[2], ARGV[i], ARGV[i + 2])
            end
        end"""

    def __init__(self, client: Any):
        self.client = client

    def hset_newer(self, name: str, rows: list[tuple[str, str, int]]) -> None:
        self.client.eval(self.SET_NEWER, 2, name, f"{name}:version", *[part for row in rows for part in row])

    def close(self) -> None:
        self.client.close()


class VersionedIndex:
    """Indexes documents unless the index holds newer ones, through an Elasticsearch client.

    The server compares versions; a refused older document is no error, any other failure is raised.
    """

    def __init__(self, client: Any):
        self.client = client

    def bulk_index_newer(self, index: str, rows: list[tuple[str, str, int]]) -> None:
        operations = []
        for doc_id, doc, version in rows:
            operations.append({"index": {"_index": index, "_id": doc_id, "version": version,
                                         "version_type": "external_gte"}})
            operations.append(json.loads(doc))
        answers = [item["index"] for item in self.client.bulk(operations=operations)["items"]]
        failed = [a for a in answers if a["status"] >= 300 and a["status"] != 409]
        if failed:
            raise RuntimeError(f"{len(failed)} documents were not indexed, the first because of {failed[0].get('error')}")

    def close(self) -> None:
        self.client.close()


def topic_records(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """Shape rows for a topic writer: binary ``key`` (or null) and ``value``."""
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.col(value).cast("binary").alias("value"))


def check_relay_topics(source_topic: str, target_topic: str) -> None:
    """Refuse to publish into the topic being read: each output would come back as input."""
    if source_topic == target_topic:
        raise ValueError(f"output topic {target_topic!r} equals the input topic")


def publish_to_topic(records: DataFrame, brokers: str, topic: str, checkpoint: str,
                     trigger: dict | None = None):
    """Publish a stream of ``key, value`` records to a topic (Spark's Kafka connector).

    Delivery is at least once: a replayed batch is published again. Readers that must see each
    source message once deduplicate on a source position carried in the record.
    """
    writer = (records.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
