"""Exactly-once delivery of micro-batches into a relational table through DB-API connections.

A ledger holds the committed ``(query_id, batch_id)`` pairs, and a batch found there is skipped. Otherwise
executors insert its rows into a staging table under the number of this attempt; tasks may be retried, so
staging can hold a row twice. The driver then runs one transaction that copies the attempt's staged rows
deduplicated on source position (never on payload: equal payloads are different messages), records the batch
in the ledger and removes what was staged for it. Rows that a failed attempt left behind, or that a late task of it
still adds, have another number and are never published. Errors propagate and roll the transaction back, so a failed
batch is replayed whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame


class TransactionalAppendWriter:
    """``foreachBatch`` writer appending ``columns`` to ``table`` once per batch.

    ``connect()`` returns a DB-API connection; it is called on executors for staging and on the
    driver for the commit. ``position`` names the columns that identify a source message.
    ``placeholder`` is the driver's parameter marker (``?`` or ``%s``). With
    ``insert_time_column`` the commit also stamps each row with the database's current time.
    The table ``{table}_staging`` has the columns ``query_id, batch_id, attempt``, the position and ``columns``.
    Identifiers are quoted with ``quote`` (a backtick for MySQL).
    """

    def __init__(self, connect: Callable[[], Any], table: str, columns: Sequence[str],
                 position: Sequence[str], *, query_id: str = "default",
                 ledger: str = "keyflow_batches", placeholder: str = "?",
                 insert_time_column: str | None = None, quote: str = '"'):
        self.connect = connect
        self.table = table
        self.columns = list(columns)
        self.position = list(position)
        self.query_id = query_id
        self.ledger = ledger
        self.staging = f"{table}_staging"
        self.ph = placeholder
        self.insert_time_column = insert_time_column
        self.quote = quote

    def _q(self, name: str) -> str:
        """A quoted identifier, so column names such as ``offset`` are safe in SQL."""
        return f"{self.quote}{name}{self.quote}"

    def _stage(self, batch: DataFrame, batch_id: int, attempt: str) -> None:
        connect, staging, ph = self.connect, self.staging, self.ph
        cols = self.position + self.columns
        known = (self.query_id, batch_id, attempt)
        sql = (f"INSERT INTO {staging} (query_id, batch_id, attempt, {', '.join(self._q(c) for c in cols)}) "
               f"VALUES ({', '.join([ph] * (len(cols) + 3))})")

        def send(rows: Iterable) -> None:
            conn = connect()
            try:
                cur = conn.cursor()
                chunk = []
                for r in rows:
                    chunk.append((*known, *[r[c] for c in cols]))
                    if len(chunk) >= 1000:
                        cur.executemany(sql, chunk)
                        chunk = []
                if chunk:
                    cur.executemany(sql, chunk)
                conn.commit()
            finally:
                conn.close()

        batch.select(*cols).foreachPartition(send)

    def _committed(self, cur: Any, batch_id: int) -> bool:
        cur.execute(f"SELECT 1 FROM {self.ledger} WHERE query_id = {self.ph} AND batch_id = {self.ph}",
                    (self.query_id, batch_id))
        return cur.fetchone() is not None

    def _merge(self, cur: Any, attempt: str) -> None:
        """Copy the attempt's rows into the target."""
        pos = ", ".join(self._q(c) for c in self.position)
        cols = ", ".join(self._q(c) for c in self.columns)
        target_cols, select_cols = cols, cols
        if self.insert_time_column:
            target_cols += f", {self._q(self.insert_time_column)}"
            select_cols += ", CURRENT_TIMESTAMP"
        # Retried tasks stage identical copies of a message; DISTINCT over position and
        # payload removes them, while equal payloads at other positions stay.
        cur.execute(
            f"INSERT INTO {self.table} ({target_cols}) SELECT {select_cols} FROM "
            f"(SELECT DISTINCT {pos}, {cols} FROM {self.staging} WHERE attempt = {self.ph}) s", (attempt,))

    def _in_transaction(self, run: Callable[[Any], Any]) -> Any:
        conn = self.connect()
        try:
            result = run(conn.cursor())
            conn.commit()
            return result
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._in_transaction(lambda cur: self._committed(cur, batch_id)):
            return
        attempt = uuid.uuid4().hex
        self._stage(batch, batch_id, attempt)

        def publish(cur: Any) -> None:
            if not self._committed(cur, batch_id):
                self._merge(cur, attempt)
                cur.execute(f"INSERT INTO {self.ledger} (query_id, batch_id) VALUES ({self.ph}, {self.ph})", (self.query_id, batch_id))
            cur.execute(f"DELETE FROM {self.staging} WHERE query_id = {self.ph} AND batch_id = {self.ph}", (self.query_id, batch_id))

        self._in_transaction(publish)


class TransactionalUpsertWriter(TransactionalAppendWriter):
    """``foreachBatch`` writer merging a batch into ``table`` by ``key``, once per batch.

    Existing keys take only the ``update`` columns; new keys are inserted with every column.
    The batch must hold one row per key (an aggregated update stream does). The merge is two
    portable statements, an UPDATE of matched keys and an INSERT of unmatched ones, run in the
    same transaction as the ledger entry, so a replayed batch is skipped.
    """

    def __init__(self, connect: Callable[[], Any], table: str, key: str,
                 columns: Sequence[str], update: Sequence[str], **options):
        super().__init__(connect, table, list(columns), [key], **options)
        self.key = key
        self.update = list(update)

    def _merge(self, cur: Any, attempt: str) -> None:
        ph, q = self.ph, self._q
        k = q(self.key)
        staged = f"(SELECT DISTINCT {k}, {', '.join(q(c) for c in self.columns)} FROM {self.staging} WHERE attempt = {ph})"
        sets = ", ".join(f"{q(c)} = (SELECT s.{q(c)} FROM {staged} s WHERE s.{k} = {self.table}.{k})" for c in self.update)
        cur.execute(f"UPDATE {self.table} SET {sets} WHERE {k} IN (SELECT {k} FROM {self.staging} WHERE attempt = {ph})",
                    (attempt,) * (len(self.update) + 1))
        cols = ", ".join(q(c) for c in [self.key] + self.columns)
        cur.execute(f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {staged} s "
                    f"WHERE NOT EXISTS (SELECT 1 FROM {self.table} t WHERE t.{k} = s.{k})", (attempt,))
