"""Replay-safe writers for micro-batches: key-value hashes, search indexes, relational targets.

Every writer is called as ``foreachBatch(writer)`` with ``(batch_df, batch_id)``. A batch id is
written at most once in effect: a replayed batch overwrites its own earlier attempt, so a
restart after a failure leaves the target unchanged.
"""
