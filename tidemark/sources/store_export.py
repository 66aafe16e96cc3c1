"""Exporting a keyed table to an external key-value store.

The store is a service outside Spark; the caller supplies a factory for its
client, and each partition opens one client and writes its rows through a
pipeline when the client offers one.  Every key is first deleted and then
written whole, so exporting a table version twice leaves the same store.

The client needs the usual key-value commands: ``delete(key)``,
``set(key, text)``, ``hset(key, mapping=dict)``, ``rpush(key, *items)``
(head first) and ``sadd(key, *members)``; optionally ``pipeline()`` with
``execute()``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

KINDS = ("string", "hash", "list", "set")


def _write(client: Any, kind: str, key: str, value: Any) -> None:
    client.delete(key)
    if value is None:
        return
    if kind == "string":
        client.set(key, value)
    elif kind == "hash":
        if value:
            client.hset(key, mapping=dict(value))
    elif kind == "list":
        if value:
            client.rpush(key, *value)
    elif value:
        client.sadd(key, *value)


def export_table(table: DataFrame, kind: str, make_client: Callable[[], Any],
                 batch_size: int = 500) -> None:
    """Write every ``(key, value)`` row of ``table`` to the store as a value
    of ``kind``; sorted sets are not written."""
    if kind not in KINDS:
        raise ValueError(f"cannot export {kind!r} values; expected one of {KINDS}")

    def write_partition(rows) -> None:
        client = make_client()
        target = client.pipeline() if hasattr(client, "pipeline") else client
        pending = 0
        for row in rows:
            _write(target, kind, row["key"], row["value"])
            pending += 1
            if target is not client and pending >= batch_size:
                target.execute()
                pending = 0
        if target is not client and pending:
            target.execute()
        close = getattr(client, "close", None)
        if close is not None:
            close()

    table.select("key", "value").foreachPartition(write_partition)
