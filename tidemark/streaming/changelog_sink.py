"""Applying an unbounded changelog to a versioned keyed table.

Each micro-batch folds its changes into the previous version and writes the
next one, named by batch id, so every batch is applied once.  State and table are
kept in hash buckets, and a batch reads and rewrites only the buckets that hold
its keys (``tidemark.sources.buckets``).

Changes must apply in ``seq`` order although they arrive only roughly in
that order.  The sink therefore keeps a *fold state* next to the published
table, from which the table follows whatever the arrival order:

* hash — per (key, field) the latest ``(seq, value)``, plus per key the
  latest delete; a field is live when it is newer than the delete,
* list — every live write ``(key, seq, items)``, plus per key the latest
  delete; the list is the live writes' items pushed in ``seq`` order,
* hash with expiry — every live write with its time, plus per key the latest
  delete: a late write may lie between two others and keep their key from having
  expired; the newest change time seen is kept apart,
* string — each key's latest change,
* set — per (key, item) the latest write, plus per key the latest delete.

A sorted set is never written: the store refuses zset writes.

Writes older than their key's latest delete can never come back, so each
fold prunes them and the state holds no more than the live table plus one
row per deleted key.  Each version is read back from storage, which cuts the
lineage between batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import changelog
from tidemark.sources import keyed
from tidemark.sources.buckets import BUCKETS, BucketedTable
from tidemark.streaming import runner

# Sequence number of the starting snapshot: before every change.
START_SEQ = -(2**63)


def _hash_state_rows(changes: DataFrame) -> DataFrame:
    writes = changes.where(changelog.is_write()).select(
        "key", F.explode("fields").alias("f", "v"), F.col("seq").alias("s")
    ).select("key", "f", "s", "v")
    deletes = changes.where(changelog.is_delete()).select(
        "key", F.lit(None).cast("string").alias("f"), F.col("seq").alias("s"),
        F.lit(None).cast("string").alias("v"),
    )
    return writes.unionByName(deletes)


def fold_hash(state: DataFrame) -> DataFrame:
    """Latest value per (key, field), latest delete per key (field NULL),
    fields older than their key's delete pruned."""
    latest = state.groupBy("key", "f").agg(
        F.max(F.struct("s", "v")).alias("_m")
    ).select("key", "f", F.col("_m.s").alias("s"), F.col("_m.v").alias("v"))
    gone = latest.where(F.col("f").isNull()).select("key", F.col("s").alias("_del"))
    return (
        latest.join(gone, "key", "left")
        .where(F.col("f").isNull() | F.col("_del").isNull() | (F.col("s") > F.col("_del")))
        .drop("_del")
    )


def hash_table(state: DataFrame) -> DataFrame:
    """``(key, value MAP)`` from a folded hash state; empty maps absent."""
    return (
        state.where(F.col("f").isNotNull())
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_list(F.struct("f", "v"))).alias("value"))
    )


def _list_state_rows(changes: DataFrame) -> DataFrame:
    return changes.where(changelog.is_write() | changelog.is_delete()).select(
        "key",
        F.col("seq").alias("s"),
        F.when(changelog.is_write(), F.col("items")).alias("items"),
        changelog.is_delete().alias("gone"),
    )


def fold_list(state: DataFrame) -> DataFrame:
    """Live writes after each key's latest delete, one row per ``seq``, and
    that delete."""
    once = state.dropDuplicates(["key", "s"])
    gone = once.where("gone").groupBy("key").agg(F.max("s").alias("_del"))
    return (
        once.join(gone, "key", "left")
        .where(F.col("_del").isNull() | (F.col("s") >= F.col("_del")))
        .where(~F.col("gone") | (F.col("s") == F.col("_del")))
        .drop("_del")
    )


def list_table(state: DataFrame) -> DataFrame:
    """``(key, value ARRAY)`` head first from a folded list state; empty
    lists absent."""
    entries = F.collect_list(
        F.struct(F.col("s"), F.coalesce("items", F.array().cast("array<string>")).alias("i"))
    )
    lists = state.where(~F.col("gone")).groupBy("key").agg(
        changelog.pushed_list(entries).alias("value")
    )
    return lists.where(F.size("value") > 0)


def _expiring_state_rows(changes: DataFrame) -> DataFrame:
    written = changelog.is_write() & (F.size("fields") > 0)
    return changes.where(written | changelog.is_delete()).select(
        "key", F.col("seq").alias("s"), F.col("ts").alias("t"),
        F.when(changelog.is_write(), F.col("fields")).alias("fields"),
        F.when(changelog.is_write(), "write").otherwise("delete").alias("role"),
    )


def fold_expiring(state: DataFrame) -> DataFrame:
    """Live writes after each key's latest delete, and that delete (``role`` is
    write or delete)."""
    changes = state.dropDuplicates(["key", "s"])
    gone = changes.where("role = 'delete'").groupBy("key").agg(F.max("s").alias("_del"))
    return changes.join(gone, "key", "left").where(
        F.col("_del").isNull() | (F.col("s") > F.col("_del")) | ((F.col("s") == F.col("_del")) & (F.col("role") == "delete"))
    ).drop("_del")


def expiring_table(state: DataFrame, ttl_seconds: int) -> DataFrame:
    """``(key, value MAP, expires_at)`` after all writes, expired keys included."""
    writes = state.where("role = 'write'").select("key", "s", "t", "fields")
    return changelog.materialize_hash_with_expiry(writes, ttl_seconds, F.lit(None).cast("timestamp"))


def _string_state_rows(changes: DataFrame) -> DataFrame:
    return changes.where(changelog.is_write() | changelog.is_delete()).select(
        "key",
        F.col("seq").alias("s"),
        F.when(changelog.is_write(), changelog.joined_text(["key", *STRING_COLUMNS])).alias("v"),
        changelog.is_delete().alias("gone"),
    )


def fold_string(state: DataFrame) -> DataFrame:
    """The latest change per key, write or delete."""
    latest = state.groupBy("key").agg(F.max(F.struct("s", "v", "gone")).alias("_m"))
    return latest.select("key", "_m.*")


def string_table(state: DataFrame) -> DataFrame:
    return state.where(~F.col("gone")).select("key", F.col("v").alias("value"))


def _set_state_rows(changes: DataFrame) -> DataFrame:
    writes = changes.where(changelog.is_write()).select(
        "key", F.explode("items").alias("item"), F.col("seq").alias("s")
    ).select("key", "item", "s")
    deletes = changes.where(changelog.is_delete()).select(
        "key", F.lit(None).cast("string").alias("item"), F.col("seq").alias("s")
    )
    return writes.unionByName(deletes)


def fold_set(state: DataFrame) -> DataFrame:
    """Latest write per (key, item), latest delete per key (item NULL),
    items older than their key's delete pruned."""
    latest = state.groupBy("key", "item").agg(F.max("s").alias("s"))
    gone = latest.where(F.col("item").isNull()).select("key", F.col("s").alias("_del"))
    return (
        latest.join(gone, "key", "left")
        .where(F.col("item").isNull() | F.col("_del").isNull() | (F.col("s") > F.col("_del")))
        .drop("_del")
    )


def set_table(state: DataFrame) -> DataFrame:
    return (
        state.where(F.col("item").isNotNull())
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("item")).alias("value"))
    )


# Text columns a string write joins after its key.
STRING_COLUMNS = ["col_a", "col_b"]

# How each kind turns changes into state rows, folds them and reads the table.
KINDS = {
    "string": (_string_state_rows, fold_string, string_table),
    "hash": (_hash_state_rows, fold_hash, hash_table),
    "list": (_list_state_rows, fold_list, list_table),
    "set": (_set_state_rows, fold_set, set_table),
}


def initial_state(start: DataFrame, kind: str) -> DataFrame:
    """Fold state of a starting table ``(key, value)``: its entries count
    as written before any change."""
    if kind == "string":
        return start.select(
            "key", F.lit(START_SEQ).alias("s"), F.col("value").alias("v"), F.lit(False).alias("gone")
        )
    if kind == "set":
        return start.select(
            "key", F.explode("value").alias("item"), F.lit(START_SEQ).alias("s")
        )
    if kind == "hash":
        return start.select(
            "key", F.explode("value").alias("f", "v"), F.lit(START_SEQ).alias("s")
        ).select("key", "f", "s", "v")
    return start.select(
        "key", F.lit(START_SEQ).alias("s"), F.reverse("value").alias("items"),
        F.lit(False).alias("gone"),
    )


def initial_expiring_state(start: DataFrame) -> DataFrame:
    """State of a starting hash table whose keys do not expire until written."""
    entries = start.select(
        "key", F.lit(START_SEQ).alias("s"), F.lit(None).cast("timestamp").alias("t"),
        F.col("value").alias("fields"), F.lit("write").alias("role"),
    )
    return entries.where(F.size("fields") > 0)


class VersionedSink:
    """A keyed table kept as versions under ``base``: ``base/state`` holds
    the fold state and ``base/table`` the published table.  The batch with id
    ``b`` writes version ``b``; the starting table is kept apart.

    With ``ttl_seconds`` every write to a hash table restarts its key's expiry,
    and the table also tells when each key expires (``expires_at``).  Keys expire
    as the newest change time (``base/clock``) moves on, without a rewrite."""

    def __init__(self, spark: SparkSession, base: str, kind: str, ttl_seconds: int | None = None):
        if kind not in KINDS:
            raise ValueError(f"changelog sinks keep string, hash, list or set tables, not {kind!r}")
        if ttl_seconds is not None and kind != "hash":
            raise ValueError(f"keys expire only in hash tables, not in {kind!r} tables")
        self.spark = spark
        self.kind = kind
        self.expiring = ttl_seconds is not None
        self._rows_of, self._fold, self._table_of = KINDS[kind]
        if self.expiring:
            self._rows_of, self._fold = _expiring_state_rows, fold_expiring
            self._table_of = partial(expiring_table, ttl_seconds=ttl_seconds)
        self._clock = f"{base.rstrip('/')}/clock"
        self._state = BucketedTable(spark, f"{base.rstrip('/')}/state")
        self._table = BucketedTable(spark, f"{base.rstrip('/')}/table")

    def begin(self, start: DataFrame, buckets: int = BUCKETS) -> None:
        state = initial_expiring_state(start) if self.expiring else initial_state(start, self.kind)
        self._state.begin(self._fold(state), buckets)
        self._table.begin(self._table_of(self._state.start()), buckets)
        if self.expiring:
            keyed.begin(self.spark.range(1).select(F.lit(None).cast("timestamp").alias("t")), self._clock)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        touched = self._state.touched(batch)
        before = self._state.read(touched, below=batch_id)
        self._state.advance(self._fold(before.unionByName(self._rows_of(batch))), touched, batch_id)
        written = self._state.read(touched, below=batch_id + 1)
        self._table.advance(self._table_of(written), touched, batch_id)
        if self.expiring:
            seen = keyed.newest(self.spark, self._clock, below=batch_id).union(batch.select("ts"))
            keyed.write_version(seen.agg(F.max("t").alias("t")), self._clock, batch_id)

    def table(self) -> DataFrame:
        table = self._table.read()
        if not self.expiring:
            return table
        now = F.lit(keyed.newest(self.spark, self._clock).first()["t"]).cast("timestamp")
        return table.where(F.col("expires_at").isNull() | now.isNull() | (F.col("expires_at") >= now))


def apply_changelog(spark: SparkSession, changes: DataFrame, start: DataFrame, kind: str,
                    base: str, checkpoint: str, ttl_seconds: int | None = None,
                    buckets: int = BUCKETS, **kwargs) -> StreamingQuery:
    """Stream ``changes`` into a versioned ``kind`` table under ``base``
    that starts as ``start`` (``key, value``)."""
    sink = VersionedSink(spark, base, kind, ttl_seconds)
    sink.begin(start, buckets)
    return runner.each_batch(changes, sink.apply, checkpoint, **kwargs)
