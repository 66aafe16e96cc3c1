"""Folding a changelog into keyed tables.

A changelog row carries ``op`` — ``+I`` insert, ``-U`` old image of an
update, ``+U`` new image, ``-D`` delete — a key, an ordering ``seq`` and a
payload.  Rows with equal ``seq`` are replays of one change.  ``+I`` and
``+U`` write, ``-U`` changes nothing and ``-D`` removes the whole key, so a
write counts only if no delete of its key has a larger ``seq``.

Each kind of keyed table follows the merge rule of its value type:

* string — the last write wins; its columns are joined by commas,
* hash   — each field takes its value from the latest write that holds it,
* list   — every write pushes its items onto the head, one at a time,
* set    — the union of the written items.

The folds are aggregations keyed by the key (or key and field, key and
item), so every map task pre-combines its rows before the shuffle: a key
that receives a third of all changes still moves one partial row per task.
``max(struct(seq, ...))`` picks the latest write without a sort, and replays
fold away because taking a maximum twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan

WRITE_OPS = ("+I", "+U")
UPDATE_BEFORE = "-U"
DELETE = "-D"
NULL_TEXT = "null"


def is_write(op: str = "op") -> Column:
    return F.col(op).isin(*WRITE_OPS)


def is_delete(op: str = "op") -> Column:
    return F.col(op) == F.lit(DELETE)


def joined_text(cols: list[str], sep: str = ",") -> Column:
    """Columns joined by ``sep`` without escaping; NULL is written 'null'."""
    return F.concat_ws(
        sep, *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in cols]
    )


def last_delete(changes: DataFrame, key: str = "key", seq: str = "seq",
                op: str = "op") -> DataFrame:
    """``(key, _del_seq)``: the largest delete ``seq`` of each deleted key."""
    return (
        changes.where(is_delete(op))
        .groupBy(key)
        .agg(F.max(seq).alias("_del_seq"))
    )


def _after_delete(seq_col: Column) -> Column:
    return F.col("_del_seq").isNull() | (seq_col > F.col("_del_seq"))


def live_writes(changes: DataFrame, key: str = "key", seq: str = "seq",
                op: str = "op") -> DataFrame:
    """Writes no later delete of their key cancels, one row per change.

    Replays are dropped by ``seq`` first — a shuffle on ``seq``, which
    spreads a hot key evenly — and the join with each key's last delete is
    many-to-one, which adaptive execution splits when one key is skewed.
    """
    writes = changes.where(is_write(op)).dropDuplicates([seq])
    return (
        writes.join(last_delete(changes, key, seq, op), key, "left")
        .where(_after_delete(F.col(seq)))
        .drop("_del_seq")
    )


def materialize_string(changes: DataFrame, cols: list[str], key: str = "key",
                       seq: str = "seq", op: str = "op") -> DataFrame:
    """``(key, value)``: the last live write of each key, ``key`` and ``cols``
    joined by commas."""
    latest = changes.groupBy(key).agg(
        F.max(
            F.when(
                is_write(op),
                F.struct(F.col(seq).alias("s"), joined_text([key, *cols]).alias("v")),
            )
        ).alias("_w"),
        F.max(F.when(is_delete(op), F.col(seq))).alias("_del_seq"),
    )
    return latest.where(
        F.col("_w").isNotNull() & _after_delete(F.col("_w.s"))
    ).select(key, F.col("_w.v").alias("value"))


def from_retract_stream(df: DataFrame, flag: str, op: str = "op",
                        ignore_retractions: bool = True) -> DataFrame:
    """Turn ``(flag, row)`` pairs into changelog rows.

    With ``ignore_retractions`` every row is a write, as a sink that does
    not look at the flag treats it; otherwise a retraction deletes its key.
    """
    if ignore_retractions:
        return df.withColumn(op, F.lit("+I"))
    return df.withColumn(op, F.when(F.col(flag), F.lit("+I")).otherwise(F.lit(DELETE)))


def materialize_hash(changes: DataFrame, fields: str = "fields", key: str = "key",
                     seq: str = "seq", op: str = "op") -> DataFrame:
    """``(key, value MAP)``: live writes merged field by field, the newest
    value of each field winning; keys whose map ends empty are absent.

    The latest write of a field is live exactly when it follows the key's
    last delete, so fields are folded per (key, field) and compared with the
    delete afterwards.
    """
    per_field = (
        changes.where(is_write(op))
        .select(key, seq, F.explode(fields).alias("_f", "_v"))
        .groupBy(key, "_f")
        .agg(F.max(F.struct(F.col(seq).alias("s"), F.col("_v").alias("v"))).alias("_last"))
    )
    live = per_field.join(last_delete(changes, key, seq, op), key, "left").where(
        _after_delete(F.col("_last.s"))
    )
    return live.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("_f", "_last.v"))).alias("value")
    )


def pushed_list(entries: Column) -> Column:
    """Head-first list from ``array<struct<s, i: array>>`` write entries:
    each write pushes its items one at a time onto the head, in ``s`` order."""
    return F.reverse(F.flatten(F.transform(F.array_sort(entries), lambda e: e["i"])))


def _items_or_empty(items: str) -> Column:
    return F.coalesce(F.col(items), F.array().cast("array<string>"))


def materialize_list(changes: DataFrame, items: str = "items", key: str = "key",
                     seq: str = "seq", op: str = "op") -> DataFrame:
    """``(key, value ARRAY)``: every live write pushes its items onto the
    head; keys with no item are absent."""
    live = live_writes(changes.select(key, seq, op, items), key, seq, op)
    lists = live.groupBy(key).agg(
        pushed_list(
            F.collect_list(F.struct(F.col(seq).alias("s"), _items_or_empty(items).alias("i")))
        ).alias("value")
    )
    return lists.where(F.size("value") > 0)


def materialize_set(changes: DataFrame, items: str = "items", key: str = "key",
                    seq: str = "seq", op: str = "op") -> DataFrame:
    """``(key, value ARRAY)``: distinct items of the live writes, sorted in
    code-point order; keys with no item are absent."""
    per_item = (
        changes.where(is_write(op))
        .select(key, seq, F.explode(items).alias("_item"))
        .groupBy(key, "_item")
        .agg(F.max(seq).alias("_s"))
    )
    live = per_item.join(last_delete(changes, key, seq, op), key, "left").where(
        _after_delete(F.col("_s"))
    )
    return live.groupBy(key).agg(F.array_sort(F.collect_list("_item")).alias("value"))


def materialize_list_with_expiry(
    changes: DataFrame,
    ttl_seconds: int,
    as_of: Column,
    items: str = "items",
    time: str = "ts",
    key: str = "key",
    seq: str = "seq",
    op: str = "op",
    slices: int | None = None,
) -> DataFrame:
    """``(key, value ARRAY)``: the list table as it stands at ``as_of`` when
    every write restarts the key's expiry of ``ttl_seconds``.

    A write more than ``ttl_seconds`` after the key's previous write finds
    the key expired and starts from empty, as a delete does.  A key is kept
    if its last change is a write still alive at ``as_of``.  The previous
    write's time is an ordered scan per key (see ``tidemark.operators.scan``).
    """
    c = (
        changes.where((F.col(time) <= as_of) & (F.col(op) != F.lit(UPDATE_BEFORE)))
        .select(key, seq, op, time, items)
        .dropDuplicates([seq])
    )
    writes = scan.last_before(
        c.where(is_write(op)),
        [key],
        [F.col(seq)],
        time,
        "_prev",
        slices,
    )
    expired = F.col("_prev").isNotNull() & (
        F.col(time) > F.col("_prev") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    )
    events = writes.select(
        key, seq, time, items, F.when(expired, F.col(seq)).alias("_reset"),
        F.lit(True).alias("_w"),
    ).unionByName(
        c.where(is_delete(op)).select(
            key, seq, time, F.lit(None).cast("array<string>").alias(items),
            F.col(seq).alias("_reset"), F.lit(False).alias("_w"),
        )
    )
    alive_until = F.col("_last.t") + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    per_key = (
        events.groupBy(key)
        .agg(
            F.max("_reset").alias("_reset_seq"),
            F.max(F.struct(F.col(seq).alias("s"), F.col("_w").alias("w"),
                           F.col(time).alias("t"))).alias("_last"),
        )
        .where(F.col("_last.w") & (alive_until >= as_of))
        .select(key, "_reset_seq")
    )
    kept = (
        events.where(F.col("_w"))
        .join(per_key, key)
        .where(F.col("_reset_seq").isNull() | (F.col(seq) >= F.col("_reset_seq")))
    )
    return kept.groupBy(key).agg(
        pushed_list(
            F.collect_list(F.struct(F.col(seq).alias("s"), _items_or_empty(items).alias("i")))
        ).alias("value")
    )


def last_change(changes: DataFrame, cols: list[str], key: str = "key",
                seq: str = "seq", op: str = "op") -> DataFrame:
    """``(key, _last struct<s, op, v>)``: each key's latest change that is
    not an update-before, with its string value."""
    return (
        changes.where(F.col(op) != F.lit(UPDATE_BEFORE))
        .groupBy(key)
        .agg(
            F.max(
                F.struct(
                    F.col(seq).alias("s"),
                    F.col(op).alias("op"),
                    joined_text([key, *cols]).alias("v"),
                )
            ).alias("_last")
        )
    )


def upsert_strings(snapshot: DataFrame, changes: DataFrame, cols: list[str],
                   key: str = "key", seq: str = "seq", op: str = "op") -> DataFrame:
    """The next version of a store table of all kinds: a key whose last
    change is a write becomes a string holding the joined columns, a key
    whose last change is a delete is removed, other keys stay as they are.

    Both sides hold one row per key, so the full outer join is even.
    """
    last = last_change(changes, cols, key, seq, op)
    merged = snapshot.join(last, key, "full_outer")
    written = F.col("_last").isNotNull()
    null_of = {f.name: f.dataType for f in snapshot.schema.fields}
    out = [
        F.col(key),
        F.when(written, F.lit("string")).otherwise(F.col("kind")).alias("kind"),
        F.when(written, F.col("_last.v")).otherwise(F.col("text_value")).alias("text_value"),
    ]
    for c in snapshot.columns:
        if c in (key, "kind", "text_value"):
            continue
        out.append(
            F.when(written, F.lit(None).cast(null_of[c])).otherwise(F.col(c)).alias(c)
        )
    return merged.where(
        F.col("_last").isNull() | F.col("_last.op").isin(*WRITE_OPS)
    ).select(*out)


def net_changes(snapshot: DataFrame, changes: DataFrame, cols: list[str],
                key: str = "key", seq: str = "seq", op: str = "op") -> DataFrame:
    """``(key, op, value)``: the one change per key that turns ``snapshot`` into
    what ``upsert_strings`` makes of it; keys that end as they began give none."""
    old = snapshot.select(key, F.struct("kind", "text_value").alias("_old"))
    both = last_change(changes, cols, key, seq, op).join(old, key, "left")
    written = F.col("_last.op").isin(*WRITE_OPS)
    had = F.col("_old").isNotNull()
    kept = (F.col("_old.kind") == "string") & F.col("_old.text_value").eqNullSafe(F.col("_last.v"))
    change = (
        F.when(written & ~had, F.lit("+I"))
        .when(written & ~kept, F.lit("+U"))
        .when(~written & had, F.lit(DELETE))
    )
    return both.select(
        key, change.alias("op"), F.when(written, F.col("_last.v")).alias("value")
    ).where(F.col("op").isNotNull())


def materialize_hash_with_expiry(writes: DataFrame, ttl_seconds: int, as_of: Column,
                                 slices: int | None = None) -> DataFrame:
    """``(key, value MAP, expires_at)`` as the table stands at ``as_of`` when
    every write restarts its key's expiry of ``ttl_seconds``.

    ``writes`` holds each key's writes after its last delete, one row per
    change: ``key``, order ``s``, time ``t`` (NULL for a starting map, which
    does not expire until it is written) and a non-empty map ``fields``.  A
    write after the expiry starts again from an empty map.
    """
    ttl = F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    timed = scan.last_before(writes, ["key"], [F.col("s")], "t", "_prev", slices)
    per_key = timed.groupBy("key").agg(
        F.max(F.when(F.col("t") > F.col("_prev") + ttl, F.col("s"))).alias("_reset"),
        (F.max(F.struct("s", "t"))["t"] + ttl).alias("expires_at"),
    ).where(F.col("expires_at").isNull() | as_of.isNull() | (F.col("expires_at") >= as_of))
    live = timed.join(per_key, "key").where(F.col("_reset").isNull() | (F.col("s") >= F.col("_reset")))
    latest = (
        live.select("key", "expires_at", "s", F.explode("fields").alias("f", "v"))
        .groupBy("key", "expires_at", "f")
        .agg(F.max_by("v", "s").alias("v"))
    )
    return latest.groupBy("key", "expires_at").agg(
        F.map_from_entries(F.collect_list(F.struct("f", "v"))).alias("value")
    ).select("key", "value", "expires_at")


def string_history(snapshot: DataFrame, changes: DataFrame, cols: list[str], key: str = "key",
                   seq: str = "seq", ts: str = "ts", op: str = "op") -> DataFrame:
    """Every string value a key has held, from the snapshot on: ``key, from_seq,
    value, valid_from, valid_to``.

    Writing the value that a key already holds starts no new period.  Two ordered
    scans find the changes that set another value and the change that ends each
    period; they cut a key with very many changes into slices.
    """
    first = F.lit(-(2**63) + 1)
    held = snapshot.where((F.col("kind") == "string") & F.col("text_value").isNotNull()).select(
        key, first.alias("_at"), F.lit(None).cast("bigint").alias("from_seq"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.col("text_value").alias("value"),
    )
    effective = changes.where(F.col(op) != UPDATE_BEFORE).dropDuplicates([seq])
    written = effective.select(
        key, F.col(seq).alias("_at"), F.col(seq).alias("from_seq"), F.col(ts).alias("valid_from"),
        F.when(is_write(op), joined_text([key, *cols])).alias("value"),
    )
    # Wrapped in a struct, a removed value still counts as the latest one.
    events = held.unionByName(written).withColumn("_state", F.struct("value"))
    seen = scan.last_before(events, [key], [F.col("_at")], "_state", "_before")
    turns = seen.where(~F.col("value").eqNullSafe(F.col("_before.value"))).select(
        key, "from_seq", "value", "valid_from", (-F.col("_at")).alias("_back")
    )
    ended = scan.last_before(turns, [key], [F.col("_back")], "valid_from", "valid_to")
    return ended.where(F.col("value").isNotNull()).select(key, "from_seq", "value", "valid_from", "valid_to")
