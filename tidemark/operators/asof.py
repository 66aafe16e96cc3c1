"""The store's string value as it stood at a given time.

The store starts from a snapshot and takes its changelog in order: ``+I``
and ``+U`` set the key to a string made of its columns, ``-D`` removes the
key, ``-U`` changes nothing.  For a probe at time ``t`` the value is that of
the key's last change with ``ts <= t``; with no such change it is the
snapshot's.  Changes are ordered by ``(ts, seq)``, which is ``seq`` order
when ``seq`` rises with ``ts``.

This is an as-of join.  Probes and changes are put in one ordered sequence
per key — a change before a probe at the same instant — and each probe takes
the latest change before it, an ordered scan that cuts hot keys into chunks
(``tidemark.operators.scan``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import changelog, scan
from tidemark.operators.lookup import keyed_table


def string_value_as_of(
    probes: DataFrame,
    snapshot: DataFrame,
    changes: DataFrame,
    cols: list[str],
    probe_key: str = "store_key",
    probe_time: str = "probe_time",
    probe_id: str = "probe_id",
    out: str = "value",
    slices: int | None = None,
) -> DataFrame:
    """``probes`` with ``out``: the key's string value at the probe's time,
    NULL when absent, of another kind, or the key is NULL."""
    events = (
        changes.where(F.col("op") != F.lit(changelog.UPDATE_BEFORE))
        .dropDuplicates(["seq"])
        .select(
            F.col("key").alias("_k"),
            F.col("ts").alias("_t"),
            F.lit(0).alias("_tie"),
            F.col("seq").alias("_seq"),
            F.lit(None).cast("long").alias("_id"),
            F.struct(
                changelog.is_delete("op").alias("gone"),
                changelog.joined_text(["key", *cols]).alias("v"),
            ).alias("_chg"),
        )
    )
    row = F.struct(*[F.col(c) for c in probes.columns])
    asks = probes.where(F.col(probe_key).isNotNull()).select(
        F.col(probe_key).alias("_k"),
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_tie"),
        F.lit(None).cast("long").alias("_seq"),
        F.col(probe_id).cast("long").alias("_id"),
        F.lit(None).cast(events.schema["_chg"].dataType).alias("_chg"),
        row.alias("_row"),
    )
    events = events.withColumn("_row", F.lit(None).cast(asks.schema["_row"].dataType))
    scanned = scan.last_before(
        events.unionByName(asks),
        ["_k"],
        [F.col("_t"), F.col("_tie"), F.col("_seq"), F.col("_id")],
        "_chg",
        "_seen",
        slices,
    ).where(F.col("_tie") == 1)
    start = keyed_table(snapshot, "string").select(
        F.col("key").alias("_sk"), F.col("value").alias("_start")
    )
    found = scanned.join(start, scanned["_k"] == start["_sk"], "left").select(
        "_row.*",
        F.when(F.col("_seen").isNull(), F.col("_start"))
        .when(~F.col("_seen.gone"), F.col("_seen.v"))
        .alias(out),
    )
    unkeyed = probes.where(F.col(probe_key).isNull()).withColumn(
        out, F.lit(None).cast("string")
    )
    return found.unionByName(unkeyed)
