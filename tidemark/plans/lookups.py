"""Probe enrichment jobs: lookups of every value kind against the store
snapshot, unpacking of packed lookup texts, and write-through enrichment
that reads the value under a key and then stores the probe's own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import packed, scalar
from tidemark.functions.sql import register_lookup
from tidemark.operators import lookup, write_through
from tidemark.session import use_utc, work_path
from tidemark.sources import keyed
from tidemark.sources.tables import read_table

# Probes read and write the store in this order.
PROBE_ORDER = ["probe_time", "probe_id"]


def probes(spark: SparkSession, root: str) -> DataFrame:
    """The probes to enrich."""
    use_utc(spark)
    return read_table(spark, root, "lookup_probes")


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The key-value store snapshot, all value kinds."""
    use_utc(spark)
    return read_table(spark, root, "store_snapshot")


def string_store(snap: DataFrame) -> DataFrame:
    """Keys holding a string value at the start."""
    return lookup.keyed_table(snap, "string").where(F.col("value").isNotNull())


def hash_store(snap: DataFrame) -> DataFrame:
    """Keys holding a non-empty hash at the start."""
    return lookup.keyed_table(snap, "hash").where(F.size("value") > 0)


def unpacked_probes(spark: SparkSession, root: str) -> DataFrame:
    """Probes with their packed text split into lookup key, string value and
    field map."""
    u = packed.unpack("packed")
    return probes(spark, root).select(
        "probe_id", "probe_time", "store_key",
        u["key"].alias("lookup_key"), u["value"].alias("value"), u["fields"].alias("fields"),
    )


def _lookup_values(spark: SparkSession, root: str, kind: str) -> DataFrame:
    table = lookup.keyed_table(snapshot(spark, root), kind)
    return lookup.lookup(
        probes(spark, root).select("probe_id", "store_key"), table, "store_key", kind
    ).select("probe_id", "store_key", "value")


def lookup_string_values(spark: SparkSession, root: str) -> DataFrame:
    """Every probe with the string stored under its key; NULL on a miss."""
    return _lookup_values(spark, root, "string")


def lookup_hash_values(spark: SparkSession, root: str) -> DataFrame:
    """Every probe with the field map stored under its key; empty on a miss."""
    return _lookup_values(spark, root, "hash")


def lookup_list_values(spark: SparkSession, root: str) -> DataFrame:
    """Every probe with the list stored under its key, head first; empty on a miss."""
    return _lookup_values(spark, root, "list")


def lookup_set_values(spark: SparkSession, root: str) -> DataFrame:
    """Every probe with the sorted members of the set under its key; empty on a miss."""
    return _lookup_values(spark, root, "set")


def lookup_zset_members(spark: SparkSession, root: str) -> DataFrame:
    """Every probe with the sorted-set members under its key by ascending
    score; empty on a miss."""
    return _lookup_values(spark, root, "zset")


def unpack_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each probe's packed text split into store key, string value and field map."""
    return unpacked_probes(spark, root).select("probe_id", "lookup_key", "value", "fields")


def probe_time_local_text(spark: SparkSession, root: str) -> DataFrame:
    """Each probe's time as +08:00 wall-clock text with whole seconds."""
    return probes(spark, root).select(
        "probe_id", scalar.local_text("probe_time").alias("local_text")
    )


def _save_table(spark: SparkSession, table: DataFrame, name: str) -> str:
    base = work_path(spark, name)
    keyed.write_version(table, base, 1)
    return base


def lookup_put_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Probes enriched with the first value ever stored under their key; a
    probe stores its value only into an empty key.  Also writes the
    resulting string table."""
    rows = unpacked_probes(spark, root).select("probe_id", "probe_time", "lookup_key", "value")
    enriched, table = write_through.put_if_absent(
        rows, string_store(snapshot(spark, root)), "lookup_key", "value", PROBE_ORDER
    )
    _save_table(spark, table, "store_string_if_absent")
    return enriched.select("probe_id", "lookup_key", "prev")


def lookup_put_always(spark: SparkSession, root: str) -> DataFrame:
    """Probes enriched with the value stored under their key just before them;
    every probe overwrites.  Also writes the resulting string table."""
    rows = unpacked_probes(spark, root).select("probe_id", "probe_time", "lookup_key", "value")
    enriched, table = write_through.put_always(
        rows, string_store(snapshot(spark, root)), "lookup_key", "value",
        PROBE_ORDER,
    )
    _save_table(spark, table, "store_string_always")
    return enriched.select("probe_id", "lookup_key", "prev")


def lookup_hash_put_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Probes enriched with the field map first stored under their key; a probe
    stores its fields only into an empty key.  Also writes the resulting
    hash table."""
    rows = unpacked_probes(spark, root).select("probe_id", "probe_time", "lookup_key", "fields")
    enriched, table = write_through.put_if_absent(
        rows, hash_store(snapshot(spark, root)), "lookup_key", "fields", PROBE_ORDER,
        hash_values=True,
    )
    _save_table(spark, table, "store_hash_if_absent")
    return enriched.select("probe_id", "lookup_key", "prev")


def lookup_hash_put_always(spark: SparkSession, root: str) -> DataFrame:
    """Probes enriched with the map built from the start and all earlier
    probes' fields; every probe merges its own fields in.  Also writes the
    resulting hash table."""
    rows = unpacked_probes(spark, root).select("probe_id", "probe_time", "lookup_key", "fields")
    enriched, table = write_through.hash_put_always(
        rows, hash_store(snapshot(spark, root)), "lookup_key", "fields",
        PROBE_ORDER, "probe_id",
    )
    _save_table(spark, table, "store_hash_always")
    return enriched.select("probe_id", "lookup_key", "prev")


# Lookups by page and kind of value hit, over a probe table bound as {probes}.
HIT_REPORT_SQL = """
SELECT page, kind, lookups, keys, lookups / sum(lookups) OVER (PARTITION BY page) AS share
FROM (
  SELECT p.page, hit.kind, count(*) AS lookups, count(DISTINCT p.store_key) AS keys
  FROM {probes} p, LATERAL store_lookup(p.store_key) hit
  GROUP BY p.page, hit.kind
)
"""


def store_hit_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lookups of each page hit each kind of stored value, and how many
    miss (NULL kind), in SQL with the store as a table function."""
    register_lookup(snapshot(spark, root).select("key", "kind"))
    return spark.sql(HIT_REPORT_SQL, probes=probes(spark, root))
