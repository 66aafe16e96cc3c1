"""Key-value store jobs: folding the store changelog into keyed tables of
each value kind, expiry, retract streams and the next store version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changelog
from tidemark.session import use_utc, work_path
from tidemark.sources import keyed
from tidemark.sources.tables import read_table

STRING_COLUMNS = ["col_a", "col_b"]

# Expiry settings of the list table with a time to live.
TTL_SECONDS = 600
TTL_AS_OF = "2026-05-06 00:00:00"


def changes(spark: SparkSession, root: str) -> DataFrame:
    """The store changelog."""
    use_utc(spark)
    return read_table(spark, root, "store_changes")


def changelog_live_writes(spark: SparkSession, root: str) -> DataFrame:
    """Inserts and updates no later delete of their key cancels."""
    return changelog.live_writes(
        changes(spark, root).select("seq", "ts", "op", "key")
    ).select("seq", "ts", "op", "key")


def store_string_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """String keyed table from the changelog: the last live write of each key,
    its columns joined by commas."""
    return changelog.materialize_string(changes(spark, root), STRING_COLUMNS)


def store_hash_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Hash keyed table from the changelog: live writes merged field by field,
    the newest value winning."""
    return changelog.materialize_hash(changes(spark, root), "fields")


def store_list_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """List keyed table from the changelog: every live write pushes its items
    onto the head."""
    return changelog.materialize_list(changes(spark, root), "items")


def store_set_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Set keyed table from the changelog: the union of the items written since
    each key's last delete."""
    return changelog.materialize_set(changes(spark, root), "items")


def store_ttl_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """List keyed table as of a time when every write restarts a ten-minute expiry."""
    return changelog.materialize_list_with_expiry(
        changes(spark, root), TTL_SECONDS, F.to_timestamp(F.lit(TTL_AS_OF)), "items"
    )


def store_from_retract_stream(spark: SparkSession, root: str) -> DataFrame:
    """The changelog read as (flag, row) pairs by a sink that ignores the
    flag: every row, retractions and deletes included, writes its key."""
    pairs = changes(spark, root).select(
        changelog.is_write("op").alias("flag"), "seq", "key", *STRING_COLUMNS
    )
    rows = changelog.from_retract_stream(pairs, "flag", ignore_retractions=True)
    return changelog.materialize_string(rows, STRING_COLUMNS)


def store_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the changelog into the snapshot as string writes and deletes,
    writing the next version of the whole store table beside the input."""
    snapshot = read_table(spark, root, "store_snapshot")
    merged = changelog.upsert_strings(snapshot, changes(spark, root), STRING_COLUMNS)
    base = work_path(spark, "store_snapshot")
    keyed.write_version(merged, base, 1)
    return keyed.read_version(spark, base, 1)


def store_export_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net changes that bring an outside copy of the store from the snapshot to
    its next version, so that only keys that differ are sent."""
    snapshot = read_table(spark, root, "store_snapshot")
    return changelog.net_changes(snapshot, changes(spark, root), STRING_COLUMNS)


def store_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every string value each key has held, from when until when."""
    snapshot = read_table(spark, root, "store_snapshot")
    return changelog.string_history(snapshot, changes(spark, root), STRING_COLUMNS)
