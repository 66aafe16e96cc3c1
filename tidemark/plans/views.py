"""Page-view message jobs: lenient decoding, product-name words, keyword
counts per 30-second window, the hot-word reports and the late-row report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import codec, scalar, words
from tidemark.operators import arrays, lateness, ranking, windows
from tidemark.session import saved, use_utc, work_path
from tidemark.sources.tables import read_table

MESSAGE_ID = ["topic", "partition", "offset"]
VIEW_COLUMNS = ["product_id", "sex", "province", "full_name", "click_time"]
COUNT_KEYS = ["province", "sex", "word"]

# The report day: windows strictly inside these bounds count.
DAY_AFTER = "2026-05-05 00:00:00"
DAY_BEFORE = "2026-05-05 23:59:59"
# The day whose delivered counts are repaired.
REPAIRED_DAY = "2026-05-05"
# Slices into which words are shuffled before they are counted; Spark joins small
# ones up to its advisory partition size.  Up to 200, its shuffle writes words
# straight to their slices (spark.shuffle.sort.bypassMergeThreshold); with more, each
# task first holds and sorts the words of its whole input split in memory.
WORD_SLICES = 200


def decode_views(messages: DataFrame) -> DataFrame:
    """Leniently decoded page views; messages that are not JSON objects are
    skipped, the message id and arrival time are kept."""
    return codec.decode_lenient(
        messages.select(*MESSAGE_ID, "timestamp", "value"),
        "value", codec.VIEW_FIELDS, codec.VIEW_TIME_FORMATS,
    )


def views(spark: SparkSession, root: str) -> DataFrame:
    """All page-view messages that are JSON objects, leniently decoded."""
    use_utc(spark)
    return decode_views(read_table(spark, root, "view_messages"))


def timed_views(spark: SparkSession, root: str) -> DataFrame:
    """Decoded page views that carry a click time (the ones windows can hold)."""
    return views(spark, root).where(F.col("click_time").isNotNull())


def keyword_counts(view_rows: DataFrame, size: str = windows.WINDOW, slices: int = WORD_SLICES) -> DataFrame:
    """Word occurrences per window, province and sex (NULLs group as values).

    Most words occur once per window, so counting before the shuffle would hold
    nearly all words of an input file in memory and spare nothing.  The words are
    shuffled first, and each task counts one small part of them, however many
    shuffle partitions the session has.
    """
    exploded = words.explode_words(
        view_rows.select("province", "sex", "full_name", "click_time"), "full_name"
    )
    placed = exploded.select(*COUNT_KEYS, windows.tumble("click_time", size).alias("w")).hint(
        "rebalance", slices, "w", *COUNT_KEYS
    )
    return placed.groupBy("w", *COUNT_KEYS).agg(F.count(F.lit(1)).alias("ct")).select(
        *COUNT_KEYS, F.col("w.start").alias("stt"), F.col("w.end").alias("edt"), "ct"
    )


def unreadable(messages: DataFrame) -> DataFrame:
    """The messages (a table or a stream) that are not JSON objects."""
    return messages.where(~F.coalesce(codec.is_json_object("value"), F.lit(False))).select(
        *MESSAGE_ID, "value"
    )


def view_messages_unreadable(spark: SparkSession, root: str) -> DataFrame:
    """Messages lenient decoding skips: anything but a JSON object."""
    use_utc(spark)
    return unreadable(read_table(spark, root, "view_messages"))


def product_name_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per word of each decoded product name, with its 1-based position."""
    decoded = views(spark, root).select(*MESSAGE_ID, "full_name")
    return words.explode_words(decoded, "full_name", pos="pos").select(
        *MESSAGE_ID, "pos", "word"
    )


def product_name_upper(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded product name in full Unicode upper case."""
    return views(spark, root).select(
        *MESSAGE_ID, scalar.upper_text("full_name").alias("upper_name")
    )


def keyword_counts_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 30-second window, province and sex, late rows kept."""
    return keyword_counts(timed_views(spark, root))


def top_keywords_by_province(
    view_rows: DataFrame, after: str, before: str, n: int = 3,
    size: str = windows.WINDOW,
) -> DataFrame:
    """The n most frequent words of each province over the windows with
    ``stt > after`` and ``edt < before``.

    Summing per-window counts over windows and sexes equals counting the
    words of the messages whose window lies in range, so this counts once
    per (province, word) instead of materialising window counts first.  The
    click-time bounds implied by the window bounds prune rows before the
    words are split.  Rows come by province, then by rank (at most n rows
    per province, so the sort is small).
    """
    lo, hi = F.to_timestamp(F.lit(after)), F.to_timestamp(F.lit(before))
    w = windows.tumble("click_time", size)
    in_day = (
        view_rows.where((F.col("click_time") > lo) & (F.col("click_time") < hi))
        .select("province", "full_name", w.alias("w"))
        .where((F.col("w.start") > lo) & (F.col("w.end") < hi))
    )
    counts = (
        words.explode_words(in_day, "full_name")
        .groupBy("province", "word")
        .agg(F.count(F.lit(1)).alias("keywords_counts"))
    )
    top = ranking.top_n_per_group(
        counts,
        ["province"],
        [F.col("keywords_counts").desc(), F.col("word").asc()],
        n,
    )
    return top.select(
        "province", F.col("word").alias("keywords"), "keywords_counts"
    ).orderBy("province", F.col("keywords_counts").desc(), "keywords")


def province_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The three most counted words of each province over the windows inside
    the report day."""
    return top_keywords_by_province(timed_views(spark, root), DAY_AFTER, DAY_BEFORE)


def top_keywords_for_sex(view_rows: DataFrame, sex: str, k: int = 10) -> DataFrame:
    """The k most frequent words in views of one sex, over all windows."""
    counts = (
        words.explode_words(
            view_rows.where(F.col("sex") == F.lit(sex)).select("full_name"),
            "full_name",
        )
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )
    return ranking.top_k(
        counts, [F.col("total_count").desc(), F.col("word").asc()], k
    )


def female_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten most counted words in page views whose sex is 女."""
    return top_keywords_for_sex(timed_views(spark, root), scalar.FEMALE)


def late_view_report(spark: SparkSession, root: str) -> DataFrame:
    """Views a 2-second watermark would drop from 30-second windows when the
    topic is read in arrival order."""
    late = lateness.late_rows(
        timed_views(spark, root).select(*MESSAGE_ID, "timestamp", "click_time"),
        arrival=["timestamp", *MESSAGE_ID],
        event_time="click_time",
    )
    return late.select(*MESSAGE_ID, "click_time", "edt")


def insert_keyword_counts(spark: SparkSession, view_rows: DataFrame, table: str) -> None:
    """Create the named table of window word counts, kept in the shared work
    folder, and insert the counts of ``view_rows``."""
    spark.sql(
        f"CREATE TABLE {table} (province STRING, sex STRING, word STRING, stt TIMESTAMP, "
        f"edt TIMESTAMP, ct BIGINT) USING parquet LOCATION '{work_path(spark, table)}'"
    )
    spark.sql(f"INSERT INTO {table} SELECT province, sex, word, stt, edt, ct FROM {{counts}}",
              counts=keyword_counts(view_rows))


def top_stored_words(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` words with the largest summed counts of each province, as
    arrays per province unnested in step: ``province, rn, word, total_count``."""
    totals = counts.groupBy("province", "word").agg(F.sum("ct").alias("total_count"))
    best = arrays.group_array_limit(
        totals, ["province"], [-F.col("total_count"), F.col("word")], ["_rank", "word", "total_count"], n
    )
    return arrays.array_join_zip(best, ["_rank", "word", "total_count"]).withColumnRenamed("_rank", "rn")


def hot_word_reports(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The daily hot-word job: window counts inserted into a named table
    (``table``, which must not exist; a new name unless given), then the
    report per province and that of female visitors from the stored counts."""
    table = table or f"keyword_counts_{uuid.uuid4().hex[:12]}"
    insert_keyword_counts(spark, timed_views(spark, root), table)
    stored = spark.table(table)
    in_day = (F.col("stt") > F.to_timestamp(F.lit(DAY_AFTER))) & (F.col("edt") < F.to_timestamp(F.lit(DAY_BEFORE)))
    everywhere = stored.where(F.col("sex") == scalar.FEMALE).withColumn("province", F.lit(None).cast("string"))
    reports = {"province": top_stored_words(stored.where(in_day), 3), "female": top_stored_words(everywhere, 10)}
    columns = ["province", "rn", "word", "total_count"]
    first, second = [rows.select(F.lit(name).alias("report"), *columns) for name, rows in reports.items()]
    return first.unionByName(second)


def growing_words(view_rows: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` words of each day and province whose count grew most since the
    calendar day before: ``day, province, rn, word, total_count, growth``.

    Each day's count also stands, negated, on the next day, so one grouping
    gives the growth.  The first day with any view has nothing to compare with.
    """
    split = view_rows.select(
        F.to_date("click_time").alias("day"), "province", F.explode_outer(words.words("full_name")).alias("word")
    )
    # Views without a word count as word NULL: they still tell the first day.
    counts = saved(split.groupBy("day", "province", "word").agg(F.count(F.lit(1)).alias("ct")), "daily-words")
    none = F.lit(0).cast("bigint")
    on = lambda day, total, growth: F.struct(day.alias("day"), total.alias("total_count"), growth.alias("growth"))
    both_days = F.array(
        on(F.col("day"), F.col("ct"), F.col("ct")), on(F.date_add("day", 1), none, -F.col("ct"))
    )
    changes = (
        counts.where(F.col("word").isNotNull()).select("province", "word", F.inline(both_days))
        .groupBy("day", "province", "word")
        .agg(F.sum("total_count").alias("total_count"), F.sum("growth").alias("growth"))
    )
    grown = changes.where((F.col("growth") > 0) & (F.col("day") > counts.agg(F.min("day")).scalar()))
    order = [F.col("growth").desc(), F.col("word").asc()]
    return ranking.top_n_per_group(grown, ["day", "province"], order, n, "rn").select(
        "day", "province", "rn", "word", "total_count", "growth"
    )


def hot_word_trends(spark: SparkSession, root: str) -> DataFrame:
    """Words on the rise: per day and province, the three whose count grew most
    since the day before."""
    return growing_words(timed_views(spark, root))


def create_daily_counts(spark: SparkSession, table: str) -> str:
    """Create the named table of window word counts with one partition per day, in
    the shared work folder; returns that folder."""
    folder = work_path(spark, table)
    spark.sql(
        f"CREATE TABLE {table} (province STRING, sex STRING, word STRING, stt TIMESTAMP, edt TIMESTAMP, "
        f"ct BIGINT, day DATE) USING parquet PARTITIONED BY (day) LOCATION '{folder}'"
    )
    return folder


def recount_day(spark: SparkSession, view_rows: DataFrame, table: str, day: str) -> None:
    """Replace one day of a table made by ``create_daily_counts`` by counts over all
    views of that day.

    The counts go to a new folder, to which the day's partition is then pointed:
    readers see the old day or the new one, other days are not touched, and the
    old files stay for queries that still read them.
    """
    of_day = view_rows.where(F.to_date("click_time") == F.lit(day).cast("date"))
    folder = work_path(spark, f"{table}-{day}")
    keyword_counts(of_day).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (day = DATE'{day}')")
    spark.sql(f"ALTER TABLE {table} PARTITION (day = DATE'{day}') SET LOCATION '{folder}'")


def keyword_counts_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The delivered word counts (without late views) stored by day, then the
    report day recounted from all views and replaced in the stored table."""
    table = f"delivered_counts_{uuid.uuid4().hex[:12]}"
    create_daily_counts(spark, table)
    marked = lateness.mark_late(
        timed_views(spark, root), arrival=["timestamp", *MESSAGE_ID], event_time="click_time"
    )
    delivered = keyword_counts(marked.where(~F.col("late")).drop("edt"))
    spark.sql(f"INSERT INTO {table} SELECT *, to_date(stt) AS day FROM {{counts}}", counts=delivered)
    recount_day(spark, timed_views(spark, root), table, REPAIRED_DAY)
    return spark.table(table).select(*COUNT_KEYS, "stt", "edt", "ct")
