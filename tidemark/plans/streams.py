"""Streaming jobs.  Each reads its source tables as streams, runs until it
has processed everything they hold, and returns the table it wrote.  The
checkpoint and output live under the session's checkpoint folder, so a job
restarted on the same folders resumes instead of starting over."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import codec, packed, words
from tidemark.functions.sql import register_functions
from tidemark.operators import arrays, asof, lookup
from tidemark.plans import bids as bid_jobs
from tidemark.plans import lookups as lookup_jobs
from tidemark.plans import views as view_jobs
from tidemark.plans.store import STRING_COLUMNS
from tidemark.session import use_utc, work_path
from tidemark.sources import keyed, messages, replay
from tidemark.sources.tables import read_table
from tidemark.streaming import aggregate, changelog_sink, runner, scoreboard, write_through
from tidemark.streaming import windows as stream_windows

BID_TOPICS = ["bids_primary", "bids_backup"]
PAGE_VIEW_TOPIC = "page_view_events"
PLACE_COUNTS = ["firsts", "seconds", "thirds"]


class _Run:
    """Output and checkpoint folders of one run of a job: ``run_dir`` when
    given (running again on it resumes from its checkpoint), else a new
    folder under the session's checkpoint root."""

    def __init__(self, spark: SparkSession, name: str, run_dir: str | None = None):
        base = run_dir.rstrip("/") if run_dir else work_path(spark, name)
        self.out = f"{base}/table"
        self.checkpoint = f"{base}/checkpoint"
        self.base = base


def bid_topics_read(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Both bid topics read as one stream of message texts."""
    use_utc(spark)
    run = _Run(spark, "bid_topics", run_dir)
    stream = messages.of_topics(messages.table_stream(spark, root, "bid_messages"), BID_TOPICS)
    runner.append_files(
        stream.select("topic", "partition", "offset", "value"), run.out, run.checkpoint
    )
    return spark.read.parquet(run.out)


def bid_topics_replay(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Both bid topics merged into one replay topic in order of arrival, so that a
    stream over it (``replay`` under the run folder) gets the messages as they first
    came; returns them with their position ``replay_offset``."""
    use_utc(spark)
    run = _Run(spark, "bid_replay", run_dir)
    bids = messages.of_topics(read_table(spark, root, "bid_messages"), BID_TOPICS)
    replay.publish(bids, f"{run.base}/replay")
    topic = spark.read.parquet(f"{run.base}/replay/batch=*")
    return replay.numbered(topic).select("replay_offset", "topic", "partition", "offset", "timestamp", "value")


def view_messages_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """Page-view messages decoded leniently and appended as typed rows."""
    use_utc(spark)
    run = _Run(spark, "view_ingest", run_dir)
    decoded = view_jobs.decode_views(
        messages.table_stream(spark, root, "view_messages", max_files_per_trigger)
    )
    runner.append_files(
        decoded.select(*view_jobs.MESSAGE_ID, *view_jobs.VIEW_COLUMNS), run.out, run.checkpoint
    )
    return spark.read.parquet(run.out)


def page_views_once_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                           run_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Page views streamed into a named table (a new name unless given) in which each
    view appears once, however often its message was delivered.

    The stream's state holds a digest of every message text seen.  Messages
    that are not JSON objects go to ``<table>_unreadable`` with their topic,
    partition and offset, for repair."""
    use_utc(spark)
    run = _Run(spark, "views_once", run_dir)
    table = table or f"page_views_{uuid.uuid4().hex[:12]}"
    arriving = lambda: messages.table_stream(spark, root, "view_messages", max_files_per_trigger)

    unreadable = view_jobs.unreadable(arriving())
    runner.append_table(unreadable, f"{table}_unreadable", f"{run.base}/unreadable", f"{run.checkpoint}-unreadable")

    digest = F.unhex(F.sha2("value", 256))
    once = arriving().where(F.col("value").isNotNull()).withColumn("_digest", digest).dropDuplicates(["_digest"])
    runner.append_table(view_jobs.decode_views(once).select(*view_jobs.VIEW_COLUMNS), table, run.out, run.checkpoint)
    return spark.table(table)


def keyword_window_counts(spark: SparkSession, root: str,
                          max_files_per_trigger: int | None = None,
                          run_dir: str | None = None) -> DataFrame:
    """Word counts per closed 30-second window, province and sex, appended
    as windows close under a 2-second watermark."""
    use_utc(spark)
    run = _Run(spark, "keyword_counts", run_dir)
    decoded = view_jobs.decode_views(
        replay.ordered_stream(spark, root, "view_messages", run.base, max_files_per_trigger)
    )
    timed = decoded.where(F.col("click_time").isNotNull())
    exploded = words.explode_words(
        timed.select("province", "sex", "full_name", "click_time"), "full_name"
    )
    counts = stream_windows.watermarked_counts(exploded, view_jobs.COUNT_KEYS)
    runner.append_files(counts, run.out, run.checkpoint)
    return spark.read.parquet(run.out).select(*view_jobs.COUNT_KEYS, "stt", "edt", "ct")


def _top_price_rows(sums: DataFrame) -> DataFrame:
    """Top three suppliers of each closed window, in the columns of the
    top-price table (price, supplier, start, end)."""
    top = bid_jobs.rank_window_suppliers(sums)
    return top.select(
        F.col("total").cast("double").alias("price"), "supplier",
        F.col("stt").alias("start"), F.col("edt").alias("end"),
    )


def supplier_window_top3(spark: SparkSession, root: str,
                         max_files_per_trigger: int | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """Bids from both topics, summed per closed 30-second window and
    supplier, the top three of each window appended to the top-price table."""
    use_utc(spark)
    run = _Run(spark, "supplier_top3", run_dir)
    stream = messages.of_topics(
        replay.ordered_stream(spark, root, "bid_messages", run.base, max_files_per_trigger), BID_TOPICS
    )
    sums = stream_windows.watermarked_sums(
        bid_jobs.decode_bids(stream), "supplier", "price", "bidtime"
    )
    stream_windows.top_n_sink(sums, _top_price_rows, run.out, run.checkpoint)
    return runner.read_batches(spark, run.out).select(
        "price", "supplier", F.col("start").alias("stt"), F.col("end").alias("edt")
    )


def supplier_lead_counts_stream(spark: SparkSession, root: str,
                                max_files_per_trigger: int | None = None,
                                run_dir: str | None = None, span: str = "5 minutes") -> DataFrame:
    """How often each supplier came first, second and third in the 30-second windows
    of every closed ``span``, and its spend there: the top three as a stream, counted
    by a further windowed aggregation."""
    use_utc(spark)
    run = _Run(spark, "supplier_leads", run_dir)
    stream = messages.of_topics(
        replay.ordered_stream(spark, root, "bid_messages", run.base, max_files_per_trigger), BID_TOPICS
    )
    top = stream_windows.top_n_lists(bid_jobs.decode_bids(stream), "supplier", "price", "bidtime")
    places = arrays.flatten_ranked(top, "top")
    held = [F.count_if(F.col("rank") == i).alias(name) for i, name in enumerate(PLACE_COUNTS, 1)]
    spans = places.groupBy(F.window(F.window_time("w"), span).alias("span"), "supplier").agg(
        *held, F.sum("total").cast("double").alias("total")
    )
    counted = spans.select("supplier", F.col("span.start").alias("stt"), F.col("span.end").alias("edt"), *PLACE_COUNTS, "total")
    runner.append_files(counted, run.out, run.checkpoint)
    return spark.read.parquet(run.out)


def supplier_scoreboard_store(spark: SparkSession, root: str,
                              max_files_per_trigger: int | None = None,
                              run_dir: str | None = None) -> DataFrame:
    """How many 30-second windows each supplier holds first, second and third place
    in, and its spend there, kept up to date in the keyed store while bids arrive.

    Late bids count: places that they overturn are withdrawn."""
    use_utc(spark)
    run = _Run(spark, "supplier_scores", run_dir)
    stream = messages.of_topics(messages.table_stream(spark, root, "bid_messages", max_files_per_trigger), BID_TOPICS)
    board = scoreboard.Scoreboard(spark, run.base, n=len(PLACE_COUNTS))
    scoreboard.keep_scores(board, bid_jobs.decode_bids(stream), "supplier", "price", "bidtime", run.checkpoint)
    counts = [F.col(f"rank_{i}").alias(name) for i, name in enumerate(PLACE_COUNTS, 1)]
    return board.scores().select(F.col("name").alias("supplier"), *counts, F.col("total").cast("double").alias("total"))


def supplier_window_aggregate_stream(spark: SparkSession, root: str,
                                     max_files_per_trigger: int | None = None,
                                     run_dir: str | None = None,
                                     summary: aggregate.Aggregate = aggregate.PRICE_SUM) -> DataFrame:
    """Bids of each closed 30-second window and supplier summarised by an
    aggregate that the caller defines, the price sum unless given."""
    use_utc(spark)
    run = _Run(spark, "supplier_aggregate", run_dir)
    stream = messages.of_topics(
        replay.ordered_stream(spark, root, "bid_messages", run.base, max_files_per_trigger), BID_TOPICS
    )
    closed = aggregate.watermarked_aggregate(bid_jobs.decode_bids(stream), "supplier", "price", "bidtime", summary)
    runner.append_files(closed.withColumnRenamed("result", "price"), run.out, run.checkpoint)
    return spark.read.parquet(run.out).select("price", "supplier", "stt", "edt")


def province_hot_words_store(spark: SparkSession, root: str,
                             max_files_per_trigger: int | None = None,
                             run_dir: str | None = None) -> DataFrame:
    """The three most counted words of each province, kept up to date in a
    string table (``key, value``) for lookups.

    The stream's state holds the count of every province and word.  Counts only
    grow, so a province's new top three are among its old ones and the words
    counted in the batch; the table never reads the other words."""
    use_utc(spark)
    run = _Run(spark, "province_words", run_dir)
    decoded = view_jobs.decode_views(messages.table_stream(spark, root, "view_messages", max_files_per_trigger))
    named = decoded.where(F.col("province").isNotNull()).select("province", "full_name")
    counts = words.explode_words(named, "full_name").groupBy("province", "word").agg(F.count(F.lit(1)).alias("ct"))
    keyed.begin(spark.createDataFrame([], "key string, value string, word array<string>, ct array<bigint>"), run.out)

    def rank(batch: DataFrame, batch_id: int) -> None:
        before = keyed.newest(spark, run.out, below=batch_id).select(F.col("key").alias("province"), "word", "ct")
        known = batch.select("province", "word", "ct").unionByName(arrays.array_join_zip(before, ["word", "ct"]))
        newest = known.groupBy("province", "word").agg(F.max("ct").alias("ct"))
        top = arrays.group_array_limit(newest, ["province"], [-F.col("ct"), F.col("word")], ["word", "ct"], 3)
        text = F.concat_ws(",", "province", "word")
        # Always run, also when replayed, so that the batch's state is committed.
        keyed.write_numbered(
            top.select(F.col("province").alias("key"), text.alias("value"), "word", "ct"), run.out, batch_id
        )

    runner.each_batch(counts, rank, run.checkpoint, output_mode="update")
    return keyed.newest(spark, run.out).select("key", "value")


def _as_published(spark: SparkSession, page_views: DataFrame) -> DataFrame:
    """Page views (a table or a stream) with sex decoded by the SQL function
    ``sex_trans`` and the JSON message text in ``value``."""
    register_functions(spark)
    decoded = spark.sql(
        "SELECT product_id, sex_trans(sex) AS sex, province, full_name, click_time FROM {pv}", pv=page_views
    )
    return decoded.withColumn("value", codec.encode_json(*view_jobs.VIEW_COLUMNS))


def published_page_views(spark: SparkSession, root: str) -> DataFrame:
    """All page views with their message text."""
    use_utc(spark)
    return _as_published(spark, read_table(spark, root, "page_views"))


def page_view_publish_stream(spark: SparkSession, root: str,
                             max_files_per_trigger: int | None = None,
                             run_dir: str | None = None) -> DataFrame:
    """Page views published as they arrive, one JSON message each, to the
    page-view topic; returns the messages read back, with their fields."""
    use_utc(spark)
    run = _Run(spark, "page_view_topic_stream", run_dir)
    rows = _as_published(spark, messages.table_stream(spark, root, "page_views", max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sent = messages.as_messages(batch, F.col("value"), PAGE_VIEW_TOPIC, batch_id)
        runner.write_batch(sent, run.out, batch_id)

    runner.each_batch(rows.select("value"), publish, run.checkpoint)
    topic = runner.read_batches(spark, run.out).select("value", F.col("value").alias("message"))
    decoded = codec.decode_lenient(topic, "message", codec.VIEW_FIELDS, codec.VIEW_TIME_FORMATS)
    return decoded.select(*view_jobs.VIEW_COLUMNS, "value")


def page_view_publish(spark: SparkSession, root: str) -> DataFrame:
    """Every page view published as one JSON message to the page-view topic
    folder; returns the published rows with their message text."""
    out = published_page_views(spark, root)
    folder = work_path(spark, "page_view_topic")
    messages.publish_to_folder(messages.as_messages(out, F.col("value"), PAGE_VIEW_TOPIC), folder)
    return out


def page_view_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """The hot-word job end to end: publish the page views as JSON messages,
    read the topic back, count words per 30-second window, province and sex,
    and append the counts to the keyword-count table."""
    out = published_page_views(spark, root)
    folder = work_path(spark, "page_view_topic")
    messages.publish_to_folder(messages.as_messages(out, F.col("value"), PAGE_VIEW_TOPIC), folder)
    topic = messages.of_topics(spark.read.parquet(folder), [PAGE_VIEW_TOPIC])
    timed = view_jobs.decode_views(topic).where(F.col("click_time").isNotNull())
    counts = view_jobs.keyword_counts(timed)
    table = work_path(spark, "keyword_count_table")
    counts.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def lookup_cached_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """Probe stream enriched from the string values of a snapshot frozen
    when the job first starts; a restart on the same run folder keeps the
    frozen copy."""
    use_utc(spark)
    run = _Run(spark, "lookup_cached", run_dir)
    frozen = f"{run.base}/frozen"
    frozen_table = lookup.keyed_table(read_table(spark, root, "store_snapshot"), "string")
    keyed.write_version(frozen_table, frozen, 0)
    stream = messages.table_stream(
        spark, root, "lookup_probes", max_files_per_trigger
    ).select("probe_id", "store_key")
    enriched = lookup.lookup(stream, keyed.read_version(spark, frozen, 0), "store_key", "string")
    runner.append_files(enriched.select("probe_id", "store_key", "value"), run.out, run.checkpoint)
    return spark.read.parquet(run.out)


def lookup_as_of_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                        run_dir: str | None = None) -> DataFrame:
    """Probe stream enriched with each key's string value as the store stood
    at the probe's time; every batch reads the store tables afresh."""
    use_utc(spark)
    run = _Run(spark, "lookup_as_of", run_dir)
    stream = messages.table_stream(spark, root, "lookup_probes", max_files_per_trigger).select(
        "probe_id", "probe_time", "store_key"
    )

    def enrich(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("probe_time")).first()[0]
        if latest is None:
            runner.write_batch(batch.select("probe_id", "store_key", F.lit(None).cast("string").alias("value")),
                               run.out, batch_id)
            return
        snapshot = read_table(spark, root, "store_snapshot")
        # Only changes up to the batch's latest probe can matter; the bound
        # reaches the Parquet scan, which skips row groups past it.
        changes = read_table(spark, root, "store_changes").where(F.col("ts") <= F.lit(latest))
        keys = batch.select(F.col("store_key").alias("key")).where("key IS NOT NULL").distinct()
        relevant = changes.join(keys, "key", "left_semi")
        enriched = asof.string_value_as_of(batch, snapshot, relevant, STRING_COLUMNS)
        runner.write_batch(enriched.select("probe_id", "store_key", "value"), run.out, batch_id)

    runner.each_batch(stream, enrich, run.checkpoint)
    return runner.read_batches(spark, run.out).select("probe_id", "store_key", "value")


def _write_through(spark: SparkSession, root: str, max_files_per_trigger: int | None, run_dir: str | None,
                   hash_values: bool = False, strategy: str = "always") -> DataFrame:
    use_utc(spark)
    run = _Run(spark, "write_through", run_dir)
    snapshot = read_table(spark, root, "store_snapshot")
    start = lookup_jobs.hash_store(snapshot) if hash_values else lookup_jobs.string_store(snapshot)
    u = packed.unpack("packed")
    payload = "fields" if hash_values else "value"
    probes = messages.table_stream(spark, root, "lookup_probes", max_files_per_trigger).select(
        "probe_id", "probe_time", u["key"].alias("lookup_key"), u[payload].alias(payload)
    )
    write_through.write_through_stream(
        spark, probes, start, hash_values, run.out, f"{run.base}/store", run.checkpoint, strategy
    )
    return write_through.enriched_rows(spark, run.out)


def lookup_write_through_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                run_dir: str | None = None) -> DataFrame:
    """Probe stream reading the value last stored under its key, then
    storing its own value (always overwriting).  The store's versions lie in
    ``store`` under the run folder."""
    return _write_through(spark, root, max_files_per_trigger, run_dir)


def lookup_put_if_absent_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                run_dir: str | None = None) -> DataFrame:
    """Probe stream reading the first value ever stored under its key, storing
    its own only when the key is new."""
    return _write_through(spark, root, max_files_per_trigger, run_dir, strategy="if_absent")


def lookup_hash_write_through_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                     run_dir: str | None = None) -> DataFrame:
    """Probe stream reading the field map built from all earlier writes to
    its key, then merging its own fields in."""
    return _write_through(spark, root, max_files_per_trigger, run_dir, hash_values=True)


def _changelog_sink(spark: SparkSession, root: str, kind: str, max_files_per_trigger: int | None,
                    run_dir: str | None, ttl_seconds: int | None = None) -> DataFrame:
    use_utc(spark)
    run = _Run(spark, f"store_{kind}_sink", run_dir)
    snapshot = read_table(spark, root, "store_snapshot")
    if kind == "hash":
        start = lookup_jobs.hash_store(snapshot)
    else:
        start = lookup.keyed_table(snapshot, "list").where(F.size("value") > 0)
    changes = messages.table_stream(spark, root, "store_changes", max_files_per_trigger)
    changelog_sink.apply_changelog(spark, changes, start, kind, run.base, run.checkpoint, ttl_seconds)
    return changelog_sink.VersionedSink(spark, run.base, kind, ttl_seconds).table()


def store_changelog_sink(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """The store changelog streamed into the hash table that starts from the
    snapshot, one table version per batch."""
    return _changelog_sink(spark, root, "hash", max_files_per_trigger, run_dir)


def store_list_changelog_sink(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                              run_dir: str | None = None) -> DataFrame:
    """The store changelog streamed into the list table that starts from the
    snapshot, one table version per batch."""
    return _changelog_sink(spark, root, "list", max_files_per_trigger, run_dir)


def store_expiring_changelog_sink(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                  run_dir: str | None = None, ttl_seconds: int = 3600) -> DataFrame:
    """The hash table where every write restarts its key's expiry: the keys
    still alive at the newest change, with the time at which they expire."""
    return _changelog_sink(spark, root, "hash", max_files_per_trigger, run_dir, ttl_seconds)


# The hot-word count as SQL text, over a page-view table bound as {pv}; the words
# are shuffled into {slices} slices before they are counted.
KEYWORD_COUNTS_SQL = """
SELECT province, sex, word, win.start AS stt, win.end AS edt, count(*) AS ct
FROM (
  SELECT /*+ REBALANCE({slices}, win, province, sex, word) */ win, province, sex, w.word AS word
  FROM (
    SELECT province, sex_trans(sex) AS sex, full_name,
           window(click_time, '30 seconds') AS win
    FROM {pv}
  ) v, LATERAL wordsplit(v.full_name) w
) words
GROUP BY win, province, sex, word
"""


def page_view_keyword_counts_sql(spark: SparkSession, root: str) -> DataFrame:
    """The hot-word count written as Spark SQL: ``sex_trans`` decodes sex and
    ``LATERAL wordsplit`` splits product names, per 30-second window,
    province and sex."""
    use_utc(spark)
    register_functions(spark)
    page_views = read_table(spark, root, "page_views")
    return spark.sql(KEYWORD_COUNTS_SQL, pv=page_views, slices=view_jobs.WORD_SLICES).select(
        *view_jobs.COUNT_KEYS, "stt", "edt", "ct"
    )
