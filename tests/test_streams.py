"""Streams: restart from the checkpoint, arrival order, late rows, and the
streamed jobs against their batch counterparts."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, rows_of
from tests.streams_helpers import write_messages, write_table
from tidemark.plans import bids as bid_jobs
from tidemark.plans import check_sql, streams, views
from tidemark.sources import messages, replay
from tidemark.streaming import aggregate, changelog_sink, runner, scoreboard
from tidemark.streaming import windows as stream_windows

BASE = dt.datetime(2022, 1, 26, 10, 0, 0)


def at(minute, second):
    return BASE + dt.timedelta(minutes=minute, seconds=second)


def bid(t, supplier, price):
    return json.dumps({"bidtime": t.strftime("%Y-%m-%d %H:%M:%S"), "price": price, "supplier": supplier})


def test_topics_resume_from_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="topics-in-")
    work = tempfile.mkdtemp(prefix="topics-out-")
    out, cp = f"{work}/table", f"{work}/cp"
    first = [("bids_primary", 0, i, at(0, i), bid(at(0, i), "a", 1.0)) for i in range(5)]
    write_messages(f"{root}/bid_messages.parquet", first)

    def run():
        stream = messages.of_topics(messages.table_stream(spark, root, "bid_messages"), streams.BID_TOPICS)
        runner.append_files(stream.select("topic", "partition", "offset", "value"), out, cp)

    run()
    second = [("bids_backup", 1, i, at(1, i), bid(at(1, i), "b", 2.0)) for i in range(3)]
    other = [("elsewhere", 0, 99, at(1, 0), bid(at(1, 0), "c", 3.0))]
    write_messages(f"{root}/bid_messages-00001.parquet", second + other)
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("topic", "partition", "offset").collect())
    want = sorted((t, p, o) for t, p, o, _, _ in first + second)
    assert got == want


def test_top3_with_late_rows_one_file_per_batch(spark):
    # Hand-made bids; each file is one micro-batch in arrival order.
    files = [
        [(at(53, 0), "Alice", 10.0), (at(53, 10), "Bob", 30.0), (at(53, 29), "Carol", 30.0),
         (at(53, 15), "Joe", 5.0), (at(53, 31), "Jane", 7.0)],
        [(at(53, 5), "Alice", 25.0)],
        [(at(53, 32), "Jack", 8.0)],
        [(at(53, 20), "Joe", 100.0)],
        [(at(53, 21), "Joe", 200.0)],
        [(at(55, 0), "Alex", 1.0)],
    ]
    root = tempfile.mkdtemp(prefix="top3-")
    folder = f"{root}/in"
    os.makedirs(folder)
    offset = 0
    for i, rows in enumerate(files):
        msgs = []
        for t, s, p in rows:
            msgs.append(("bids_primary", 0, offset, t, bid(t, s, p)))
            offset += 1
        write_messages(f"{folder}/part-{i:03d}.parquet", msgs)
    schema = spark.read.parquet(folder).schema
    stream = messages.folder_stream(spark, folder, schema, max_files_per_trigger=1)
    sums = stream_windows.watermarked_sums(bid_jobs.decode_bids(stream), "supplier", "price", "bidtime")
    stream_windows.top_n_sink(sums, streams._top_price_rows, f"{root}/out", f"{root}/cp")
    got = sorted(
        (r.start.strftime("%M:%S"), r.supplier, r.price)
        for r in runner.read_batches(spark, f"{root}/out").collect()
    )
    assert got == [
        ("53:00", "Alice", 35.0), ("53:00", "Bob", 30.0), ("53:00", "Joe", 105.0),
        ("53:30", "Jack", 8.0), ("53:30", "Jane", 7.0),
    ]


CHANGE_FIELDS = [
    ("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("op", pa.string()),
    ("key", pa.string()), ("col_a", pa.string()), ("col_b", pa.string()),
    ("fields", pa.map_(pa.string(), pa.string())), ("items", pa.list_(pa.string())),
]


def _changes_table(rows):
    cols = {name: [] for name, _ in CHANGE_FIELDS}
    for seq, op, key, fields, items in rows:
        cols["seq"].append(seq)
        cols["ts"].append(dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seq))
        cols["op"].append(op)
        cols["key"].append(key)
        cols["col_a"].append(None)
        cols["col_b"].append(None)
        cols["fields"].append(None if fields is None else list(fields.items()))
        cols["items"].append(items)
    return pa.table({n: pa.array(cols[n], t) for n, t in CHANGE_FIELDS})


def test_changelog_sink_out_of_order_and_restart(spark):
    # Changes arrive out of seq order across batches and one is replayed.
    batches = [
        [(3, "+U", "a", {"g": "2"}, ["q", "r"]), (1, "+I", "a", {"f": "1"}, ["p", "q"])],
        [(5, "-D", "b", None, None), (2, "-U", "a", {"f": "1"}, ["p", "q"])],
        [(4, "+I", "b", {"f": "1"}, ["p"]), (6, "+I", "b", {"h": "3"}, ["s"]),
         (3, "+U", "a", {"g": "2"}, ["q", "r"])],
        [(7, "+I", "s", {"x": "1"}, ["y"]), (8, "-D", "gone", None, None)],
    ]
    root = tempfile.mkdtemp(prefix="sink-in-")
    work = tempfile.mkdtemp(prefix="sink-out-")
    start_hash = spark.createDataFrame(
        [("s", {"x": "0", "z": "9"}), ("gone", {"k": "v"})], "key string, value map<string,string>"
    )
    start_list = spark.createDataFrame(
        [("s", ["h1", "h2"]), ("gone", ["k"])], "key string, value array<string>"
    )
    write_table(f"{root}/store_changes.parquet", _changes_table(batches[0]))
    for kind, start in (("hash", start_hash), ("list", start_list)):
        base, cp = f"{work}/{kind}", f"{work}/{kind}-cp"

        def run():
            stream = messages.table_stream(spark, root, "store_changes", max_files_per_trigger=1)
            changelog_sink.apply_changelog(spark, stream, start, kind, base, cp)

        run()
        for i, rows in enumerate(batches[1:], start=1):
            path = f"{root}/store_changes-{i:04d}.parquet"
            if not os.path.exists(path):
                write_table(path, _changes_table(rows))
            if i == 2:
                run()  # a restart in the middle
        run()
        got = {r.key: r.value for r in changelog_sink.VersionedSink(spark, base, kind).table().collect()}
        if kind == "hash":
            assert got == {"a": {"f": "1", "g": "2"}, "b": {"h": "3"}, "s": {"x": "1", "z": "9"}}
        else:
            assert got == {"a": ["r", "q", "q", "p"], "b": ["s"], "s": ["y", "h1", "h2"]}


def _replay_in_arrival_order(data_dir, name, parts):
    """Copy a table into a new folder as ``parts`` files in arrival order."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/sf0.01/{name}.parquet").sort_by(
        [("timestamp", "ascending"), ("topic", "ascending"), ("partition", "ascending"), ("offset", "ascending")]
    )
    root = tempfile.mkdtemp(prefix="replay-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        piece = table.slice(i * step, step)
        path = f"{root}/{name}.parquet" if i == 0 else f"{root}/{name}-{i:03d}.parquet"
        pq.write_table(piece, path)
        # A file stream takes files in order of modification time.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def _check_keyword_bounds(spark, root, streamed_df):
    streamed = {}
    for r in streamed_df.collect():
        cell = (r.province, r.sex, r.word, r.stt)
        assert cell not in streamed, f"cell counted twice: {cell}"
        streamed[cell] = r.ct
    upper = {
        (r.province, r.sex, r.word, r.stt): r.ct
        for r in views.keyword_counts_all_rows(spark, root).collect()
    }
    late = views.late_view_report(spark, root).select("topic", "partition", "offset")
    on_time = views.timed_views(spark, root).join(late, ["topic", "partition", "offset"], "left_anti")
    lower = {
        (r.province, r.sex, r.word, r.stt): r.ct for r in views.keyword_counts(on_time).collect()
    }
    newest = views.timed_views(spark, root).agg(F.max("click_time")).first()[0]
    for cell, ct in streamed.items():
        assert lower.get(cell, 0) <= ct <= upper[cell]
    for cell, ct in lower.items():
        if cell[3] + dt.timedelta(seconds=30) <= newest - dt.timedelta(seconds=2):
            assert cell in streamed
    return streamed, upper


def _check_top3_bounds(spark, root, streamed_df):
    streamed = {}
    for r in streamed_df.collect():
        rows = streamed.setdefault(r.stt, {})
        assert r.supplier not in rows, f"placement repeated: {r.stt} {r.supplier}"
        rows[r.supplier] = r.price
    batch = {}
    for r in bid_jobs.supplier_window_top3_batch(spark, root).collect():
        batch.setdefault(r.stt, {})[r.supplier] = r.price
    all_bids = bid_jobs.bids(spark, root)
    newest = all_bids.agg(F.max("bidtime")).first()[0]
    late = bid_jobs.late_bid_report(spark, root).select("topic", "partition", "offset")
    late_windows = {r.edt - dt.timedelta(seconds=30) for r in bid_jobs.late_bid_report(spark, root).collect()}
    sums = lambda df: {
        (r.stt, r.supplier): float(r.total) if r.total is not None else None
        for r in bid_jobs.supplier_sums(df).collect()
    }
    upper = sums(all_bids)
    lower = sums(all_bids.join(late, ["topic", "partition", "offset"], "left_anti"))
    for stt, rows in batch.items():
        closed = stt + dt.timedelta(seconds=30) <= newest - dt.timedelta(seconds=2)
        if stt not in late_windows and closed:
            assert streamed[stt] == rows
    for stt, rows in streamed.items():
        assert len(rows) <= 3
        for supplier, price in rows.items():
            lo, hi = lower.get((stt, supplier)) or 0.0, upper[(stt, supplier)]
            if price is not None:
                assert lo - 1e-6 <= price <= hi + 1e-6
        shown = [p for p in rows.values() if p is not None]
        for (w, supplier), lo in lower.items():
            if w == stt and supplier not in rows and lo:
                assert len(rows) == 3 and shown and lo <= min(shown) + 1e-6


@pytest.mark.parametrize("parts", [1, 6])
def test_keyword_window_counts_within_bounds(spark, data_dir, parts):
    root = _replay_in_arrival_order(data_dir, "view_messages", parts)
    streamed, upper = _check_keyword_bounds(
        spark, root, streams.keyword_window_counts(spark, root, max_files_per_trigger=1)
    )
    if parts > 1:
        assert sum(streamed.values()) < sum(upper.values())


@pytest.mark.parametrize("parts", [1, 6])
def test_supplier_window_top3_within_bounds(spark, data_dir, parts):
    root = _replay_in_arrival_order(data_dir, "bid_messages", parts)
    _check_top3_bounds(spark, root, streams.supplier_window_top3(spark, root, max_files_per_trigger=1))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_page_view_publish_round_trip(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    df = streams.page_view_publish(spark, root)
    schema = "product_id int, sex string, province string, full_name string, click_time string"
    parsed = df.select("*", F.from_json("value", schema).alias("m"))
    bad = parsed.where(
        ~F.col("m.product_id").eqNullSafe(F.col("product_id"))
        | ~F.col("m.sex").eqNullSafe(F.col("sex"))
        | ~F.col("m.province").eqNullSafe(F.col("province"))
        | ~F.col("m.full_name").eqNullSafe(F.col("full_name"))
        | ~F.col("m.click_time").eqNullSafe(F.date_format("click_time", "yyyy-MM-dd HH:mm:ss.SSS"))
    )
    assert bad.count() == 0
    assert df.count() == spark.read.parquet(f"{root}/page_views.parquet").count()
    keys = parsed.select(F.json_object_keys("value").alias("k")).distinct().collect()
    assert {tuple(r.k) for r in keys} == {("product_id", "sex", "province", "full_name", "click_time")}


def _probe_rows(rows):
    t0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    return pa.table({
        "probe_id": pa.array([r[0] for r in rows], pa.int64()),
        "probe_time": pa.array([t0 + dt.timedelta(seconds=r[1]) for r in rows], pa.timestamp("us", tz="UTC")),
        "store_key": pa.array([None] * len(rows), pa.string()),
        "packed": pa.array([r[2] for r in rows], pa.string()),
        "page": pa.array(["/"] * len(rows), pa.string()),
    })


def _split_table(data_dir, name, parts, order):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/sf0.01/{name}.parquet").sort_by([(c, "ascending") for c in order])
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _place(root, name, pieces):
    import pyarrow.parquet as pq

    for i, piece in enumerate(pieces):
        path = f"{root}/{name}.parquet" if i == 0 else f"{root}/{name}-{i:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(piece, path)
            # A file stream takes files in order of modification time.
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


ARRIVAL = ["timestamp", "topic", "partition", "offset"]


def test_streams_survive_restarts(spark, data_dir):
    """A run restarted after every file neither loses nor repeats rows.

    Ingest must equal an uninterrupted run exactly.  For the watermark jobs a
    restart ends with a batch that moves the watermark on, so a restarted run
    may drop a few more late rows than an uninterrupted one; both must stay
    within the bounds that late rows allow, with no cell counted twice.
    """
    for name, job, check in (
        ("view_messages", streams.view_messages_ingest, None),
        ("view_messages", streams.keyword_window_counts, _check_keyword_bounds),
        ("bid_messages", streams.supplier_window_top3, _check_top3_bounds),
    ):
        pieces = _split_table(data_dir, name, 4, ARRIVAL)
        root, run_dir = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="run-")
        for upto in range(1, 5):
            _place(root, name, pieces[:upto])
            restarted = job(spark, root, max_files_per_trigger=1, run_dir=run_dir)
        if check is None:
            whole_root = tempfile.mkdtemp(prefix="whole-")
            _place(whole_root, name, pieces)
            whole = job(spark, whole_root, max_files_per_trigger=1)
            assert sorted(map(tuple, restarted.collect())) == sorted(map(tuple, whole.collect()))
        else:
            check(spark, root, restarted)


def test_strict_bid_stream_fails_on_unreadable_message(spark):
    root = tempfile.mkdtemp(prefix="bad-")
    rows = [("bids_primary", 0, 0, at(0, 1), bid(at(0, 1), "a", 1.0)), ("bids_primary", 0, 1, at(0, 2), "{oops")]
    write_messages(f"{root}/bid_messages.parquet", rows)
    with pytest.raises(Exception):
        streams.supplier_window_top3(spark, root)


def _snapshot_table(rows):
    return pa.table({
        "key": pa.array([r[0] for r in rows], pa.string()),
        "kind": pa.array(["string"] * len(rows), pa.string()),
        "text_value": pa.array([r[1] for r in rows], pa.string()),
        "fields": pa.array([None] * len(rows), pa.map_(pa.string(), pa.string())),
        "items": pa.array([None] * len(rows), pa.list_(pa.string())),
        "scored": pa.array([None] * len(rows), pa.list_(pa.struct([("score", pa.float64()), ("member", pa.string())]))),
    })


def _probes(rows):
    t0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    return pa.table({
        "probe_id": pa.array([r[0] for r in rows], pa.int64()),
        "probe_time": pa.array([t0 + dt.timedelta(seconds=r[1]) for r in rows], pa.timestamp("us", tz="UTC")),
        "store_key": pa.array([r[2] for r in rows], pa.string()),
        "packed": pa.array([r[2] for r in rows], pa.string()),
        "page": pa.array(["/"] * len(rows), pa.string()),
    })


def test_cached_lookup_keeps_the_snapshot_of_job_start(spark):
    root, run_dir = tempfile.mkdtemp(prefix="cache-in-"), tempfile.mkdtemp(prefix="cache-run-")
    write_table(f"{root}/store_snapshot.parquet", _snapshot_table([("k", "old")]))
    write_table(f"{root}/lookup_probes.parquet", _probes([(1, 1, "k"), (2, 2, "n")]))
    streams.lookup_cached_stream(spark, root, run_dir=run_dir)
    # The store changes and more probes arrive; the running job does not see the change.
    write_table(f"{root}/store_snapshot-001.parquet", _snapshot_table([("n", "new")]))
    write_table(f"{root}/lookup_probes-001.parquet", _probes([(3, 3, "k"), (4, 4, "n")]))
    got = {r.probe_id: r.value for r in streams.lookup_cached_stream(spark, root, run_dir=run_dir).collect()}
    assert got == {1: "old", 2: None, 3: "old", 4: None}


def test_as_of_lookup_sees_changes_written_later(spark):
    root, run_dir = tempfile.mkdtemp(prefix="asof-in-"), tempfile.mkdtemp(prefix="asof-run-")
    write_table(f"{root}/store_snapshot.parquet", _snapshot_table([("k", "old")]))
    write_table(f"{root}/store_changes.parquet", _changes_table([]))
    write_table(f"{root}/lookup_probes.parquet", _probes([(1, 1, "k")]))
    streams.lookup_as_of_stream(spark, root, run_dir=run_dir)
    # Changes at 5 s and 7 s are written after the first batch ran.
    write_table(f"{root}/store_changes-001.parquet", _changes_table([
        (5, "+U", "k", {"a": "1"}, ["x"]), (7, "-D", "k", None, None),
    ]))
    write_table(f"{root}/lookup_probes-001.parquet", _probes([(2, 6, "k"), (3, 8, "k"), (4, 4, "k")]))
    got = {r.probe_id: r.value for r in streams.lookup_as_of_stream(spark, root, run_dir=run_dir).collect()}
    assert got == {1: "old", 2: "k,null,null", 3: None, 4: "old"}


def test_watermark_jobs_within_bounds_on_odd_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    _check_keyword_bounds(spark, root, streams.keyword_window_counts(spark, root))
    _check_top3_bounds(spark, root, streams.supplier_window_top3(spark, root))


@pytest.mark.parametrize("folder", [False, True])
def test_table_stream_reads_a_file_and_a_folder_of_parts(spark, folder):
    root, out = tempfile.mkdtemp(prefix="parts-in-"), tempfile.mkdtemp(prefix="parts-out-")
    rows = [("bids_primary", 0, i, at(0, i), bid(at(0, i), "a", 1.0)) for i in range(6)]
    if folder:
        os.mkdir(f"{root}/bid_messages.parquet")
        write_messages(f"{root}/bid_messages.parquet/part-0.parquet", rows[:4])
        write_messages(f"{root}/bid_messages.parquet/part-1.parquet", rows[4:])
    else:
        write_messages(f"{root}/bid_messages.parquet", rows)
    got = streams.bid_topics_read(spark, root, run_dir=out)
    assert sorted(r.offset for r in got.collect()) == list(range(6))


def test_top3_survives_a_crash_between_writing_and_committing(spark, monkeypatch):
    # Hand-made bids over several windows, in two files.
    root = tempfile.mkdtemp(prefix="crash-in-")
    for part, minutes in (("", range(0, 4)), ("-1", range(4, 8))):
        rows = [
            ("bids_primary", 0, 10 * m + i, at(m, i), bid(at(m, i), f"s{i}", 1.0 + i)) for m in minutes for i in range(5)
        ]
        write_messages(f"{root}/bid_messages{part}.parquet", rows)
    run = lambda folder: sorted(
        tuple(r) for r in streams.supplier_window_top3(spark, root, max_files_per_trigger=1, run_dir=folder).collect()
    )
    clean = run(tempfile.mkdtemp(prefix="crash-clean-"))
    assert clean

    broken, write = tempfile.mkdtemp(prefix="crash-out-"), runner.write_batch

    def write_and_fail(df, base, batch_id):
        write(df, base, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up failure after the batch was written")

    monkeypatch.setattr(runner, "write_batch", write_and_fail)
    with pytest.raises(Exception):
        run(broken)
    monkeypatch.setattr(runner, "write_batch", write)
    assert run(broken) == clean


def _in_reverse_with_restarts(data_dir, name, order, job, spark, parts=3, others=()):
    """Run ``job`` again after each part of a table, the latest part first."""
    root, run_dir = tempfile.mkdtemp(prefix="reverse-in-"), tempfile.mkdtemp(prefix="reverse-run-")
    for other in others:
        write_table(f"{root}/{other}.parquet", pq.read_table(f"{data_dir}/sf0.01/{other}.parquet"))
    pieces = _split_table(data_dir, name, parts, order)[::-1]
    for upto in range(1, parts + 1):
        _place(root, name, pieces[:upto])
        result = job(spark, root, max_files_per_trigger=1, run_dir=run_dir)
    return result, run_dir


@pytest.mark.parametrize("name", ["store_changelog_sink", "store_list_changelog_sink", "store_expiring_changelog_sink"])
def test_changelog_sinks_do_not_depend_on_the_arrival_order(spark, data_dir, name):
    result, run_dir = _in_reverse_with_restarts(
        data_dir, "store_changes", ["seq"], getattr(streams, name), spark, others=["store_snapshot"]
    )
    assert_same(result, f"{data_dir}/sf0.01", check_sql(name))
    versions = sorted(f for f in os.listdir(f"{run_dir}/table") if f.startswith("version="))
    assert versions == [f"version={batch:012d}" for batch in range(3)]


def test_expiry_is_taken_back_when_a_write_between_arrives_late(spark):
    # Hand-made writes at 0, 50 and 100 s with an expiry of 60 s; the middle one comes last.
    start = spark.createDataFrame([("s", {"z": "9"})], "key string, value map<string,string>")
    rows = [(0, "+I", "a", {"f": "1"}, None), (100, "+U", "a", {"g": "2"}, None), (50, "+U", "a", {"h": "3"}, None)]
    folder = tempfile.mkdtemp(prefix="expiry-")
    write_table(f"{folder}/changes.parquet", _changes_table(rows))
    changes = spark.read.parquet(f"{folder}/changes.parquet")
    sink = changelog_sink.VersionedSink(spark, f"{folder}/sink", "hash", ttl_seconds=60)
    sink.begin(start)
    values = lambda: {r.key: r.value for r in sink.table().collect()}
    sink.apply(changes.where("seq <> 50"), 0)
    assert values() == {"s": {"z": "9"}, "a": {"g": "2"}}
    sink.apply(changes.where("seq = 50"), 1)
    assert values() == {"s": {"z": "9"}, "a": {"f": "1", "g": "2", "h": "3"}}


def test_province_words_survive_restarts(spark, data_dir):
    result, _ = _in_reverse_with_restarts(data_dir, "view_messages", ARRIVAL, streams.province_hot_words_store, spark)
    assert_same(result, f"{data_dir}/sf0.01", check_sql("province_hot_words_store"))


def test_published_messages_are_neither_lost_nor_repeated(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    result, run_dir = _in_reverse_with_restarts(
        data_dir, "page_views", ["click_time"], streams.page_view_publish_stream, spark
    )
    want = streams.published_page_views(spark, root).withColumn("click_time", F.date_trunc("millisecond", "click_time"))
    assert rows_of(result.collect()) == rows_of(want.collect())
    topic = runner.read_batches(spark, f"{run_dir}/table")
    assert topic.select("topic", "partition", "offset").distinct().count() == want.count()


def test_custom_aggregate_survives_restarts(spark, data_dir):
    """Each sum lies between that of the bids on time and that of all bids."""
    root, run_dir = tempfile.mkdtemp(prefix="custom-in-"), tempfile.mkdtemp(prefix="custom-run-")
    pieces = _split_table(data_dir, "bid_messages", 3, ARRIVAL)
    for upto in range(1, 4):
        _place(root, "bid_messages", pieces[:upto])
        result = streams.supplier_window_aggregate_stream(spark, root, max_files_per_trigger=1, run_dir=run_dir)
    rows = result.collect()
    got = {(r.stt, r.supplier): r.price for r in rows}
    assert len(got) == len(rows)
    every = bid_jobs.bids(spark, root)
    late = bid_jobs.late_bid_report(spark, root).select("topic", "partition", "offset")
    sums = lambda df: {(r.stt, r.supplier): r.total for r in bid_jobs.supplier_sums(df).collect()}
    upper, lower = sums(every), sums(every.join(late, ["topic", "partition", "offset"], "left_anti"))
    for cell, price in got.items():
        if upper[cell] is None:
            assert price is None
        else:
            assert float(lower.get(cell) or 0) - 1e-6 <= (price or 0) <= float(upper[cell]) + 1e-6
    closed = every.agg(F.max("bidtime")).first()[0] - dt.timedelta(seconds=32)
    assert {cell for cell in lower if cell[0] <= closed} <= set(got)


def test_custom_aggregate_of_the_caller(spark):
    # Hand-made bids: the highest price of each window, which needs no sum.
    highest = aggregate.Aggregate(
        start=None, add=lambda a, v: v if a is None else a if v is None else max(a, v),
        merge=lambda a, b: b if a is None else a if b is None else max(a, b),
        result=lambda a: a, state_type="double", result_type="double",
    )
    root = tempfile.mkdtemp(prefix="highest-")
    bids = [(at(0, 1), "a", 5.0), (at(0, 2), "a", 9.0), (at(0, 3), "b", None), (at(5, 0), "a", 1.0)]
    write_messages(f"{root}/bid_messages.parquet",
                   [("bids_primary", 0, i, t, bid(t, s, p)) for i, (t, s, p) in enumerate(bids)])
    rows = streams.supplier_window_aggregate_stream(spark, root, summary=highest).collect()
    assert {r.supplier: r.price for r in rows} == {"a": 9.0, "b": None}


def _changed(table, version):
    """The buckets whose folder is new in a version."""
    before, after = table.folders(below=version), table.folders(below=version + 1)
    return {b for b in after if before[b] != after[b]}


@pytest.mark.parametrize("job, name, check", [
    (streams.keyword_window_counts, "view_messages", _check_keyword_bounds),
    (streams.supplier_window_top3, "bid_messages", _check_top3_bounds),
    (streams.supplier_window_aggregate_stream, "bid_messages", None),
])
def test_window_streams_do_not_depend_on_the_order_of_files(spark, data_dir, job, name, check):
    """Files that hold the messages in any order, read in several batches."""
    table = pq.read_table(f"{data_dir}/sf0.01/{name}.parquet")
    shuffled = table.take(np.random.default_rng(5).permutation(table.num_rows))
    root, ordered = tempfile.mkdtemp(prefix="shuffled-"), _replay_in_arrival_order(data_dir, name, 4)
    step = -(-table.num_rows // 4)
    _place(root, name, [shuffled.slice(i * step, step) for i in (2, 0, 3, 1)])
    got = job(spark, root, max_files_per_trigger=1)
    if check:
        check(spark, root, got)
    # About the same rows are late as with files in order; the cut varies a little.
    measure = "ct" if "ct" in got.columns else "price"
    total = lambda df: df.agg(F.sum(measure)).first()[0]
    assert total(got) == pytest.approx(total(job(spark, ordered, max_files_per_trigger=1)), rel=0.01)


def test_replayed_topic_streams_in_order(spark, data_dir):
    run_dir = tempfile.mkdtemp(prefix="replay-")
    whole = streams.bid_topics_replay(spark, f"{data_dir}/sf0.01", run_dir)
    assert_same(whole, f"{data_dir}/sf0.01", check_sql("bid_topics_replay"))

    # Two batches of hand-made messages, cut into slices that a stream takes one by one.
    root = tempfile.mkdtemp(prefix="slices-")
    rows = [("bids_primary", 0, i, at(i // 60, i % 60), str(i)) for i in range(100)]
    seen = []
    for batch, part in enumerate([rows[:70], rows[70:]]):
        write_messages(f"{root}/in-{batch}.parquet", part[::-1])
        replay.publish(spark.read.parquet(f"{root}/in-{batch}.parquet"), f"{root}/topic", batch, slices=5)
        replay.publish(spark.read.parquet(f"{root}/in-0.parquet"), f"{root}/topic", batch)  # again: no effect
    schema = spark.read.parquet(f"{root}/in-0.parquet").schema
    stream = messages.folder_stream(spark, f"{root}/topic/batch=*", schema, max_files_per_trigger=1)
    runner.each_batch(stream, lambda df, _: seen.append(sorted(r.offset for r in df.collect())), f"{root}/cp")
    assert sum(seen, []) == list(range(100)) and len(seen) > 6


def test_scoreboard_does_not_depend_on_the_arrival_order(spark, data_dir):
    result, _ = _in_reverse_with_restarts(data_dir, "bid_messages", ARRIVAL, streams.supplier_scoreboard_store, spark)
    assert_same(result, f"{data_dir}/sf0.01", check_sql("supplier_scoreboard_store"))


def test_scoreboard_withdraws_overturned_places(spark):
    # Hand-made bids: c overtakes a and b late, so that b loses its only place of two.
    board = scoreboard.Scoreboard(spark, tempfile.mkdtemp(prefix="scores-"), n=2, buckets=4)
    take_in = lambda rows, batch_id: board.apply(
        spark.createDataFrame(rows, "t timestamp, s string, p double"), batch_id, "s", "p", "t"
    )
    scores = lambda: {r["name"]: (r.rank_1, r.rank_2, None if r.total is None else float(r.total)) for r in board.scores().collect()}
    take_in([(at(0, 1), "a", 5.0), (at(0, 2), "b", 3.0), (at(1, 0), None, None), (None, "a", 9.0)], 0)
    first = {"a": (1, 0, 5.0), "b": (0, 1, 3.0), None: (1, 0, None)}
    assert scores() == first
    take_in([], 1)
    assert scores() == first
    take_in([(at(0, 3), "c", 7.25), (at(1, 1), "", 1.0)], 2)
    want = {"a": (0, 1, 5.0), "c": (1, 0, 7.25), "": (1, 0, 1.0), None: (0, 1, None)}
    assert scores() == want
    take_in([(at(0, 3), "c", 7.25), (at(1, 1), "", 1.0)], 2)
    assert scores() == want


def _lead_counts(top, span=300):
    """Places per supplier and span of seconds, from (start, rank, supplier, total)."""
    found = {}
    for start, rank, supplier, total in top:
        begin = start - dt.timedelta(seconds=start.timestamp() % span)
        cell = found.setdefault((begin, supplier), [0, 0, 0, None])
        cell[rank - 1] += 1
        if total is not None:
            cell[3] = round((cell[3] or 0) + float(total), 2)
    return found


@pytest.mark.parametrize("files", [None, 1])
def test_top_three_as_a_stream_feeds_further_windows(spark, files):
    # Hand-made bids, all on time, with ties and suppliers that only bid NULL.
    root = tempfile.mkdtemp(prefix="leads-")
    bids = [(at(i // 6, 10 * (i % 6)), f"s{i * 7 % 5}", None if i % 5 == 0 else float(i % 3)) for i in range(120)]
    for part in range(3):
        rows = [("bids_primary", 0, i, t, bid(t, s, p)) for i, (t, s, p) in enumerate(bids) if i // 40 == part]
        path = f"{root}/bid_messages.parquet" if part == 0 else f"{root}/bid_messages-{part:03d}.parquet"
        write_messages(path, rows)
    rows = streams.supplier_lead_counts_stream(spark, root, max_files_per_trigger=files).collect()
    got = {(r.stt, r.supplier): [r.firsts, r.seconds, r.thirds, r.total] for r in rows}
    top = bid_jobs.top_placements(bid_jobs.bids(spark, root)).collect()
    want = _lead_counts([(r.stt, r.rn, r.supplier, r.total) for r in top])
    closed = max(t for t, _, _ in bids) - dt.timedelta(seconds=302)
    assert len(got) == len(rows)
    assert got == {cell: counts for cell, counts in want.items() if cell[0] <= closed}
