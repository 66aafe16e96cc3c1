"""Sinks, array helpers, SQL functions and the string
and set changelog sinks."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from tidemark.functions.sql import register_functions
from tidemark.operators import arrays, changelog, lookup
from tidemark.plans import  views
from tidemark.sources import sinks
from tidemark.streaming import changelog_sink

CLOCK = dt.datetime(2026, 5, 4, 12, 0, 0)


def test_bind_columns(spark):
    df = spark.createDataFrame([(1.5, "a", "x", "y", 9)], "price double, supplier string, stt string, edt string, n int")
    bound = sinks.bind_columns(df, ["price", "supplier", "start", "end"], transient=("n",))
    assert bound.columns == ["price", "supplier", "start", "end"]
    with pytest.raises(ValueError):
        sinks.bind_columns(df, ["a"])


def test_jdbc_round_trip(spark):
    # An in-memory embedded database, private to this process.
    url = "jdbc:derby:memory:tidemark_sink;create=true"
    rows = [(12.5, "Joe", CLOCK, CLOCK + dt.timedelta(seconds=30))] * 7
    df = spark.createDataFrame(rows, "price double, supplier string, stt timestamp, edt timestamp")
    bound = sinks.bind_columns(df, ["price", "supplier", "wstart", "wend"])
    sinks.jdbc_batches(url, "TOP_PRICE", batch_size=5, column_types="supplier VARCHAR(64)")(bound, 0)
    back = sinks.jdbc_table(spark, url, "TOP_PRICE")
    assert back.count() == 7
    assert back.where(F.col("SUPPLIER") == "Joe").count() == 7


def test_group_array_limit_and_array_join(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    direct = {tuple(r) for r in views.province_top_keywords(spark, root).collect()}
    timed = views.timed_views(spark, root)
    lo, hi = F.to_timestamp(F.lit(views.DAY_AFTER)), F.to_timestamp(F.lit(views.DAY_BEFORE))
    counts = views.keyword_counts(timed).where((F.col("stt") > lo) & (F.col("edt") < hi))
    totals = counts.groupBy("province", "word").agg(F.sum("ct").alias("total"))
    top = arrays.group_array_limit(
        totals, ["province"], [-F.col("total"), F.col("word")], ["word", "total"], 3
    )
    unnested = arrays.array_join_zip(top, ["word", "total"])
    assert {tuple(r) for r in unnested.collect()} == direct


def test_flatten_ranked(spark):
    df = spark.createDataFrame([("w", ["a", "b"])], "k string, top array<string>")
    assert [tuple(r) for r in arrays.flatten_ranked(df, "top").collect()] == [("w", 1, "a"), ("w", 2, "b")]


def test_sql_functions(spark):
    register_functions(spark)
    got = spark.sql("SELECT sex_trans(1), sex_trans(2), sex_trans(NULL), java_upper('straße')").first()
    assert tuple(got) == ("男", "女", None, "STRASSE")
    df = spark.createDataFrame([(1, "Apple iPhone 12 (A2404)")], "id int, t string")
    words = [r.word for r in spark.sql("SELECT w.word FROM {df} v, LATERAL wordsplit(v.t) w", df=df).collect()]
    assert words == ["Apple", "iPhone", "12", "A2404"]


@pytest.mark.parametrize("kind", ["string", "set"])
def test_string_and_set_sinks_fold_like_batch(spark, kind):
    rows = [
        (1, "+I", "a", "x", ["p", "q"]), (3, "+U", "a", "y", ["q", "r"]), (2, "-U", "a", "x", ["p", "q"]),
        (5, "-D", "b", None, None), (4, "+I", "b", "x", ["p"]), (6, "+I", "b", "z", ["s"]),
    ]
    schema = "seq long, op string, key string, col_a string, items array<string>"
    changes = spark.createDataFrame(rows, schema).withColumn("col_b", F.lit(None).cast("string"))
    start = spark.createDataFrame(
        [("c", "c,old,null" if kind == "string" else None)] if kind == "string" else [("c", ["m"])],
        "key string, value string" if kind == "string" else "key string, value array<string>",
    )
    base = tempfile.mkdtemp(prefix="sink-")
    sink = changelog_sink.VersionedSink(spark, base, kind)
    sink.begin(start)
    sink.apply(changes.where("seq >= 4"), 0)
    sink.apply(changes.where("seq < 4"), 1)
    got = {r.key: r.value for r in sink.table().collect()}
    if kind == "string":
        want = {r.key: r.value for r in changelog.materialize_string(changes, ["col_a", "col_b"]).collect()}
        want["c"] = "c,old,null"
    else:
        want = {r.key: r.value for r in changelog.materialize_set(changes).collect()}
        want["c"] = ["m"]
    assert got == want


class _FileStore:
    """A stand-in key-value client made up for the test: it appends each
    command to a file, one file per client."""

    def __init__(self, folder):
        import os
        import uuid

        self.path = os.path.join(folder, uuid.uuid4().hex)

    def _log(self, *cmd):
        import json

        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps(cmd, ensure_ascii=False) + "\n")

    def delete(self, key):
        self._log("del", key)

    def set(self, key, value):
        self._log("set", key, value)

    def hset(self, key, mapping):
        self._log("hset", key, mapping)

    def rpush(self, key, *items):
        self._log("rpush", key, list(items))

    def sadd(self, key, *items):
        self._log("sadd", key, sorted(items))


def _replay(folder):
    import json
    import os

    store = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            for line in f:
                cmd, key, *rest = json.loads(line)
                if cmd == "del":
                    store.pop(key, None)
                else:
                    store[key] = rest[0]
    return store


@pytest.mark.parametrize("kind", ["string", "hash", "list", "set"])
def test_export_table_through_client(spark, kind):
    from tidemark.sources import store_export

    values = {
        "string": [("a", "x,y"), ("b", "z")],
        "hash": [("a", {"f": "1"}), ("b", {"g": "2", "h": "3"})],
        "list": [("a", ["p", "q"]), ("b", ["r"])],
        "set": [("a", ["p", "q"]), ("b", ["r"])],
    }[kind]
    vtype = {"string": "string", "hash": "map<string,string>"}.get(kind, "array<string>")
    table = spark.createDataFrame(values, f"key string, value {vtype}").repartition(3)
    folder = tempfile.mkdtemp(prefix="store-")
    store_export.export_table(table, kind, lambda: _FileStore(folder))
    store_export.export_table(table, kind, lambda: _FileStore(folder))
    assert _replay(folder) == dict(values)
    with pytest.raises(ValueError):
        store_export.export_table(table, "zset", lambda: _FileStore(folder))


def test_window_takes_any_aggregate(spark):
    import pandas as pd

    from tidemark.operators import windows

    # A custom aggregate: the spread of prices in each window.
    @F.pandas_udf("double")
    def spread(prices: pd.Series) -> float:
        return float(prices.max() - prices.min())

    rows = [(CLOCK + dt.timedelta(seconds=s), "a", p) for s, p in [(1, 2.0), (5, 7.5), (31, 1.0)]]
    df = spark.createDataFrame(rows, "t timestamp, supplier string, price double")
    got = windows.window_agg(df, "t", ["supplier"], [spread("price").alias("spread")]).collect()
    assert sorted((r.stt.second, r.spread) for r in got) == [(0, 5.5), (30, 0.0)]


def test_console_sink_takes_every_row(spark):
    folder = tempfile.mkdtemp(prefix="console-")
    spark.createDataFrame([(1, "x")], "id int, v string").write.parquet(f"{folder}/in")
    stream = spark.readStream.schema("id int, v string").parquet(f"{folder}/in")
    query = sinks.console(stream)
    query.processAllAvailable()
    done = [p for p in query.recentProgress if p["numInputRows"]]
    query.stop()
    assert [p["numInputRows"] for p in done] == [1]
    assert "Console" in done[0]["sink"]["description"]
