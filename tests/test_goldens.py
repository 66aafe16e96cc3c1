"""Small hand-made cases: ties, deletes, list order, expiry, misses, packed
keys and scalar conversions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import codec, convert, scalar, words
from tidemark.operators import changelog, lookup

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)

CHANGES = [
    (1, 0, "+I", "a", "x", {"f": "1"}, ["p", "q"]),
    (2, 10, "-U", "a", "x", {"f": "1"}, ["p", "q"]),
    (3, 20, "+U", "a", "y", {"g": "2"}, ["q", "r"]),
    (4, 30, "+I", "b", "x", {"f": "1"}, ["p"]),
    (5, 40, "-D", "b", None, None, None),
    (6, 50, "+I", "b", "z", {"h": "3"}, ["s"]),
    (7, 50, "+I", "c", "x", {"f": "1"}, ["p"]),
    (8, 55, "-D", "c", None, None, None),
    (3, 20, "+U", "a", "y", {"g": "2"}, ["q", "r"]),  # a replay of seq 3
]
CHANGE_SCHEMA = (
    "seq long, ts timestamp, op string, key string, col_a string, "
    "fields map<string,string>, items array<string>"
)


@pytest.fixture()
def changes(spark):
    rows = [
        (s, T0 + dt.timedelta(seconds=t), op, k, a, f, i)
        for s, t, op, k, a, f, i in CHANGES
    ]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def _as_dict(df):
    return {r["key"]: r["value"] for r in df.collect()}


def test_string_table(changes):
    assert _as_dict(changelog.materialize_string(changes, ["col_a"])) == {
        "a": "a,y", "b": "b,z"
    }


def test_hash_table(changes):
    assert _as_dict(changelog.materialize_hash(changes)) == {
        "a": {"f": "1", "g": "2"}, "b": {"h": "3"}
    }


def test_list_table_pushes_onto_head(changes):
    assert _as_dict(changelog.materialize_list(changes)) == {
        "a": ["r", "q", "q", "p"], "b": ["s"]
    }


def test_set_table(changes):
    assert _as_dict(changelog.materialize_set(changes)) == {
        "a": ["p", "q", "r"], "b": ["s"]
    }


@pytest.mark.parametrize("slices", [1, 100])
def test_list_table_with_expiry(changes, slices):
    at = lambda s: F.lit(T0 + dt.timedelta(seconds=s))
    as_of_30 = changelog.materialize_list_with_expiry(changes, 15, at(30), slices=slices)
    assert _as_dict(as_of_30) == {"a": ["r", "q"], "b": ["p"]}
    as_of_60 = changelog.materialize_list_with_expiry(changes, 15, at(60), slices=slices)
    assert _as_dict(as_of_60) == {"b": ["s"]}


def test_live_writes(changes):
    got = sorted(r.seq for r in changelog.live_writes(changes).collect())
    assert got == [1, 3, 6]


def test_retract_stream_ignoring_flag(changes):
    rows = changelog.from_retract_stream(
        changes.withColumn("flag", changelog.is_write("op")).drop("op"), "flag"
    )
    assert _as_dict(changelog.materialize_string(rows, ["col_a"])) == {
        "a": "a,y", "b": "b,z", "c": "c,null"
    }


def test_upsert_strings(spark, changes):
    snap = spark.createDataFrame(
        [("a", "list", None, None, ["old"], None), ("d", "hash", None, {"k": "v"}, None, None)],
        "key string, kind string, text_value string, fields map<string,string>, "
        "items array<string>, scored array<struct<score:double,member:string>>",
    )
    got = {r.key: (r.kind, r.text_value, r.fields, r.items) for r in changelog.upsert_strings(snap, changes, ["col_a"]).collect()}
    assert got == {
        "a": ("string", "a,y", None, None),
        "b": ("string", "b,z", None, None),
        "d": ("hash", None, {"k": "v"}, None),
    }


WRITES = [(1, "u", "a"), (2, "u", "b"), (3, "u", "c"), (4, "w", "d"), (5, "w", "e"), (6, None, "x")]


@pytest.fixture()
def probes(spark):
    rows = [(i, T0 + dt.timedelta(seconds=i), k, v) for i, k, v in WRITES]
    return spark.createDataFrame(rows, "id long, t timestamp, key string, value string")


@pytest.fixture()
def start(spark):
    return spark.createDataFrame([("w", "old")], "key string, value string")


def test_zset_members_by_score_then_member(spark):
    snap = spark.createDataFrame(
        [("z", "zset", [(2.0, "b"), (1.0, "z"), (2.0, "a")])],
        "key string, kind string, scored array<struct<score:double,member:string>>",
    )
    assert lookup.keyed_table(snap, "zset").first().value == ["z", "a", "b"]


def test_lookup_miss_gives_default(spark):
    probes = spark.createDataFrame([(1, "x"), (2, None), (3, "k")], "id long, k string")
    table = spark.createDataFrame([("k", ["v"])], "key string, value array<string>")
    got = {r.id: r.value for r in lookup.lookup(probes, table, "k", "list").collect()}
    assert got == {1: [], 2: [], 3: ["v"]}


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(1, "2022-01-26 20:00:00", "2022-01-26 10:53:00.000")], "c int, t string, f string"
    )
    r = df.select(
        scalar.sex_text(F.lit(1)).alias("m"),
        scalar.sex_text(F.lit(7)).alias("w"),
        scalar.sex_text(F.lit(None).cast("int")).alias("n"),
        scalar.shift_millis(F.to_timestamp("t")).alias("local"),
        scalar.epoch_millis_at_offset(F.lit("2022-01-26 10:53:00")).alias("ms"),
        scalar.strip_fraction("f").alias("stripped"),
        scalar.strip_fraction(F.lit("2022-01-26 10:53:00")).alias("kept"),
        scalar.local_text(F.to_timestamp(F.lit("2022-01-26 02:53:00.9"))).alias("lt"),
    ).first()
    assert (r.m, r.w, r.n) == ("男", "女", None)
    assert r.local == dt.datetime(2022, 1, 27, 4, 0, 0)
    assert r.ms == 1643165580000
    assert r.stripped == "2022-01-26 10:53:00" and r.kept == "2022-01-26 10:53:00"
    assert r.lt == "2022-01-26 10:53:00"


def test_words(spark):
    df = spark.createDataFrame([("12 (A2404) 4GB+32GB 游戏手机",), ("",), (None,)], "t string")
    got = [(r.pos, r.word) for r in words.explode_words(df, "t", pos="pos").collect()]
    assert got == [(1, "12"), (2, "A2404"), (3, "4GB"), (4, "32GB"), (5, "游戏手机")]


def test_text_conversions(spark):
    df = spark.createDataFrame([(["1", "2", "1", "3"],), ([],), (None,)], "a array<string>")
    rows = df.select(
        convert.int_array("a").alias("ints"),
        convert.multiset("a").alias("bag"),
        convert.pair_map("a").alias("pairs"),
    ).collect()
    assert rows[0].ints == [1, 2, 1, 3]
    assert rows[0].bag == {1: 2, 2: 1, 3: 1}
    assert rows[0].pairs == {1: 3}
    assert (rows[1].ints, rows[1].bag, rows[1].pairs) == ([], {}, {})
    assert (rows[2].ints, rows[2].bag, rows[2].pairs) == (None, None, None)


def test_odd_pair_array_fails(spark):
    df = spark.createDataFrame([(["1", "2", "3"],)], "a array<string>")
    with pytest.raises(Exception):
        df.select(convert.pair_map("a")).collect()


def test_bad_number_fails(spark):
    df = spark.createDataFrame([("12x",)], "a string")
    with pytest.raises(Exception):
        df.select(convert.to_scalar("a", "int")).collect()


def test_timestamp_fraction_cut_not_rounded(spark):
    df = spark.createDataFrame([("2026-05-02 17:31:03.9897366",), ("2026-05-02 17:31:03",)], "a string")
    got = [r[0] for r in df.select(convert.to_timestamp("a")).collect()]
    assert got == [dt.datetime(2026, 5, 2, 17, 31, 3, 989736), dt.datetime(2026, 5, 2, 17, 31, 3)]


def test_lenient_decode(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame(
        [('{"a":"7","b":"x"}',), ('{"a":"bad","b":"x"}',), ("{}",), ("{oops",), ("[]",), ("null",), (None,)],
        "v string",
    )
    got = [tuple(r) for r in codec.decode_lenient(df, "v", schema).collect()]
    assert got == [(7, "x"), (None, "x"), (None, None)]


# Made-up values of another JSON type than the field that holds them.
@pytest.mark.parametrize("value", ["8", "8.5", "true", '{"z": 1}', "[1]", "null"])
def test_values_of_another_type_are_null(spark, value):
    schema = T.StructType.fromDDL("a int, b string, t timestamp, d double")
    df = spark.createDataFrame([(f'{{"a": 7, "b": {value}, "t": {value}, "d": "1.5"}}',), (f'{{"a": [{value}], "b": "é"}}',)], "v string")
    got = [tuple(r) for r in codec.decode_lenient(df, "v", schema).collect()]
    assert got == [(7, None, None, 1.5), (None, "é", None, None)]


def test_strict_decode_fails_on_unreadable(spark):
    df = spark.createDataFrame([("{oops",)], "v string")
    with pytest.raises(Exception):
        codec.decode_strict(df, "v", codec.BID_FIELDS).collect()


# Made-up texts that only look like the declared type.
@pytest.mark.parametrize(
    "text, kind",
    [
        ("2026-05-02 17:31:03.123456abc", "timestamp"),
        ("2026-05-02", "timestamp"),
        ("2026-05-02 17:31:03+02:00", "timestamp"),
        ("1.23456", "decimal(8,3)"),
        ("1d", "double"),
        (" 12 ", "int"),
    ],
)
def test_text_of_another_form_fails(spark, text, kind):
    df = spark.createDataFrame([(text,)], "a string")
    with pytest.raises(Exception):
        df.select(convert.to_scalar("a", kind)).collect()


@pytest.mark.parametrize("text", ["", "  ", "null", '{"price": 1.0} xx', '{"price": 1.0} {"price": 2.0}'])
def test_text_that_is_not_one_object(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    with pytest.raises(Exception):
        codec.decode_strict(df, "v", codec.BID_FIELDS).collect()
    assert codec.decode_lenient(df, "v", codec.BID_FIELDS).count() == 0


def test_null_text_gives_a_row_of_nulls(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert [tuple(r) for r in codec.decode_strict(df, "v", codec.BID_FIELDS).collect()] == [(None, None, None)]
