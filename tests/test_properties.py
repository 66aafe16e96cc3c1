"""Changelog folds and sinks against a dictionary model of the store, on
random changelogs with a hot key, replays and random arrival order."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import changelog
from tidemark.streaming import changelog_sink

T0 = dt.datetime(2026, 5, 4)
KEYS = ["hot", "hot", "hot", "a", "b", "c"]
OPS = ["+I", "+U", "-U", "-D"]
WORDS = ["p", "q", "r", "s"]

change = st.tuples(
    st.sampled_from(KEYS),
    st.sampled_from(OPS),
    st.dictionaries(st.sampled_from(["f", "g", "h"]), st.sampled_from(WORDS), max_size=2),
    st.lists(st.sampled_from(WORDS), max_size=3),
    st.integers(0, 40),
)


@st.composite
def changelogs(draw):
    raw = draw(st.lists(change, min_size=1, max_size=25))
    rows = []
    t = 0
    for seq, (key, op, fields, items, gap) in enumerate(raw, start=1):
        t += gap
        if op == "-D":
            rows.append((seq, t, op, key, None, None, None))
        else:
            rows.append((seq, t, op, key, f"v{seq}", fields, items))
    replays = draw(st.lists(st.sampled_from(rows), max_size=4))
    arrival = draw(st.permutations(rows + replays))
    cuts = sorted(draw(st.lists(st.integers(0, len(arrival)), max_size=3)))
    return rows, arrival, cuts


def model(rows, ttl=None, as_of=None):
    """Apply changes in seq order to dictionaries, one per value kind."""
    string, hashes, lists, sets, ttl_lists, last_write, last_change = {}, {}, {}, {}, {}, {}, {}
    for seq, t, op, key, a, fields, items in sorted(rows):
        if as_of is not None and t > as_of:
            continue
        if op == "-U":
            continue
        if op == "-D":
            for table in (string, hashes, lists, sets, ttl_lists):
                table.pop(key, None)
            last_change[key] = (op, t)
            continue
        string[key] = f"{key},{a},null"
        hashes.setdefault(key, {}).update(fields)
        lists[key] = list(reversed(items)) + lists.get(key, [])
        sets.setdefault(key, set()).update(items)
        if ttl is not None:
            if key in last_write and t - last_write[key] > ttl:
                ttl_lists.pop(key, None)
            ttl_lists[key] = list(reversed(items)) + ttl_lists.get(key, [])
            last_write[key] = t
        last_change[key] = (op, t)
    alive = {
        k: v for k, v in ttl_lists.items()
        if last_change[k][0] != "-D" and last_change[k][1] + (ttl or 0) >= (as_of or 0)
    }
    return (
        string,
        {k: v for k, v in hashes.items() if v},
        {k: v for k, v in lists.items() if v},
        {k: sorted(v) for k, v in sets.items() if v},
        alive,
    )


SCHEMA = (
    "seq long, ts timestamp, op string, key string, col_a string, "
    "fields map<string,string>, items array<string>"
)


def _frame(spark, rows):
    data = [(s, T0 + dt.timedelta(seconds=t), op, k, a, f, i) for s, t, op, k, a, f, i in rows]
    return spark.createDataFrame(data, SCHEMA).withColumn("col_b", F.lit(None).cast("string"))


def _table(df):
    return {r.key: r.value for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(changelogs())
def test_folds_match_model(spark, case):
    rows, arrival, _cuts = case
    df = _frame(spark, arrival)
    string, hashes, lists, sets, _ = model(rows)
    assert _table(changelog.materialize_string(df, ["col_a", "col_b"])) == string
    assert _table(changelog.materialize_hash(df)) == hashes
    assert _table(changelog.materialize_list(df)) == lists
    assert _table(changelog.materialize_set(df)) == sets
    as_of = max(r[1] for r in rows) // 2 + 1
    *_, alive = model(rows, ttl=15, as_of=as_of)
    got = changelog.materialize_list_with_expiry(
        df, 15, F.lit(T0 + dt.timedelta(seconds=as_of)), slices=2
    )
    assert {k: v for k, v in _table(got).items()} == alive


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(changelogs())
def test_sinks_match_model_for_any_batch_split(spark, case):
    rows, arrival, cuts = case
    _, hashes, lists, _, _ = model(rows)
    bounds = [0, *cuts, len(arrival)]
    batches = [arrival[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
    for kind, want in (("hash", hashes), ("list", lists)):
        empty = "key string, value " + ("map<string,string>" if kind == "hash" else "array<string>")
        sink = changelog_sink.VersionedSink(spark, tempfile.mkdtemp(prefix="prop-"), kind)
        sink.begin(spark.createDataFrame([], empty))
        for batch_id, batch in enumerate(batches):
            sink.apply(_frame(spark, batch), batch_id)
        assert _table(sink.table()) == want
