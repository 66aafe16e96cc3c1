"""Chunked ordered scans equal a row-by-row model, however the groups are cut."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import scan


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        # One hot key holds about half the rows; values are sometimes NULL.
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(12)}"
        t = rnd.randrange(0, 50)
        v = None if rnd.random() < 0.3 else rnd.randrange(1000)
        rows.append((i, key, t, v))
    rows.append((400, None, 5, 7))
    return rows


def _model(rows, keyed, kind):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1] if keyed else "", []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[2], r[0]))
        acc = None
        for r in g:
            out[r[0]] = acc
            if r[3] is not None:
                acc = r[3] if kind == "last" else max(acc or r[3], r[3])
    return out


@pytest.mark.parametrize("slices", [1, 7, 60])
@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("kind", ["last", "max"])
def test_scan_matches_model(spark, slices, keyed, kind):
    rows = _rows(slices)
    df = spark.createDataFrame(rows, "id long, key string, t long, v long")
    fn = scan.last_before if kind == "last" else scan.running_max_before
    got = fn(
        df,
        ["key"] if keyed else [],
        [F.col("t"), F.col("id")],
        "v",
        "prev",
        slices=slices,
    ).select("id", "prev")
    assert dict(got.collect()) == _model(rows, keyed, kind)


def test_as_of_lookup_same_when_keys_are_cut(spark, data_dir):
    from tidemark.operators import asof
    from tidemark.plans import lookups
    from tidemark.sources.tables import read_table

    root = f"{data_dir}/sf0.01"
    probes = lookups.probes(spark, root).select("probe_id", "probe_time", "store_key")
    snapshot = lookups.snapshot(spark, root)
    changes = read_table(spark, root, "store_changes")

    def values(slices):
        df = asof.string_value_as_of(probes, snapshot, changes, ["col_a", "col_b"], slices=slices)
        return {r.probe_id: r.value for r in df.collect()}

    assert values(40) == values(1)


def test_late_rows_same_when_arrival_is_cut(spark, data_dir):
    from tidemark.operators import lateness
    from tidemark.plans import views

    root = f"{data_dir}/sf0.01"
    rows = views.timed_views(spark, root).select("topic", "partition", "offset", "timestamp", "click_time")

    def late(slices):
        df = lateness.late_rows(
            rows, ["timestamp", "topic", "partition", "offset"], "click_time",
            slices=slices,
        )
        return sorted(tuple(r) for r in df.select("topic", "partition", "offset", "edt").collect())

    assert late(40) == late(1)


@pytest.mark.parametrize("case", ["far future", "busy minute", "equal times"])
def test_slices_hold_equal_row_counts(spark, case):
    times = {
        "far future": "if(id = 7, 4000000000000, id)",
        "busy minute": "if(id < 9000, 500, id * 60)",
        "equal times": "1",
    }[case]
    df = spark.range(10_000).selectExpr("id", f"{times} as t")
    sizes = [r["count"] for r in scan.sliced(df, [], [F.col("t"), F.col("id")], 10).groupBy(scan.SLICE).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) <= 2 * 1_000
