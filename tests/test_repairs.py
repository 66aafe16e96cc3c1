"""Tables that are filled by streams or repaired in place, and histories of values."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.streams_helpers import write_messages
from tidemark.operators import changelog
from tidemark.plans import streams, views

ARRIVED = dt.datetime(2026, 5, 5, 12)


def _view(product, day="2026-05-05", name="red pen"):
    return f'{{"product_id": {product}, "full_name": "{name}", "click_time": "{day} 10:00:00.000"}}'


def _part(root, number, values):
    name = "view_messages.parquet" if number == 0 else f"view_messages-{number:03d}.parquet"
    write_messages(f"{root}/{name}", [("views", 0, 10 * number + i, ARRIVED, v) for i, v in enumerate(values)])


def test_repeated_deliveries_give_one_view_across_restarts(spark):
    root, run_dir = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="run-")
    # Made-up messages, three of them deliberately unreadable.
    parts = [[_view(1), _view(2), _view(1), "{broken"], [_view(1), _view(3), None], [_view(2), _view(3) + " ", "[]"]]
    for number, values in enumerate(parts):
        _part(root, number, values)
        table = streams.page_views_once_ingest(spark, root, 1, run_dir, table="views_once_restarted")
    assert sorted(r.product_id for r in table.collect()) == [1, 2, 3, 3]
    assert spark.sql("SELECT count(DISTINCT product_id) FROM views_once_restarted").first()[0] == 3
    aside = spark.table("views_once_restarted_unreadable").collect()
    assert sorted((r.offset, r.value or "") for r in aside) == [(3, "{broken"), (12, ""), (22, "[]")]

    # A session that has lost the table's name finds its rows again.
    spark.sql("DROP TABLE views_once_restarted")
    assert streams.page_views_once_ingest(spark, root, 1, run_dir, table="views_once_restarted").count() == 4


def test_recount_replaces_one_day_only(spark):
    root = tempfile.mkdtemp(prefix="views-")
    _part(root, 0, [_view(1), _view(1, "2026-05-06"), _view(2, "2026-05-07")])
    before = views.timed_views(spark, root)
    table = "counts_to_repair"
    views.create_daily_counts(spark, table)
    spark.sql(f"INSERT INTO {table} SELECT *, to_date(stt) FROM {{c}}", c=views.keyword_counts(before))

    def stored():
        rows = spark.table(table).select("day", "word", "ct", F.input_file_name().alias("file")).collect()
        return {(str(r.day), r.word): (r.ct, r.file) for r in rows}

    old = stored()
    late = tempfile.mkdtemp(prefix="views-")
    _part(late, 0, [_view(1), _view(3, name="red cup"), _view(1, "2026-05-06"), _view(9, "2026-05-06")])
    for _ in range(2):  # a second repair changes nothing
        views.recount_day(spark, views.timed_views(spark, late), table, "2026-05-05")
        new = stored()
        assert {k: v[0] for k, v in new.items() if k[0] == "2026-05-05"} == {
            ("2026-05-05", "red"): 2, ("2026-05-05", "pen"): 1, ("2026-05-05", "cup"): 1}
        assert {k: v for k, v in new.items() if k[0] != "2026-05-05"} == {
            k: v for k, v in old.items() if k[0] != "2026-05-05"}

    # A day that the table did not hold yet, and one that ends up without views.
    views.recount_day(spark, views.timed_views(spark, root).where("false"), table, "2026-05-06")
    views.recount_day(spark, before.withColumn("click_time", F.expr("click_time + interval 9 days")), table, "2026-05-14")
    assert sorted({d for d, _ in stored()}) == ["2026-05-05", "2026-05-07", "2026-05-14"]


def test_history_of_deletes_repeats_and_equal_values(spark):
    at = lambda s: dt.datetime(2026, 1, 1, 0, 0, s)
    snapshot = spark.createDataFrame(
        [("a", "string", "a,1"), ("b", "list", None), ("c", "string", None), ("d", "string", "kept")],
        "key string, kind string, text_value string")
    changes = spark.createDataFrame([
        (1, at(1), "+U", "a", "1"),  # what the key holds already joins with its key
        (2, at(2), "-U", "a", "9"), (3, at(3), "+U", "a", "2"), (3, at(3), "+U", "a", "2"),
        (4, at(4), "-D", "a", None), (5, at(5), "-D", "a", None), (6, at(6), "+I", "a", "2"),
        (7, at(7), "+I", "b", None), (8, at(8), "-D", "c", None),
    ], "seq long, ts timestamp, op string, key string, x string")
    got = {tuple(r) for r in changelog.string_history(snapshot, changes, ["x"]).collect()}
    assert got == {
        ("a", None, "a,1", None, at(3)), ("a", 3, "a,2", at(3), at(4)), ("a", 6, "a,2", at(6), None),
        ("b", 7, "b,null", at(7), None), ("d", None, "kept", None, None),
    }
