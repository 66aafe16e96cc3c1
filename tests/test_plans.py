"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tidemark.plans import streams, views
from tidemark.plans.catalog import JOBS

STREAMING = {
    "bid_topics_read", "view_messages_ingest", "keyword_window_counts", "supplier_window_top3",
    "lookup_cached_stream", "lookup_as_of_stream", "lookup_write_through_stream",
    "lookup_hash_write_through_stream", "store_changelog_sink", "store_list_changelog_sink",
    "page_view_publish", "page_view_keyword_counts", "page_view_publish_stream", "province_hot_words_store",
    "supplier_window_aggregate_stream", "lookup_put_if_absent_stream", "store_expiring_changelog_sink",
}
BATCH = sorted(set(JOBS) - STREAMING)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name", BATCH)
def test_no_python_on_executors(spark, root, name):
    plan = plan_of(JOBS[name](spark, root))
    assert not [node for node in PYTHON_NODES if node in plan]
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "name", ["supplier_window_top3_batch", "supplier_top_totals", "province_top_keywords"]
)
def test_rankings_limit_each_task_before_the_shuffle(spark, root, name):
    assert "WindowGroupLimit" in plan_of(JOBS[name](spark, root))


@pytest.mark.parametrize(
    "name",
    ["keyword_counts_all_rows", "province_top_keywords", "late_view_report",
     "supplier_window_top3_batch", "late_bid_report", "page_view_keyword_counts_sql"],
)
def test_each_message_is_parsed_once(spark, root, name):
    plan = plan_of(JOBS[name](spark, root))
    parses = re.findall(r"from_json\(", plan)
    assert len(set(re.findall(r"from_json\([^)]*\)", plan))) <= 1 and len(parses) <= 2


def test_scan_reads_only_needed_columns(spark, root, capsys):
    JOBS["supplier_window_top3_batch"](spark, root).explain("formatted")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", capsys.readouterr().out)
    assert schemas
    for schema in schemas:
        assert "value:string" in schema and "key:" not in schema


def test_sql_job_uses_a_generator_not_a_join(spark, root):
    plan = plan_of(streams.page_view_keyword_counts_sql(spark, root))
    assert "Generate" in plan and "Join" not in plan


@pytest.mark.parametrize("name", ["keyword_counts_all_rows", "hot_word_reports", "page_view_keyword_counts"])
def test_words_are_shuffled_before_they_are_counted(spark, root, monkeypatch, name):
    counts, keyword_counts = [], views.keyword_counts
    monkeypatch.setattr(views, "keyword_counts", lambda rows: counts.append(keyword_counts(rows)) or counts[-1])
    JOBS[name](spark, root)
    plan = plan_of(counts[0])
    assert plan.index("partial_count") < plan.index("Exchange")


def test_sql_job_shuffles_words_before_it_counts_them(spark, root):
    plan = plan_of(streams.page_view_keyword_counts_sql(spark, root))
    assert plan.index("partial_count") < plan.index("Exchange")


@pytest.mark.parametrize("name", ["keyword_counts_all_rows", "page_view_keyword_counts_sql"])
def test_words_that_one_task_counts_do_not_grow_with_the_input(spark, root, name):
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "32k")
    try:
        tasks = JOBS[name](spark, root).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        for size in sizes:
            spark.conf.unset(size)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
