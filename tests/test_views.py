"""Page-view jobs without a DuckDB statement of their result."""

import pytest

from tidemark.plans import views


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_upper_is_full_unicode_mapping(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    names = {
        tuple(r[:3]): r[3]
        for r in views.views(spark, root).select("topic", "partition", "offset", "full_name").collect()
    }
    got = views.product_name_upper(spark, root).collect()
    assert len(got) == len(names)
    for r in got:
        name = names[tuple(r[:3])]
        assert r.upper_name == (None if name is None else name.upper())


def test_upper_examples(spark):
    df = spark.createDataFrame([("straße",), ("游戏手机 5g",), (None,)], "t string")
    from tidemark.functions.scalar import upper_text

    assert [r[0] for r in df.select(upper_text("t")).collect()] == ["STRASSE", "游戏手机 5G", None]
