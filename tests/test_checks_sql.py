"""Every job that has DuckDB SQL stating its result matches it, on the
sf0.01 tables and on the small tables with NULLs and repeated rows and keys."""

import pytest

from tests.compare import assert_same
from tidemark.plans import check_sql, check_sql_all
from tidemark.plans.catalog import JOBS

NAMES = sorted(check_sql_all())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_dir, name, tables):
    root = f"{data_dir}/{tables}"
    df = JOBS[name](spark, root)
    assert_same(df, root, check_sql(name))
