"""Functions callable by name from Spark SQL.

They are SQL-bodied temporary functions, so Catalyst inlines them and no
Python runs on executors:

* ``sex_trans(code INT)``   — 1 → 男, other codes → 女, NULL → NULL,
* ``utc2local(ts)``         — the timestamp plus the fixed eight hours,
* ``java_upper(text)``      — full Unicode upper case,
* ``wordsplit(text)``       — a table function, one row per word, used as
  ``LATERAL wordsplit(full_name)``,
* a lookup in a keyed store (``register_lookup``), also a table function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.scalar import FEMALE, LOCAL_OFFSET_MS, MALE
from tidemark.functions.words import WORD_PATTERN


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_functions(spark: SparkSession) -> None:
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION sex_trans(code INT) RETURNS STRING "
        f"RETURN CASE WHEN code = 1 THEN {_sql_text(MALE)} "
        f"WHEN code IS NOT NULL THEN {_sql_text(FEMALE)} END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION utc2local(ts TIMESTAMP) RETURNS TIMESTAMP "
        f"RETURN timestamp_micros(unix_micros(ts) + {LOCAL_OFFSET_MS * 1000})"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION java_upper(text STRING) RETURNS STRING "
        "RETURN upper(text)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION wordsplit(text STRING) "
        "RETURNS TABLE (word STRING) "
        f"RETURN SELECT explode(regexp_extract_all(text, {_sql_text(WORD_PATTERN)}, 0))"
    )


def register_lookup(store: DataFrame, name: str = "store_lookup") -> None:
    """Make a keyed store callable from SQL as a table function of the key.

    ``store`` has one row per ``key``.  ``LATERAL store_lookup(k)`` adds its other
    columns to every row; a key that is not stored, or NULL, gives a row of NULLs.
    Spark plans the calls as one join with the store, not as a request per row.
    """
    quoted = lambda c: f"`{c.replace('`', '``')}`"
    fields = [f for f in store.schema if f.name != "key"]
    columns = ", ".join(quoted(f.name) for f in fields)
    store.createOrReplaceTempView(f"{name}_rows")
    store.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(k STRING) "
        f"RETURNS TABLE ({', '.join(f'{quoted(f.name)} {f.dataType.simpleString()}' for f in fields)}) "
        f"RETURN SELECT hit.* FROM (SELECT any_value(struct({columns})) AS hit FROM {name}_rows WHERE key = k)"
    )
