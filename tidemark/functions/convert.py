"""Typing text fields by a declared schema.

Text arrives where typed values are meant: scalar columns, arrays, bags,
alternating key/value arrays and positional rows.  Each declared type maps
to one built-in expression.  Conversions are strict — a text that does not
fit its type fails the job rather than turning into NULL — whatever the
session's ANSI setting, because the check is written out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fraction digits a Spark timestamp keeps; finer digits are cut off.
MICRO_DIGITS = 6
DATE_TEXT = "yyyy-MM-dd"
TIME_TEXT = "HH:mm:ss"
TIMESTAMP_PREFIX = len("yyyy-MM-dd HH:mm:ss")

SCALAR_TYPES = {
    "boolean": T.BooleanType(),
    "tinyint": T.ByteType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "time": T.TimestampType(),
    "timestamp": T.TimestampType(),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict(text: Column, typed: Column, type_name: str) -> Column:
    """``typed`` where it converts; a non-NULL text that gives NULL fails."""
    return F.when(
        text.isNotNull() & typed.isNull(),
        F.raise_error(F.concat(F.lit(f"text does not fit {type_name}: "), text)),
    ).otherwise(typed)


def to_boolean(text: Column | str) -> Column:
    """True exactly when the text is 'true' in any case; other text false."""
    text = _col(text)
    return F.when(text.isNotNull(), F.lower(text) == F.lit("true"))


def of_form(text: Column, form: str) -> Column:
    """The text if all of it has the form (a regular expression), else NULL."""
    return F.when(text.rlike(rf"\A(?:{form})\z"), text)


def number_form(type_name: str) -> str:
    """How a number of the type is written; a decimal has no more fraction
    digits than its scale."""
    if type_name in ("float", "double"):
        return r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity"
    if type_name.startswith("decimal"):
        scale = int(type_name.rstrip(") ").partition(",")[2] or 0)
        return rf"[+-]?\d+(\.\d{{0,{scale}}})?"
    return r"[+-]?\d+"


def to_number(text: Column | str, type_name: str) -> Column:
    text = _col(text)
    return strict(text, of_form(text, number_form(type_name)).try_cast(type_name), type_name)


def to_date(text: Column | str) -> Column:
    text = _col(text)
    return strict(text, F.try_to_date(text, DATE_TEXT), "date")


def to_time(text: Column | str) -> Column:
    """A time of day as the timestamp of that time on 1970-01-01 UTC."""
    text = _col(text)
    parsed = F.try_to_timestamp(
        F.concat(F.lit("1970-01-01 "), text), F.lit(f"yyyy-MM-dd {TIME_TEXT}")
    )
    return strict(text, parsed, "time")


def to_timestamp(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with 0 to 9 fraction digits, read as UTC.

    Digits beyond microseconds are cut off (not rounded) before parsing.
    """
    text = _col(text)
    whole = of_form(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?")
    kept = F.substring(whole, 1, TIMESTAMP_PREFIX + 1 + MICRO_DIGITS)
    return strict(text, kept.try_cast("timestamp"), "timestamp")


def to_scalar(text: Column | str, type_name: str) -> Column:
    """One scalar column by its declared SQL type name (``decimal(p,s)``
    included)."""
    name = type_name.strip().lower()
    if name == "boolean":
        return to_boolean(text)
    if name in ("tinyint", "smallint", "int", "bigint", "float", "double") or name.startswith("decimal"):
        return to_number(text, name)
    if name == "date":
        return to_date(text)
    if name == "time":
        return to_time(text)
    if name == "timestamp":
        return to_timestamp(text)
    if name == "string":
        return _col(text)
    raise ValueError(f"unsupported declared type {type_name!r}")


def int_array(texts: Column | str, type_name: str = "int") -> Column:
    """Each element typed, order and repeats kept; NULL array stays NULL."""
    return F.transform(_col(texts), lambda t: to_number(t, type_name))


def multiset(texts: Column | str, type_name: str = "int") -> Column:
    """Map of each distinct element to its number of occurrences."""
    values = int_array(texts, type_name)
    return F.map_from_entries(
        F.transform(
            F.array_distinct(values),
            lambda v: F.struct(
                v.alias("k"), F.size(F.filter(values, lambda x: x == v)).alias("n")
            ),
        )
    )


def pair_map(texts: Column | str, key_type: str = "int", value_type: str = "int") -> Column:
    """Map from alternating key and value texts; a repeated key keeps its
    last value.  An odd length fails; an empty array gives an empty map."""
    t = _col(texts)
    n = F.size(t)
    entries = F.transform(
        F.sequence(F.lit(1), F.greatest(F.floor(n / 2).cast("int"), F.lit(1))),
        lambda i: F.struct(
            to_number(F.element_at(t, 2 * i - 1), key_type).alias("k"),
            to_number(F.element_at(t, 2 * i), value_type).alias("v"),
        ),
    )
    map_type = f"map<{key_type},{value_type}>"
    empty = F.create_map().cast(map_type)
    merged = F.aggregate(
        entries,
        empty,
        lambda acc, e: F.map_concat(
            F.map_filter(acc, lambda k, _v: k != e["k"]), F.create_map(e["k"], e["v"])
        ),
    )
    return (
        F.when(t.isNull(), F.lit(None).cast(map_type))
        .when(n % 2 == 1, F.raise_error(F.lit("key/value array of odd length")).cast(map_type))
        .when(n == 0, empty)
        .otherwise(merged)
    )


def positional_row(texts: Column | str, fields: list[tuple[str, str]]) -> Column:
    """Struct whose i-th field is element i of the array, typed; a NULL
    array gives a NULL row."""
    t = _col(texts)
    parts = [
        to_scalar(F.element_at(t, i + 1), type_name).alias(name)
        for i, (name, type_name) in enumerate(fields)
    ]
    return F.when(t.isNotNull(), F.struct(*parts))
