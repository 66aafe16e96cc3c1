"""JSON message codecs.

Strict decoding binds fields by name and fails the job on an unreadable
message.  Lenient decoding skips anything that is not a JSON object, gives
NULL for missing or ill-typed fields and accepts quoted numbers.  Encoding
writes one JSON object per row with NULLs kept as JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalar import MILLI_TEXT, SECOND_TEXT

# Declared message layouts: field name → Spark type.
VIEW_FIELDS = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("click_time", T.TimestampType()),
    ]
)
BID_FIELDS = T.StructType(
    [
        T.StructField("bidtime", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("supplier", T.StringType()),
    ]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object (not null, array, scalar,
    empty or malformed text)."""
    return object_fields(text).isNotNull()


def _alone(text: Column) -> Column:
    """The text as the only element of a JSON array: parsed this way, text
    after the first value makes the whole unreadable instead of being ignored."""
    return F.concat(F.lit("["), text, F.lit("]"))


def decode_strict(df: DataFrame, text: str, schema: T.StructType) -> DataFrame:
    """One row per row of ``df`` with ``text`` replaced by one typed column
    per field of ``schema``, bound by name; a text that is not exactly one JSON
    object fails the job, a NULL text gives a row of NULLs.

    As in ``decode_lenient``, the parsed struct passes through a generator so
    later filters on its fields stay after the single parse.
    """
    keep = [c for c in df.columns if c != text]
    parsed = F.from_json(_alone(_col(text)), T.ArrayType(schema), {"mode": "FAILFAST"})
    one = (F.size("_parsed") == 1) & F.element_at("_parsed", 1).isNotNull()
    row = (
        F.when(F.col("_parsed").isNull(), F.array(F.lit(None).cast(schema)))
        .when(one, F.col("_parsed"))
        .otherwise(F.raise_error(F.lit("text is not one JSON object")).cast(T.ArrayType(schema)))
    )
    return df.select(*keep, parsed.alias("_parsed")).select(*keep, F.inline(row))


def _lenient_field(value: Column, field: T.StructField, time_formats: dict) -> Column:
    dtype, kind = field.dataType, F.schema_of_variant(value)
    raw = F.try_variant_get(value, "$", "string")
    if isinstance(dtype, (T.StringType, T.TimestampType)):
        raw = F.when(kind == "STRING", raw)
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.IntegralType):
        raw = F.when(kind.isin("BIGINT", "STRING"), raw)
    if isinstance(dtype, T.TimestampType):
        fmt = time_formats.get(field.name)
        if fmt is None:
            return raw.try_cast(dtype)
        return F.try_to_timestamp(raw, F.lit(fmt))
    return raw.try_cast(dtype)


def object_fields(text: Column | str) -> Column:
    """Parse JSON once into a map of field name to field value, which keeps the
    value's JSON type (``VARIANT``).

    A JSON object gives a map; anything else — null, an array, a scalar, empty or
    malformed text, an object with an inner one that repeats a name — gives NULL.
    Project it into its own column and read fields from that column, so the
    text is parsed once per row.
    """
    found = F.from_json(_alone(_col(text)), T.ArrayType(T.MapType(T.StringType(), T.VariantType())))
    return F.get(F.get(F.filter(F.array(found), lambda values: F.size(values) == 1), F.lit(0)), F.lit(0))


def typed_fields(
    fields: Column | str,
    schema: T.StructType,
    time_formats: dict[str, str] | None = None,
) -> Column:
    """Typed struct from an ``object_fields`` map, NULL where the map is.

    Numbers may be quoted; a value of another type than its field, or that does
    not fit it, becomes NULL: a number in a text field as well as text in a
    number field.  Timestamps are parsed
    with the format given per field.
    """
    fields = _col(fields)
    time_formats = time_formats or {}
    typed = [
        _lenient_field(fields[f.name], f, time_formats).alias(f.name) for f in schema
    ]
    return F.when(fields.isNotNull(), F.struct(*typed))


def decode_lenient(
    df: DataFrame,
    text: str,
    schema: T.StructType,
    time_formats: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``text`` is a JSON object, with ``text``
    replaced by one typed column per field of ``schema``; missing or
    ill-typed fields are NULL.

    The text is parsed once into its own column; the typed row then passes
    through a generator (``inline`` of a zero- or one-element array), which
    drops non-objects and keeps later filters on the typed fields from being
    pushed back into the parse, where they would parse the text again.
    """
    keep = [c for c in df.columns if c != text]
    parsed = df.select(*keep, object_fields(text).alias("_fields"))
    typed = typed_fields("_fields", schema, time_formats)
    return parsed.select(
        *keep, F.inline(F.filter(F.array(typed), lambda row: row.isNotNull()))
    )


def encode_json(*cols: Column | str, time_format: str = MILLI_TEXT) -> Column:
    """One JSON object per row; NULL fields are written as null."""
    return F.to_json(
        F.struct(*[_col(c) for c in cols]),
        {"timestampFormat": time_format, "ignoreNullFields": "false"},
    )


VIEW_TIME_FORMATS = {"click_time": MILLI_TEXT}
BID_TIME_FORMAT = SECOND_TEXT
