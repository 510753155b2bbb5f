"""Strict JSON decoding of message payloads against a declared flat schema.

A payload either decodes into a typed row or fails with exactly one cause. The
first rule that holds decides the cause:

1. ``EMPTY_PAYLOAD``: null, zero bytes, or only spaces, tabs, CR and LF.
2. ``INVALID_ENCODING``: the bytes are not UTF-8 (UTF-16 bodies included).
3. ``MALFORMED_JSON``: no complete JSON value after optional white space. Single
   quotes, trailing commas, repeated keys and truncation fail; text after a
   complete value is ignored.
4. ``NOT_AN_OBJECT``: the value is not an object (JSON ``null`` included).
5. ``UNKNOWN_FIELD``: a key outside the schema; names are case-sensitive.
6. ``TYPE_MISMATCH``: a value that cannot be coerced to its field's type.

Coercion: a string field takes any scalar (a number as it is written in the
payload, digit for digit, and booleans as their words) and rejects objects and arrays. An integer field takes integers, decimals
(truncated toward zero) and digit strings with an optional sign; ``""`` and
``"null"`` give null; booleans, containers, other strings and values outside the
field's range are rejected. Missing keys and JSON nulls give null.

Everything is a Spark built-in expression (``try_parse_json`` and the variant
functions), so decoding stays inside whole-stage code generation and never
leaves the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The error causes, in the order their rules are tested.
EMPTY_PAYLOAD = "EMPTY_PAYLOAD"
INVALID_ENCODING = "INVALID_ENCODING"
MALFORMED_JSON = "MALFORMED_JSON"
NOT_AN_OBJECT = "NOT_AN_OBJECT"
UNKNOWN_FIELD = "UNKNOWN_FIELD"
TYPE_MISMATCH = "TYPE_MISMATCH"
ERROR_CLASSES = (
    EMPTY_PAYLOAD,
    INVALID_ENCODING,
    MALFORMED_JSON,
    NOT_AN_OBJECT,
    UNKNOWN_FIELD,
    TYPE_MISMATCH,
)

# JSON white space: space, tab, line feed and carriage return.
JSON_SPACE = " \t\r\n"

# The decoded news message: by STRING, score INT, title STRING.
NEWS_SCHEMA = T.StructType(
    [
        T.StructField("by", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("title", T.StringType()),
    ]
)

# A complete top-level scalar that Spark's parser rejects only because text follows
# it, such as ``123-45`` or ``nulls``. Such payloads hold one JSON value and so are
# not malformed.
_SCALAR_PREFIX = r"^[ \t\r\n]*(-?[0-9]|true|false|null)"
_DIGIT_STRING = r"^[+-]?[0-9]+\z"
_CONTAINER = r"^(OBJECT|ARRAY)"
_NUMBER = r"^(BIGINT|DOUBLE|DECIMAL)"


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def _written_number(text: Column, name: str) -> Column:
    """The number that member ``name`` has in a flat JSON object, as written there.

    Null if the member isn't found, as when its name is written with escapes.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    space = r"[ \t\r\n]*+"
    member = rf"{space}\Q{json.dumps(name, ensure_ascii=False)}\E{space}:{space}"
    other = rf'{space}{string}{space}:{space}(?:{string}|[^",}}]++){space},'
    found = F.regexp_extract(text, rf"^{space}\{{(?:(?!{member}){other})*+{member}(-?[0-9][0-9.eE+-]*)", 1)
    return F.nullif(found, F.lit(""))


def _field_value(text: Column, raw: Column, kind: Column, field: T.StructField) -> tuple[Column, Column]:
    """Return (value, is_bad) for one schema field, from the payload's text, the field's
    sub-variant and its type name."""
    if isinstance(field.dataType, T.StringType):
        plain = F.try_variant_get(raw, "$", "string")
        value = F.when(kind.rlike(_NUMBER), F.coalesce(_written_number(text, field.name), plain)).when(
            kind != "VOID", plain)
        return value, F.coalesce(kind.rlike(_CONTAINER), F.lit(False))
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        target = field.dataType.simpleString()
        digits = F.try_variant_get(raw, "$", "string")
        is_text = kind == "STRING"
        value = (
            F.when(kind.rlike(_NUMBER), F.try_variant_get(raw, "$", target))
            .when(is_text & digits.rlike(_DIGIT_STRING), digits.try_cast(field.dataType))
        )
        is_null = raw.isNull() | (kind == "VOID") | (is_text & digits.isin("", "null"))
        return value, ~is_null & value.isNull()
    raise TypeError(f"unsupported field type for {field.name}: {field.dataType}")


def decode_frame(df: DataFrame, payload: str, schema: T.StructType = NEWS_SCHEMA,
                 binary: bool = True, out: str = "_decode") -> DataFrame:
    """Add ``out``: the decode result of column ``payload`` (BINARY, or STRING when
    ``binary`` is false) against ``schema``.

    ``out`` is ``STRUCT<error_class, error_field, value STRUCT<schema>>``: ``error_class``
    is null for a decoded payload, ``error_field`` names the unknown key or the badly
    typed field for the last two causes, and ``value`` is null whenever decoding failed.

    The work is split over a few projections so that each payload is parsed once and
    each field is extracted once; every later rule reads those columns.
    """
    names = [f.name for f in schema.fields]
    tmp = {f.name: (f"{out}_raw_{i}", f"{out}_kind_{i}") for i, f in enumerate(schema.fields)}
    text_col, var_col, keys_col = f"{out}_text", f"{out}_variant", f"{out}_keys"
    flag_empty, flag_invalid, flag_object = f"{out}_empty", f"{out}_invalid", f"{out}_object"
    src = F.col(payload)
    text = src.cast("string") if binary else src

    staged = df.withColumns({
        text_col: text,
        flag_empty: src.isNull() | (F.btrim(text, F.lit(JSON_SPACE)) == ""),
        flag_invalid: ~F.is_valid_utf8(text) if binary else F.lit(False),
    })
    usable = ~F.col(flag_empty) & ~F.col(flag_invalid)
    staged = staged.withColumn(var_col, F.when(usable, F.try_parse_json(F.col(text_col))))
    is_object = F.col(var_col).isNotNull() & F.ltrim(F.col(text_col), F.lit(JSON_SPACE)).startswith("{")
    staged = staged.withColumns({
        flag_object: is_object,
        **{raw: F.when(is_object, F.variant_get(F.col(var_col), _path(name), "variant"))
           for name, (raw, _) in tmp.items()},
    })
    staged = staged.withColumns({kind: F.schema_of_variant(F.col(raw)) for raw, kind in tmp.values()})

    fields = {f.name: _field_value(F.col(text_col), F.col(tmp[f.name][0]), F.col(tmp[f.name][1]), f)
              for f in schema.fields}
    bad_field = F.coalesce(*[F.when(bad, F.lit(name)) for name, (_, bad) in fields.items()])
    known = F.array(*[F.lit(n) for n in names])
    unknown = F.get(F.array_except(F.json_object_keys(F.col(text_col)), known), 0)
    staged = staged.withColumn(keys_col, F.when(F.col(flag_object), unknown))

    error_class = (
        F.when(F.col(flag_empty), F.lit(EMPTY_PAYLOAD))
        .when(F.col(flag_invalid), F.lit(INVALID_ENCODING))
        .when(F.col(var_col).isNull() & ~F.col(text_col).rlike(_SCALAR_PREFIX), F.lit(MALFORMED_JSON))
        .when(~F.col(flag_object), F.lit(NOT_AN_OBJECT))
        .when(F.col(keys_col).isNotNull(), F.lit(UNKNOWN_FIELD))
        .when(bad_field.isNotNull(), F.lit(TYPE_MISMATCH))
    )
    error_field = F.when(F.col(flag_object), F.coalesce(F.col(keys_col), bad_field))
    value = F.struct(*[fields[f.name][0].cast(f.dataType).alias(f.name) for f in schema.fields])
    result = F.struct(error_class.alias("error_class"), error_field.alias("error_field"),
                      value.alias("value"))
    temps = [text_col, var_col, keys_col, flag_empty, flag_invalid, flag_object,
             *[c for pair in tmp.values() for c in pair]]
    staged = staged.withColumn(out, result).drop(*temps)
    cls = F.col(f"{out}.error_class")
    decoded = F.struct(
        cls.alias("error_class"),
        F.col(f"{out}.error_field").alias("error_field"),
        F.when(cls.isNull(), F.col(f"{out}.value")).alias("value"),
    )
    # The guard is always true but not deterministic, which keeps the optimizer from
    # copying the decode into later filters or projections: a filter on the result
    # would otherwise be pushed below this projection with the whole decode inlined,
    # parsing each payload several times. Filter raw columns before decoding instead.
    return staged.withColumn(out, F.when(F.spark_partition_id() >= 0, decoded))
