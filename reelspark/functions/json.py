"""Decoding and checking JSON message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A bare NaN token used as a JSON value (after ':', '[' or ','), which some
# producers write for a missing value.
_NAN_TOKEN = r"([:\[,]\s*)NaN(?=\s*[,}\]])"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _stays_open(text: Column, parsed_in_object: Column) -> Column:
    """Whether a text that parses as the only element of an array is one value alone.

    A closing bracket in it may end the array early and hide what follows. The same text
    can't end an object early, too, so it must also parse as a field of one."""
    return F.when(F.contains(text, F.lit("]")), parsed_in_object.isNotNull()).otherwise(True)


def _as_field(text: Column) -> Column:
    return F.concat(F.lit('{"value":'), text, F.lit("}"))


def decode_json(value: Column | str, schema: T.StructType, corrupt_column: str | None = None) -> Column:
    """Parse a binary or text JSON value against `schema` (a struct column).

    Permissive: unknown fields are ignored; a field that is absent, null, a
    bare NaN or of the wrong type (a string "4", a fraction 3.5) becomes null
    while the other fields keep their values; a null, empty or unparseable
    value gives a struct of nulls. Nothing is dropped. With `corrupt_column`,
    the struct also carries that text field, holding the raw value of every
    message that did not parse cleanly."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    # As the only element of an array, the value must be one whole JSON value:
    # text after an object, or a second object, would otherwise go unnoticed.
    strict = {"allowSingleQuotes": "false"}
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), strict)
    in_object = F.from_json(_as_field(text), T.StructType([T.StructField("value", schema)]), strict)["value"]
    alone = (F.coalesce(F.size(elements), F.lit(0)) == 1) & _stays_open(text, in_object)
    if corrupt_column is None:
        return F.when(alone, F.get(elements, F.lit(0)))
    extended = T.StructType([*schema.fields, T.StructField(corrupt_column, T.StringType(), True)])
    parsed = F.from_json(text, extended, {**strict, "columnNameOfCorruptRecord": corrupt_column})
    broken = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields], text.alias(corrupt_column))
    return F.when(F.coalesce(alone, F.lit(False)), parsed).otherwise(broken)


def sanitize_nan_tokens(text: Column) -> Column:
    """Replace bare NaN values by JSON null so a strict parser accepts them.
    Text inside string values may be touched too; the result is only used to
    classify value types, never as data."""
    return F.regexp_replace(text, _NAN_TOKEN, "$1null")


def field_type(parsed: Column | str, field: str) -> Column:
    """JSON type of top-level `field` of a parsed value, e.g. 'BIGINT',
    'STRING', 'DECIMAL(2,1)', 'VOID' (null) or 'ARRAY<STRING>'; '' if the
    field is absent. Compute it once per message and field, as its own column."""
    col = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.coalesce(F.schema_of_variant(F.variant_get(col, f"$.{field}", "variant")), F.lit(""))


def parse_for_check(value: Column | str) -> Column:
    """The value parsed strictly into a variant (bare NaN values read as
    null); null when it is not exactly one valid JSON value. Compute it once
    per message."""
    raw = F.col(value) if isinstance(value, str) else value
    text = sanitize_nan_tokens(raw.cast("string"))
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.variant_get(elements, "$[1]", "variant").isNull()
    return F.when(alone & _stays_open(text, F.try_parse_json(_as_field(text))), F.variant_get(elements, "$[0]", "variant"))


def object_schema(parsed: Column | str) -> Column:
    """Schema text of a parsed value ('OBJECT<a: BIGINT, ...>'); a value is
    one JSON object when the text starts with 'OBJECT<'. Compute it once per
    message, as its own column."""
    col = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.schema_of_variant(col)


def type_is_bad(kind: Column | str, dtype: T.DataType) -> Column:
    """Whether a field of JSON type `kind` (see `field_type`) breaks the
    declared `dtype`: integers need a number without fraction or exponent,
    text a string, arrays an array of strings. Absent and null fields pass."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        ok = kind.isin(*_INTEGER_TYPES)
    elif isinstance(dtype, T.StringType):
        ok = kind == "STRING"
    elif isinstance(dtype, T.ArrayType):
        ok = kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
    else:
        ok = F.lit(True)
    return (kind != "") & (kind != "VOID") & ~ok


def type_is_missing(kind: Column | str) -> Column:
    """Whether a field of JSON type `kind` is absent, null or NaN."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    return kind.isin("", "VOID")
