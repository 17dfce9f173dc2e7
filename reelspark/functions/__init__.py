"""Column expressions shared by batch and streaming jobs."""

from reelspark.functions.dates import parse_release_date
from reelspark.functions.json import (
    decode_json,
    field_type,
    object_schema,
    parse_for_check,
    sanitize_nan_tokens,
    type_is_bad,
    type_is_missing,
)
from reelspark.functions.vectors import dot

__all__ = [
    "decode_json",
    "field_type",
    "dot",
    "object_schema",
    "parse_for_check",
    "parse_release_date",
    "sanitize_nan_tokens",
    "type_is_bad",
    "type_is_missing",
]
