"""Number parsing for prices and averages carried in JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.json import is_number_kind, is_string_kind, json_kind

# A plain decimal number, optionally signed, with an optional exponent:
# "101.25", "-1", ".5", "1.", "1e3". Thousands separators, suffixes such as
# "12.5d", and words such as "nan" or "inf" do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def decimal_text_to_double(text: Column) -> Column:
    """Text that is a plain decimal number after trimming blanks, as a double."""
    trimmed = F.trim(text)
    return _finite(F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double")))


def json_number(value: Column, kind: Column | None = None) -> Column:
    """A variant holding a finite JSON number, or a string of a plain decimal
    number, as a double; null for anything else (booleans, words, objects).
    Pass ``kind`` (its ``json_kind``) when it is already computed."""
    kind = json_kind(value) if kind is None else kind
    return (
        F.when(is_number_kind(kind), _finite(F.try_variant_get(value, "$", "double")))
        .when(is_string_kind(kind), decimal_text_to_double(F.try_variant_get(value, "$", "string")))
    )


def json_number_text(value: Column) -> Column:
    """Same result as ``json_number`` without inspecting the JSON type: a
    variant's text form is the number itself for a JSON number (``Infinity``
    for one out of range, which does not match), the string for a JSON string,
    and ``true``, ``{...}`` or ``[...]`` for anything else, so one decimal-text
    test covers every case."""
    return decimal_text_to_double(F.try_variant_get(value, "$", "string"))
