"""Column expressions shared by the operators: all built-in Spark functions."""

from tickwise.functions.json import json_kind, strict_json_document, utf8_text
from tickwise.functions.numbers import decimal_text_to_double, json_number
from tickwise.functions.times import (
    iso_second_text,
    parse_utc_second,
    parse_utc_second_strict,
    time_of_day_label,
)

__all__ = [
    "utf8_text",
    "strict_json_document",
    "json_kind",
    "decimal_text_to_double",
    "json_number",
    "parse_utc_second",
    "parse_utc_second_strict",
    "iso_second_text",
    "time_of_day_label",
]
