"""Strict JSON handling on top of Spark's VARIANT type.

``try_parse_json`` already rejects single quotes, ``NaN`` tokens, leading
zeros and unquoted names, but it stops reading after the first complete value.
To see text that follows the value, the payload is parsed inside an array with
an end mark behind it. Junk after the value breaks the array, closes it before
the mark, or moves the mark. The parsed value is element 0, so each payload is
parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Follows each payload in its wrapper.
END_MARK = "\u0003end of payload"


def utf8_text(binary: Column) -> Column:
    """Binary payload as text, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(binary.cast("string"))


def strict_json_document(text: Column) -> Column:
    """Parse ``text`` into a wrapper variant ``[value, END_MARK]``; null when unparsable.

    Use ``wrapped_single`` on the result to require that the text held exactly
    one JSON value, and ``$[0]...`` paths to read the value itself.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"\\u0003end of payload"]')))


def wrapped_single(doc: Column) -> Column:
    """True when the wrapper holds one value, so nothing followed it but blanks."""
    return doc.isNotNull() & F.coalesce(F.try_variant_get(doc, "$[1]", "string") == END_MARK, F.lit(False))


def all_objects(array_value: Column) -> Column:
    """True when a variant is a non-empty JSON array whose elements are all
    objects. Each element is cast to an empty struct: objects succeed, any
    other element (including JSON null) becomes null and is compacted away."""
    shells = F.try_variant_get(array_value, "$", "array<struct<>>")
    return (F.size(shells) > 0) & (F.size(F.array_compact(shells)) == F.size(shells))


def json_kind(value: Column) -> Column:
    """JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; SQL null when absent."""
    return F.schema_of_variant(value)


def is_string_kind(kind: Column) -> Column:
    """``kind`` is a ``json_kind`` result naming a JSON string."""
    return F.coalesce(kind == F.lit("STRING"), F.lit(False))


def is_number_kind(kind: Column) -> Column:
    """``kind`` is a ``json_kind`` result naming a JSON number."""
    return F.coalesce(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"), F.lit(False))
