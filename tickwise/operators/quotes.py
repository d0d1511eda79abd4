"""Decoding and validating quote messages.

A quote message is a UTF-8 JSON array of quote objects; only element 0 is
read. Decoding never fails a job: a payload that cannot be read yields null
fields, and ``with_reject_reason`` names the first check it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json import (
    all_objects,
    is_string_kind,
    json_kind,
    strict_json_document,
    utf8_text,
    wrapped_single,
)
from tickwise.functions.numbers import json_number_text
from tickwise.functions.times import parse_utc_second

# Rejection reasons, in the order they are checked.
REJECT_REASONS = ["bad_envelope", "bad_price", "bad_time", "bad_symbol"]

_QUOTE = "$[0][0]"  # element 0 of the payload, inside the parse wrapper


_FIELDS = [("StockSymbol", "_dec_sym"), ("LastTradePrice", "_dec_price"), ("LastTradeDateTime", "_dec_time")]


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"{_QUOTE}.{name}", "variant")


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Decode ``(seq, arrival_ts, value)`` messages into typed quote fields.

    Adds ``envelope_ok`` (valid UTF-8, exactly one strict JSON value, a
    non-empty array whose elements are all objects), ``symbol`` (a JSON string,
    kept exactly), ``price`` (finite JSON number or plain decimal text),
    ``last_trade_time`` (the text as given) and ``trade_time`` (that text parsed
    as a UTC second). Fields are null when the envelope is not ok. The raw
    ``value`` is kept for quarantine; other input columns pass through.
    """
    passthrough = [c for c in messages.columns if c != "value"]
    staged = messages.select(*passthrough, "value", utf8_text(F.col("value")).alias("_dec_text"))
    staged = staged.select("*", strict_json_document(F.col("_dec_text")).alias("_dec_doc"))

    # Each piece of the parsed payload is extracted once, in its own column.
    doc = F.col("_dec_doc")
    staged = staged.select(
        *passthrough,
        "value",
        F.coalesce(
            wrapped_single(doc)
            & all_objects(F.try_variant_get(doc, "$[0]", "variant"))
            # a strict array of objects ends in "}" and "]"; anything else trailed it
            & F.col("_dec_text").rlike(r"\}\s*\]\s*$"),
            F.lit(False),
        ).alias("_dec_ok"),
        *[_field(doc, name).alias(alias) for name, alias in _FIELDS],
    )
    # only the symbol and the time need their JSON type; a price's text form
    # already tells a finite number or plain decimal text from anything else
    staged = staged.select(
        "*", *[json_kind(F.col(alias)).alias(f"{alias}_kind") for alias in ["_dec_sym", "_dec_time"]]
    )
    ok = F.col("_dec_ok")
    fields = F.struct(
        ok.alias("envelope_ok"),
        F.when(ok & is_string_kind(F.col("_dec_sym_kind")), F.try_variant_get("_dec_sym", "$", "string")).alias("symbol"),
        F.when(ok, json_number_text(F.col("_dec_price"))).alias("price"),
        F.when(ok & is_string_kind(F.col("_dec_time_kind")), F.try_variant_get("_dec_time", "$", "string")).alias(
            "last_trade_time"
        ),
    )
    # The fields come out of a one-row generator: filters on them then stay
    # above it instead of being pushed down and re-parsing every payload once
    # per reference.
    decoded = staged.select(*passthrough, "value", F.inline(F.array(fields)))
    return decoded.withColumn("trade_time", parse_utc_second(F.col("last_trade_time")))


def reject_reason(need_time: bool) -> Column:
    """The first validation rule a decoded quote fails, or null when valid."""
    reason = F.when(~F.col("envelope_ok"), F.lit("bad_envelope")).when(F.col("price").isNull(), F.lit("bad_price"))
    if need_time:
        reason = reason.when(F.col("trade_time").isNull(), F.lit("bad_time"))
    return reason.when(F.col("symbol").isNull() | (F.col("symbol") == ""), F.lit("bad_symbol"))


def with_reject_reason(decoded: DataFrame, need_time: bool) -> DataFrame:
    return decoded.withColumn("reason", reject_reason(need_time))


def split_invalid(decoded: DataFrame, need_time: bool) -> tuple[DataFrame, DataFrame]:
    """Split decoded quotes into ``(valid, rejected)``; rejected rows keep the
    raw ``value`` and a ``reason``. Copies of a message stay copies: callers
    deduplicate by ``seq`` where they need one row per message."""
    tagged = with_reject_reason(decoded, need_time)
    valid = tagged.where(F.col("reason").isNull()).drop("reason", "envelope_ok")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def one_per_seq(df: DataFrame) -> DataFrame:
    """One row per message: rows sharing ``seq`` are identical copies, so a
    plain ``distinct`` over the selected columns removes them. It plans as a
    hash aggregate on the map side and again after the exchange, unlike
    ``dropDuplicates([seq])``, whose ``first()`` buffers need a sort."""
    return df.distinct()


def select_symbols(quotes: DataFrame, symbols: list[str]) -> DataFrame:
    """Limit a quote feed to the configured symbols (exact match)."""
    return quotes.where(F.col("symbol").isin(symbols))
