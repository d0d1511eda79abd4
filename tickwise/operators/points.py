"""Chart points parsed from summary messages on the pub/sub layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json import is_string_kind, json_kind, strict_json_document, utf8_text, wrapped_single
from tickwise.functions.numbers import json_number_text
from tickwise.functions.times import parse_utc_second_strict, time_of_day_label

CHART_CHANNEL = "price-averages"
POINT_REJECT_REASONS = ["bad_json", "bad_symbol", "bad_sample_time", "bad_average"]


def select_channel(messages: DataFrame, channel: str = CHART_CHANNEL) -> DataFrame:
    """Messages of one channel, compared exactly."""
    return messages.where(F.col("channel") == F.lit(channel))


def decode_points(messages: DataFrame) -> DataFrame:
    """Parse summary payloads into ``symbol``, ``x`` (sample time), ``y``
    (average) and ``label``, with ``reason`` naming the first failed check
    (null for a good point). Other input columns pass through.

    A payload must be valid UTF-8 and exactly one strict JSON object; the
    symbol a non-empty JSON string; ``last_sample_time`` exactly
    ``yyyy-MM-ddTHH:mm:ssZ`` naming a real time; the average a finite number
    or plain decimal text.
    """
    keep = [c for c in messages.columns if c != "value"]
    staged = messages.select(*keep, "value", utf8_text(F.col("value")).alias("_dec_text"))
    staged = staged.select("*", strict_json_document(F.col("_dec_text")).alias("_dec_doc"))
    doc = F.col("_dec_doc")
    staged = staged.select(
        *keep,
        "value",
        F.coalesce(
            wrapped_single(doc)
            # an object casts to an empty struct; anything else gives null
            & F.try_variant_get(doc, "$[0]", "struct<>").isNotNull()
            & F.col("_dec_text").rlike(r"\}\s*$"),
            F.lit(False),
        ).alias("_dec_ok"),
        F.try_variant_get(doc, "$[0].symbol", "variant").alias("_dec_sym"),
        F.try_variant_get(doc, "$[0].last_sample_time", "variant").alias("_dec_time"),
        F.try_variant_get(doc, "$[0].average", "variant").alias("_dec_avg"),
    )
    staged = staged.select(
        "*",
        json_kind(F.col("_dec_sym")).alias("_dec_sym_kind"),
        json_kind(F.col("_dec_time")).alias("_dec_time_kind"),
    )
    ok = F.col("_dec_ok")
    symbol = F.when(ok & is_string_kind(F.col("_dec_sym_kind")), F.try_variant_get("_dec_sym", "$", "string"))
    time_text = F.when(ok & is_string_kind(F.col("_dec_time_kind")), F.try_variant_get("_dec_time", "$", "string"))
    fields = F.struct(
        ok.alias("json_ok"),
        symbol.alias("symbol"),
        parse_utc_second_strict(time_text).alias("x"),
        F.when(ok, json_number_text(F.col("_dec_avg"))).alias("y"),
    )
    # one-row generator: keeps later filters from re-parsing the payload
    out = staged.select(*keep, "value", F.inline(F.array(fields)))
    reason = (
        F.when(~F.col("json_ok"), F.lit("bad_json"))
        .when(F.col("symbol").isNull() | (F.col("symbol") == ""), F.lit("bad_symbol"))
        .when(F.col("x").isNull(), F.lit("bad_sample_time"))
        .when(F.col("y").isNull(), F.lit("bad_average"))
    )
    return out.withColumn("reason", reason).withColumn("label", time_of_day_label(F.col("x"))).drop("json_ok")


def to_points(messages: DataFrame) -> DataFrame:
    """Good points only: ``seq``-carrying rows with symbol, x, y and label."""
    return decode_points(messages).where(F.col("reason").isNull()).drop("reason")
