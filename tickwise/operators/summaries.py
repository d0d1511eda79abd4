"""Tumbling-window price summaries over arrival time.

A summary covers every valid quote whose ``arrival_ts`` falls in a window
(start inclusive, end exclusive, aligned to multiples of the window length
since the epoch). Repeated polls of the same trade all count, so the average
is sample-weighted; copies of one message (same ``seq``) count once.
``last_trade_time`` is the text of the window's first message by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.encode import encode_summary
from tickwise.functions.times import iso_second_text


def _aggregates(by_symbol: bool, extras: bool, order: Column | str = "seq") -> list[Column]:
    cols = [
        F.count(F.lit(1)).alias("n_records"),
        F.sum("price").alias("_price_sum"),
        F.min_by("last_trade_time", order).alias("last_trade_time"),
    ]
    if not by_symbol:
        cols.append(F.min_by("symbol", order).alias("symbol"))
    if extras:
        cols += [
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            # offsets from the window start keep the sum far from overflow
            F.sum(F.unix_micros("arrival_ts") - F.unix_micros(F.col("window.start"))).alias("_offset_sum"),
        ]
    return cols


def _finish(agg: DataFrame, extras: bool, encode: bool) -> DataFrame:
    out = agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "symbol",
        "n_records",
        (F.col("_price_sum") / F.col("n_records")).alias("average"),
        *([F.col("min_price"), F.col("max_price")] if extras else []),
        "last_trade_time",
        iso_second_text(F.col("window.end")).alias("last_sample_time"),
        *(
            [
                F.timestamp_micros(
                    F.unix_micros(F.col("window.start")) + F.expr("_offset_sum div n_records")
                ).alias("mean_time")
            ]
            if extras
            else []
        ),
    )
    if encode:
        out = out.withColumn(
            "value",
            encode_summary(F.col("symbol"), F.col("last_trade_time"), F.col("last_sample_time"), F.col("average")),
        )
    return out


def summarize(
    quotes: DataFrame,
    window: str = "5 seconds",
    by_symbol: bool = True,
    extras: bool = False,
    encode: bool = True,
) -> DataFrame:
    """Batch summaries of valid quotes (copies of a message allowed).

    ``by_symbol=True`` gives one row per window and exact symbol;
    ``by_symbol=False`` averages every symbol in a window together and labels
    the row with the first message's symbol. ``extras`` adds min/max price and
    the mean arrival time.

    Copies of a message (identical rows) are removed first with a hash
    ``distinct`` (an even spread whatever the symbol mix), and the summary aggregates are all partial
    aggregates, so a symbol carrying a large share of the feed is combined on
    the map side before the exchange on (window, symbol).
    """
    keys = ["window", "symbol"] if by_symbol else ["window"]
    keyed = quotes.select(
        F.window("arrival_ts", window).alias("window"), "seq", "arrival_ts", "symbol", "price", "last_trade_time"
    )
    per_message = keyed.distinct()
    agg = per_message.groupBy(*keys).agg(*_aggregates(by_symbol, extras))
    return _finish(agg, extras, encode)


def summarize_stream(
    quotes: DataFrame,
    window: str = "5 seconds",
    by_symbol: bool = True,
    extras: bool = False,
    encode: bool = True,
    watermark: str = "20 minutes",
    order: Column | str = "seq",
) -> DataFrame:
    """Streaming summaries: the same rows as ``summarize`` once windows close.

    The watermark bounds state: copies of a message are dropped while the
    watermark still covers it, and a window's state is evicted once the
    watermark passes its end. Rows arriving behind the watermark are dropped
    and reported in ``numRowsDroppedByWatermark``. ``order`` tells which message
    of a window is its first.
    """
    keys = ["window", "symbol"] if by_symbol else ["window"]
    deduped = quotes.withWatermark("arrival_ts", watermark).dropDuplicatesWithinWatermark(["seq"])
    windowed = deduped.withColumn("window", F.window("arrival_ts", window))
    agg = windowed.groupBy(*keys).agg(*_aggregates(by_symbol, extras, order))
    return _finish(agg, extras, encode)
