"""Prices over time: the last trade before an instant, returns, and how returns move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.times import truncate_minute
from tickwise.operators.sequences import running_high_mark


def price_as_of(instants: DataFrame, trades: DataFrame, rows_per_block: int = 1_000_000) -> DataFrame:
    """Each distinct ``(symbol, at)`` with its latest trade up to then: ``time_then, price_then``.

    Trades (``stock_symbol, trade_time, trade_price``) and instants are put in
    one order of time, in which the last trade is a running maximum. That is
    found in blocks, so a symbol with most of the trades spreads over many
    tasks. Both are null where there is no earlier trade.
    """
    micros = lambda c: 2 * F.unix_micros(c)
    rows = trades.select(
        F.col("stock_symbol").alias("symbol"), F.lit(None).cast("timestamp").alias("at"),
        micros("trade_time").alias("place"), F.struct("trade_time", "trade_price").alias("trade"),
    )
    # an instant follows the trade of the same time
    asked = instants.select("symbol", "at").distinct().select(
        "symbol", "at", (micros("at") + 1).alias("place"), F.lit(None).cast(rows.schema["trade"].dataType).alias("trade"))
    marked = running_high_mark(rows.unionByName(asked), "place", "trade", ["symbol"], rows_per_block)
    return marked.where(F.col("at").isNotNull()).select(
        "symbol", "at", F.col("high_mark.trade_time").alias("time_then"), F.col("high_mark.trade_price").alias("price_then"))


def minute_returns(trades: DataFrame) -> DataFrame:
    """``symbol, minute, log_return``: the logarithm of a minute's close over that of the minute before.

    Only minutes whose direct predecessor has a trade too have a return. Trades
    are reduced to one close per symbol and minute before they are ordered.
    """
    closes = trades.groupBy(F.col("stock_symbol").alias("symbol"), truncate_minute(F.col("trade_time")).alias("minute")).agg(
        F.max_by("trade_price", "trade_time").cast("double").alias("close"))
    by_minute = Window.partitionBy("symbol").orderBy("minute")
    return (
        closes.select("symbol", "minute", "close", F.lag("minute").over(by_minute).alias("before"), F.lag("close").over(by_minute).alias("previous"))
        .where(F.unix_seconds("minute") - F.unix_seconds("before") == 60)
        .select("symbol", "minute", F.ln(F.col("close") / F.col("previous")).alias("log_return"))
    )


def return_correlations(returns: DataFrame, least_minutes: int = 3, zero: float = 1e-6) -> DataFrame:
    """Pearson correlation of every two symbols' returns over the minutes they share.

    A minute joins at most one row per symbol, and pairs are added up before
    they are shuffled, so what moves depends on the number of symbols, not on the time
    covered. Correlations below ``zero`` count as 0; it is null if either
    symbol's returns are all equal.
    """
    a = returns.select("minute", F.col("symbol").alias("symbol_a"), F.col("log_return").alias("a"))
    b = returns.select("minute", F.col("symbol").alias("symbol_b"), F.col("log_return").alias("b"))
    pairs = a.join(b, "minute").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n_minutes"), F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("r"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("moved"),
    )
    r = F.when(F.abs("r") < zero, 0.0).otherwise(F.col("r"))
    return pairs.where(F.col("n_minutes") >= least_minutes).select("symbol_a", "symbol_b", "n_minutes", F.when(F.col("moved"), r).alias("correlation"))
