"""Encoders for the JSON messages the jobs publish."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_quote(symbol: Column, price_text: Column, trade_time_text: Column) -> Column:
    """A quote message: a one-element JSON array of the quote object."""
    return F.to_json(
        F.array(
            F.struct(
                symbol.alias("StockSymbol"),
                price_text.alias("LastTradePrice"),
                trade_time_text.alias("LastTradeDateTime"),
            )
        )
    )


def encode_summary(symbol: Column, last_trade_time: Column, last_sample_time: Column, average: Column) -> Column:
    """A summary message: exactly four fields, nulls written as ``null``."""
    return F.to_json(
        F.struct(
            symbol.alias("symbol"),
            last_trade_time.alias("last_trade_time"),
            last_sample_time.alias("last_sample_time"),
            average.alias("average"),
        ),
        {"ignoreNullFields": "false"},
    )
