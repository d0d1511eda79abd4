"""Declared schemas for every table and stream the jobs read or write.

Nothing is inferred: readers pass these to ``spark.read.schema`` and
``spark.readStream.schema`` so a stray file cannot change a job's types.
"""

from pyspark.sql import types as T

# The quote topic as delivered: offset, broker time, raw UTF-8 JSON payload.
MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("tracked", T.BooleanType()),
    T.StructField("listed_on", T.DateType()),
])

EXCHANGE_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("tick_ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
])

TRADE = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("trade_time", T.TimestampType()),
    T.StructField("trade_price", T.FloatType()),
    T.StructField("seq", T.LongType()),
    T.StructField("trade_date", T.DateType()),
])

# Messages on the pub/sub layer: summaries on the chart channel, plus notices.
CHANNEL_MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("published_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

WATCH_COMMAND = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("viewer_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

POINT = T.StructType([
    T.StructField("x", T.TimestampType()),
    T.StructField("y", T.DoubleType()),
])

TABLES = {
    "quote_messages": MESSAGE,
    "symbols": SYMBOLS,
    "exchange_ticks": EXCHANGE_TICKS,
    "trade_history": TRADE,
    "summary_feed": CHANNEL_MESSAGE,
    "watch_commands": WATCH_COMMAND,
}
