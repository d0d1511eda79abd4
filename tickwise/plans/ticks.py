"""Jobs over the exchange prints: the 1-second ingest sampler and tick reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.encode import encode_quote
from tickwise.functions.times import iso_second_text
from tickwise.operators.quotes import decode_quotes
from tickwise.operators.sampling import sample_ticks
from tickwise.operators.sequences import running_high_mark
from tickwise.session import new_work_dir, prepare
from tickwise.sources.sinks import publish_messages
from tickwise.sources.tables import read_table


def _priced_ticks(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "exchange_ticks").where(F.col("price").isNotNull()).distinct()


def price_text(price):
    """Decimal text for a price that reads back as exactly the same double.

    Spark's own shortest text is plain decimal except for very small or very
    large values, where it switches to an exponent; only those rows are
    rewritten in plain notation (when 17 decimals carry them exactly), so the
    slower formatting runs on almost no rows.
    """
    shortest = price.cast("string")
    plain = F.regexp_replace(F.format_string("%.17f", price), r"(\.[0-9]*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", "")
    exact_plain = F.when(plain.try_cast("double") == price, plain).otherwise(shortest)
    return F.when(shortest.contains("E"), exact_plain).otherwise(shortest)


def quote_message() -> tuple[Column, Column]:
    """A print's ``last_trade_time`` and its quote message, a one-element JSON array."""
    last_trade = iso_second_text(F.date_trunc("second", F.col("tick_ts")))
    return last_trade.alias("last_trade_time"), encode_quote(F.col("symbol"), price_text(F.col("price")), last_trade).alias("value")


def quote_ingest(spark: SparkSession, root: str, topic_out: str | None = None, every_seconds: int = 1) -> DataFrame:
    """Poll the quote source once per second: sample each tracked symbol's
    current print and publish it as a one-element JSON quote message.

    Messages are appended to a topic folder keyed by symbol; the returned
    DataFrame is the published sample read back from it.
    """
    tracked = read_table(spark, root, "symbols").where(F.col("tracked")).select("symbol")
    ticks = _priced_ticks(spark, root).join(tracked, "symbol", "left_semi")
    # the sampled span: two scalars, taken as epoch microseconds
    span = ticks.agg(F.unix_micros(F.min("tick_ts")).alias("lo"), F.unix_micros(F.max("tick_ts")).alias("hi")).first()
    if span is None or span["lo"] is None:
        start = end = F.lit(None).cast("timestamp")
    else:
        start, end = F.timestamp_micros(F.lit(span["lo"])), F.timestamp_micros(F.lit(span["hi"]))
    quotes = sample_ticks(ticks, start, end, every_seconds, extra=quote_message())
    path = topic_out or new_work_dir(spark, "quote-topic")
    publish_messages(quotes, path, key="symbol", ts="sample_ts", extra=["tick_id", "price", "last_trade_time"])
    published = spark.read.parquet(path)
    return published.select(
        F.col("key").alias("symbol"),
        F.col("arrival_ts").alias("sample_ts"),
        "tick_id",
        "price",
        "last_trade_time",
        F.col("value").cast("string").alias("value"),
    )


def quote_ingest_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Decode the published ingest messages and compare them with their prints.

    One row per sampled print: what its messages decode to, how many there
    are, and how many equal the print in symbol, price and trade second.
    """
    messages = quote_ingest(spark, root).select(
        F.lit(0).cast("long").alias("seq"), F.col("sample_ts").alias("arrival_ts"), "tick_id", F.col("value").cast("binary").alias("value")
    )
    decoded = decode_quotes(messages).groupBy("tick_id", "symbol", "price", "trade_time").agg(F.count(F.lit(1)).alias("n"))
    prints = _priced_ticks(spark, root).select(
        "tick_id", F.col("symbol").alias("print_symbol"), F.col("price").alias("print_price"),
        F.date_trunc("second", "tick_ts").alias("print_time"),
    )
    equal = (
        (F.col("symbol") == F.col("print_symbol")) & (F.col("price") == F.col("print_price"))
        & (F.col("trade_time") == F.col("print_time"))
    )
    return decoded.join(prints, "tick_id").groupBy("tick_id").agg(
        F.min("symbol").alias("symbol"), F.min("price").alias("price"), F.min("trade_time").alias("trade_time"),
        F.sum("n").alias("n_messages"), F.sum(F.when(equal, F.col("n")).otherwise(0)).alias("n_equal"),
    )


def tick_price_board(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest priced print (greatest time, then larger id)."""
    latest = F.max_by(F.struct("tick_ts", "tick_id", "price"), F.struct("tick_ts", "tick_id"))
    return (
        _priced_ticks(spark, root)
        .groupBy("symbol")
        .agg(latest.alias("_l"))
        .select("symbol", "_l.tick_ts", "_l.tick_id", "_l.price")
    )


def tick_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: prints, halts (null price), zero prices and prints whose time
    is earlier than a print with a smaller id already showed."""
    prepare(spark)
    ticks = read_table(spark, root, "exchange_ticks").distinct()
    marked = running_high_mark(ticks, "tick_id", "tick_ts", keys=["symbol"])
    return marked.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("n_null_price"),
        F.count(F.when(F.col("price") == 0, 1)).alias("n_zero_price"),
        F.count(F.when(F.col("tick_ts") < F.col("high_mark"), 1)).alias("n_out_of_order"),
    )
