"""Data-quality and traffic reports over the quote topic and the symbol list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.times import seconds_between, truncate_hour
from tickwise.operators.quotes import with_reject_reason
from tickwise.operators.ranking import top_k
from tickwise.operators.sequences import gaps_over, running_high_mark
from tickwise.plans.quotes import decoded_messages, valid_quote_rows
from tickwise.plans.watchlists import _with_fold_match
from tickwise.session import new_work_dir, prepare
from tickwise.sources.sinks import write_and_read
from tickwise.sources.tables import read_table
from tickwise.sources.topics import read_topic


def _valid_one_per_seq(spark: SparkSession, root: str, need_time: bool, cols: list[str]) -> DataFrame:
    return valid_quote_rows(spark, root, need_time).select("seq", *cols).distinct()


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly: messages each rejection reason removed, and their share of the
    hour's distinct messages."""
    tagged = with_reject_reason(decoded_messages(spark, root), need_time=True)
    per_msg = tagged.select("seq", truncate_hour(F.col("arrival_ts")).alias("hour"), "reason").distinct()
    counts = per_msg.groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("hour").agg(F.sum("n").alias("n_hour"))
    return (
        counts.where(F.col("reason").isNotNull())
        .join(totals, "hour")
        .select("hour", "reason", F.col("n").alias("n_rejects"), (F.col("n") / F.col("n_hour")).alias("share"))
    )


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages the topic delivered more than once, with their copy count."""
    prepare(spark)
    return (
        read_topic(spark, root, "quote_messages")
        .groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("arrival_ts").alias("arrival_ts"))
        .where(F.col("copies") > 1)
        .select("seq", "arrival_ts", "copies")
    )


def late_quotes(spark: SparkSession, root: str, delay_seconds: float = 60.0) -> DataFrame:
    """Messages whose arrival lies more than ``delay_seconds`` behind the latest
    arrival among messages delivered before them."""
    prepare(spark)
    msgs = read_topic(spark, root, "quote_messages").select("seq", "arrival_ts").distinct()
    marked = running_high_mark(msgs, "seq", "arrival_ts")
    lag = seconds_between(F.col("high_mark"), F.col("arrival_ts"))
    return marked.where(F.col("high_mark").isNotNull() & (lag > F.lit(delay_seconds))).select(
        "seq", "arrival_ts", "high_mark", lag.alias("lag_seconds")
    )


def summary_late_drops(spark: SparkSession, root: str, delay_seconds: int = 10, window: str = "5 seconds") -> DataFrame:
    """Per arrival window and symbol: valid quotes, and how many of them a live
    summary drops whose watermark trails the latest arrival by ``delay_seconds``.

    Lateness follows delivery order, so the result doesn't depend on how a
    stream is cut into batches.
    """
    tagged = with_reject_reason(decoded_messages(spark, root), need_time=False)
    once = tagged.select("seq", "arrival_ts", F.when(F.col("reason").isNull(), F.col("symbol")).alias("symbol")).distinct()
    marked = running_high_mark(write_and_read(spark, once, new_work_dir(spark, "decoded-arrivals")), "seq", "arrival_ts")
    late = F.col("w.end") <= F.col("high_mark") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return (
        marked.where(F.col("symbol").isNotNull())
        .withColumn("w", F.window("arrival_ts", window))
        .groupBy("w", "symbol")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(late).alias("n_dropped"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol", "n_records", "n_dropped")
    )


def feed_gaps(spark: SparkSession, root: str, max_gap_seconds: float = 60.0) -> DataFrame:
    """Silences longer than ``max_gap_seconds`` in each symbol's valid quotes."""
    quotes = _valid_one_per_seq(spark, root, False, ["symbol", "arrival_ts"])
    return gaps_over(quotes, "symbol", "arrival_ts", "seq", max_gap_seconds)


def quote_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: share of valid quotes repeating a trade already seen."""
    quotes = _valid_one_per_seq(spark, root, True, ["symbol", "trade_time"])
    return quotes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("trade_time").alias("n_trades"),
    ).withColumn("repeat_share", F.lit(1.0) - F.col("n_trades") / F.col("n_messages"))


def _lags(spark: SparkSession, root: str) -> DataFrame:
    quotes = _valid_one_per_seq(spark, root, True, ["symbol", "arrival_ts", "trade_time"])
    return quotes.withColumn("lag", seconds_between(F.col("arrival_ts"), F.col("trade_time")))


def quote_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and hour: how old quotes were on arrival."""
    return _lags(spark, root).groupBy("symbol", truncate_hour(F.col("arrival_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
    )


def approx_quote_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: approximate 50th, 90th and 99th percentile of quote lag.

    ``percentile_approx`` keeps a bounded summary per symbol (rank error about
    ``1/accuracy`` of the symbol's count) and merges summaries across tasks.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        _lags(spark, root)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("_q"))
        .select("symbol", "n_messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def _quote_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages (trade time not required) per exact symbol, with the
    share of all valid messages; one row per symbol, so the total is a window
    over that small table."""
    counts = _valid_one_per_seq(spark, root, False, ["symbol"]).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    return counts.withColumn("share", F.col("n_messages") / F.sum("n_messages").over(Window.partitionBy()))


def top_quoted_symbols(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` symbols with the most valid quote messages."""
    ranked = top_k(_quote_counts(spark, root), [F.col("n_messages").desc(), F.col("symbol").asc()], k)
    return ranked.select("rank", "symbol", "n_messages", "share")


def approx_heavy_symbols(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``min_share`` of valid quote traffic.

    Counts are exact: per-symbol counting is a partial aggregate, combined on
    the map side, so it costs no more than a sketch while the symbol vocabulary
    stays small.
    """
    return (
        _quote_counts(spark, root)
        .where(F.col("share") >= F.lit(min_share))
        .select("symbol", F.col("n_messages").cast("double").alias("approx_messages"))
    )


def silent_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Tracked symbols with no valid quote at all."""
    prepare(spark)
    tracked = read_table(spark, root, "symbols").where(F.col("tracked")).select("symbol", "company")
    quoted = valid_quote_rows(spark, root, need_time=False).select("symbol").distinct()
    return tracked.join(quoted, "symbol", "left_anti")


def untracked_symbol_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quotes for symbols that are not tracked (known but untracked, or unknown)."""
    symbols = read_table(spark, root, "symbols").select("symbol", "tracked")
    per_symbol = _valid_one_per_seq(spark, root, False, ["symbol", "arrival_ts"]).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    joined = per_symbol.join(symbols, "symbol", "left").where(~F.coalesce(F.col("tracked"), F.lit(False)))
    status = F.when(F.col("tracked").isNotNull(), F.lit("untracked")).otherwise(F.lit("unknown"))
    return joined.select("symbol", status.alias("status"), "n_messages", "first_arrival", "last_arrival")


def quote_symbol_variants(spark: SparkSession, root: str) -> DataFrame:
    """Quote symbol texts that are not known tickers, with the ticker they fold onto."""
    known = read_table(spark, root, "symbols").select("symbol")
    per_text = (
        _valid_one_per_seq(spark, root, True, ["symbol"])
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .join(known, "symbol", "left_anti")
    )
    return _with_fold_match(per_text, known).select(F.col("symbol").alias("raw_symbol"), "matched", "n_messages")
