"""Watchlist jobs: intervals, current watchlists and watch activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.symbols import folded_symbol
from tickwise.functions.times import truncate_hour
from tickwise.operators.prices import price_as_of
from tickwise.operators.ranking import top_k
from tickwise.operators.watchlists import command_outcomes, open_intervals
from tickwise.plans.common import intervals
from tickwise.plans.trades import merged_trades
from tickwise.session import new_work_dir, prepare
from tickwise.sources.sinks import write_and_read
from tickwise.sources.tables import read_table


def watch_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The time intervals during which each viewer watched each symbol."""
    return intervals(spark, root)


def open_watchlists(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's current watchlist, symbols sorted in code point order."""
    return (
        open_intervals(intervals(spark, root))
        .groupBy("viewer_id")
        .agg(F.array_sort(F.collect_list("symbol")).alias("symbols"))
        .select("viewer_id", F.size("symbols").cast("bigint").alias("n_symbols"), "symbols")
    )


def watchers_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """How many viewers currently watch each exact symbol text.

    A viewer has at most one open interval per symbol, so counting open
    intervals counts distinct viewers without a distinct aggregate.
    """
    return open_intervals(intervals(spark, root)).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_viewers"))


def top_watched_symbols(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the most current watchers."""
    ranked = top_k(watchers_per_symbol(spark, root), [F.col("n_viewers").desc(), F.col("symbol").asc()], k)
    return ranked.select("rank", "symbol", "n_viewers")


def watch_command_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Commands that changed nothing: malformed, or repeating the current state."""
    prepare(spark)
    outcomes = command_outcomes(read_table(spark, root, "watch_commands"))
    return outcomes.where(~F.col("effective")).select("seq", "viewer_id", "ts", "reason")


def unmatched_watch_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Currently watched symbol texts that are not known tickers, with the
    ticker they fold onto (trimmed, NFKC-normalized, upper-cased)."""
    prepare(spark)
    known = read_table(spark, root, "symbols").select("symbol")
    unknown = (
        open_intervals(intervals(spark, root))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_viewers"))
        .join(known, "symbol", "left_anti")
    )
    return _with_fold_match(unknown, known).select("symbol", "matched", "n_viewers")


def _with_fold_match(texts: DataFrame, known: DataFrame, column: str = "symbol") -> DataFrame:
    """Attach ``matched``: the known ticker equal to the folded text, or null."""
    folded = texts.withColumn("_folded", folded_symbol(F.col(column)))
    matches = known.select(F.col("symbol").alias("_folded"), F.col("symbol").alias("matched"))
    return folded.join(matches, "_folded", "left").drop("_folded")


def watch_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and hour: effective adds and removes."""
    prepare(spark)
    outcomes = command_outcomes(read_table(spark, root, "watch_commands")).where(F.col("effective"))
    return outcomes.groupBy("symbol", truncate_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.when(F.col("action") == "add", 1)).alias("n_adds"),
        F.count(F.when(F.col("action") == "remove", 1)).alias("n_removes"),
    )


def viewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per viewer: commands, effective changes, intervals, open ones, time range."""
    prepare(spark)
    outcomes = command_outcomes(read_table(spark, root, "watch_commands"))
    commands = outcomes.groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("n_commands"),
        F.count(F.when(F.col("effective"), 1)).alias("n_effective"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    ivs = intervals(spark, root).groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count(F.when(F.col("removed_at").isNull(), 1)).alias("n_open"),
    )
    return commands.join(ivs, "viewer_id", "left").select(
        "viewer_id",
        "n_commands",
        "n_effective",
        F.coalesce("n_intervals", F.lit(0)).alias("n_intervals"),
        F.coalesce("n_open", F.lit(0)).alias("n_open"),
        "first_ts",
        "last_ts",
    )


def approx_viewers_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct viewers who ever watched each symbol (HyperLogLog++,
    about 0.5% relative standard error), without shuffling viewer ids per symbol."""
    return (
        intervals(spark, root)
        .groupBy("symbol")
        .agg(F.approx_count_distinct("viewer_id", rsd=0.005).cast("double").alias("approx_viewers"))
    )


def watchlist_gains(spark: SparkSession, root: str) -> DataFrame:
    """What every watched symbol has gained since its viewer added it.

    The price then is that of the latest trade up to the moment of the add,
    and the price now that of the latest trade of all. Symbols that never
    traded keep their row with null prices.
    """
    base = new_work_dir(spark, "watchlist-gains")
    priced = merged_trades(spark, root).where(~F.isnan("trade_price")).select("stock_symbol", "trade_time", "trade_price")
    trades = write_and_read(spark, priced, f"{base}/trades")
    watched = write_and_read(spark, open_intervals(intervals(spark, root)).select("viewer_id", "symbol", "added_at"), f"{base}/watched")
    then = price_as_of(watched.withColumnRenamed("added_at", "at"), trades).withColumnRenamed("at", "added_at")
    now = trades.groupBy(F.col("stock_symbol").alias("symbol")).agg(
        F.max_by("trade_price", "trade_time").alias("price_now"), F.max("trade_time").alias("time_now"))
    before, after = F.col("price_then").cast("double"), F.col("price_now").cast("double")
    return watched.join(then, ["symbol", "added_at"], "left").join(now, "symbol", "left").select(
        "viewer_id", "symbol", "added_at", "price_then", "time_then", "price_now", "time_now",
        F.try_divide(100 * (after - before), before).alias("change_percent"))
