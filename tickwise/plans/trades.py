"""Trade table jobs: merge, compaction and reports over the merged table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.prices import minute_returns, return_correlations
from tickwise.operators.trades import (
    TRADE_COLUMNS,
    TRADE_KEY,
    latest_trades,
    merge_by_date,
    read_merged_trades,
    store_trades,
    to_trades,
    upsert_trades,
    write_trade_table,
)
from tickwise.plans.quotes import stage_decoded, valid_quote_rows
from tickwise.session import new_work_dir, prepare
from tickwise.sources.sinks import write_and_read
from tickwise.sources.tables import read_table


def incoming_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades from every valid quote (trade time required), copies included."""
    return to_trades(valid_quote_rows(spark, root, need_time=True))


def existing_trades(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "trade_history").select(*TRADE_COLUMNS)


def merged_trades(spark: SparkSession, root: str) -> DataFrame:
    """The existing table merged with all incoming quotes, last write winning."""
    return upsert_trades(existing_trades(spark, root), incoming_trades(spark, root))


def trade_table_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay all quotes from the first message, quarantine rejected ones,
    merge the rest into the existing trade table and write the compacted
    result to ``<out>/trades`` (partitioned by date, sorted by symbol and
    time). Returns the table read back from there."""
    base = out or new_work_dir(spark, "trade-table-backfill")
    staged = stage_decoded(spark, root, base, need_time=True)
    incoming = to_trades(staged.where(F.col("status") == "valid"))
    path = f"{base}/trades"
    write_trade_table(upsert_trades(existing_trades(spark, root), incoming), path)
    return spark.read.parquet(path).select(*TRADE_COLUMNS)


def trade_history_compaction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compact the append-only trade table to one row per key in a new location."""
    path = out or new_work_dir(spark, "trade-history-compaction")
    write_trade_table(latest_trades(existing_trades(spark, root)), path)
    return spark.read.parquet(path).select(*TRADE_COLUMNS)


def trade_table_merge_by_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the existing trades, merge all quotes into that table, and tell per
    date how many trades were there, added, replaced and are there now, and
    whether the date's files changed. The table lies in ``<out>/trades``,
    rejected messages in ``<out>/quarantine``."""
    base = out or new_work_dir(spark, "trade-merge-by-date")
    path = f"{base}/trades"
    merge_by_date(existing_trades(spark, root), path)
    files = lambda: read_merged_trades(spark, path).withColumn("file", F.input_file_name()).groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("file")).alias("files"))
    before = write_and_read(spark, files(), f"{base}/before")
    incoming = to_trades(stage_decoded(spark, root, base, need_time=True).where(F.col("status") == "valid"))
    changes = merge_by_date(incoming, path)
    return (
        files().alias("now").join(before.alias("before"), "trade_date", "left").join(changes, "trade_date", "left")
        .select(
            "trade_date", F.coalesce("before.n", F.lit(0)).alias("n_before"), F.coalesce("n_added", F.lit(0)).alias("n_added"),
            F.coalesce("n_replaced", F.lit(0)).alias("n_replaced"), F.col("now.n").alias("n_after"),
            (~F.col("now.files").eqNullSafe(F.col("before.files"))).alias("rewritten"),
        )
    )


def overwritten_trades(spark: SparkSession, root: str) -> DataFrame:
    """Existing rows that incoming quotes replace with a different price."""
    old = latest_trades(existing_trades(spark, root)).select(
        *TRADE_KEY, F.col("trade_price").alias("old_price"), F.col("seq").alias("old_seq")
    )
    new = latest_trades(incoming_trades(spark, root)).select(
        *TRADE_KEY, F.col("trade_price").alias("new_price"), F.col("seq").alias("new_seq")
    )
    return (
        old.join(new, TRADE_KEY)
        .where(F.col("old_price") != F.col("new_price"))
        .select(*TRADE_KEY, "old_price", "new_price", "old_seq", "new_seq")
    )


def trade_price_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Keys written more than once with different prices."""
    writes = existing_trades(spark, root).unionByName(incoming_trades(spark, root).select(*TRADE_COLUMNS))
    one = writes.select(*TRADE_KEY, "trade_price", "seq").distinct()
    return (
        one.groupBy(*TRADE_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_writes"),
            F.count_distinct("trade_price").alias("n_prices"),
            F.max_by("trade_price", "seq").alias("final_price"),
        )
        .where(F.col("n_prices") >= 2)
    )


def latest_price_board(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's most recent trade in the merged table."""
    latest = F.max_by(F.struct("trade_price", "seq"), "trade_time")
    return (
        merged_trades(spark, root)
        .groupBy("stock_symbol")
        .agg(F.max("trade_time").alias("trade_time"), latest.alias("_l"))
        .select("stock_symbol", "trade_time", F.col("_l.trade_price").alias("trade_price"), F.col("_l.seq").alias("seq"))
    )


def trade_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: trades and first, last, low and high price."""
    priced = merged_trades(spark, root).where(~F.isnan("trade_price"))
    return priced.groupBy("stock_symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.min_by("trade_price", "trade_time").alias("first_price"),
        F.max_by("trade_price", "trade_time").alias("last_price"),
        F.min("trade_price").alias("low"),
        F.max("trade_price").alias("high"),
    )


def daily_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's close per trading day and its change in percent from the
    close of its previous trading day, however long ago. A symbol's first day
    has no row; the change from a close of 0 is null."""
    days = trade_daily_range(spark, root)
    by_day = Window.partitionBy("stock_symbol").orderBy("trade_date")
    paired = days.select(
        "stock_symbol", "trade_date", F.col("last_price").alias("close"),
        F.lag("trade_date").over(by_day).alias("previous_date"), F.lag("last_price").over(by_day).alias("previous_close"),
    ).where(F.col("previous_date").isNotNull())
    close, before = F.col("close").cast("double"), F.col("previous_close").cast("double")
    return paired.withColumn("change_percent", F.try_divide(100 * (close - before), before))


def symbol_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely the minute-by-minute returns of every two symbols move
    together, for pairs that share at least three minutes."""
    priced = merged_trades(spark, root).where((F.col("trade_price") > 0) & (F.col("trade_price") < float("inf")))
    returns = write_and_read(spark, minute_returns(priced), f"{new_work_dir(spark, 'symbol-correlations')}/returns")
    return return_correlations(returns)


def trade_table_by_name(spark: SparkSession, root: str, database: str = "market", table: str | None = None) -> DataFrame:
    """Load the existing trades into a named table, then add the quotes' trades
    in a second run, and return what the name reads afterwards next to each
    key's price before (null for new keys).

    ``table`` defaults to a new name, so separate data never share a table.
    Rejected messages go to a quarantine folder with their reason.
    """
    table = table or f"trades_{uuid.uuid4().hex}"
    base = new_work_dir(spark, "trade-table-by-name")
    store_trades(existing_trades(spark, root), database, table)
    first = spark.table(f"{database}.{table}").select(*TRADE_KEY, F.col("trade_price").alias("price_before"))
    before = write_and_read(spark, first, f"{base}/before")
    staged = stage_decoded(spark, root, base, need_time=True)
    store_trades(to_trades(staged.where(F.col("status") == "valid")), database, table)
    return spark.table(f"{database}.{table}").join(before, TRADE_KEY, "left").select(*TRADE_COLUMNS, "price_before")


def trade_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per date partition of the merged table: rows, symbols, time range."""
    return merged_trades(spark, root).groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("stock_symbol").alias("n_symbols"),
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
    )
