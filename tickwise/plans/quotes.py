"""Jobs over the quote topic: decoding, validation, quarantine and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.quotes import decode_quotes, one_per_seq, split_invalid, with_reject_reason
from tickwise.operators.rollups import partial_summaries, roll_up
from tickwise.operators.summaries import summarize
from tickwise.session import new_work_dir, prepare, spread_for_cpu
from tickwise.sources.sinks import write_and_read, write_table
from tickwise.sources.topics import read_topic

SUMMARY_COLUMNS = [
    "window_start", "window_end", "symbol", "n_records", "average",
    "last_trade_time", "last_sample_time", "value",
]


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every quote message decoded, copies included (one row per stored row)."""
    prepare(spark)
    return decode_quotes(spread_for_cpu(read_topic(spark, root, "quote_messages")))


def valid_quote_rows(spark: SparkSession, root: str, need_time: bool) -> DataFrame:
    """Valid decoded quotes, copies of a message still present."""
    valid, _ = split_invalid(decoded_messages(spark, root), need_time)
    return valid


def decoded_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into typed fields, one row per ``seq``;
    undecodable messages keep null fields and ``envelope_ok`` false."""
    return one_per_seq(decoded_messages(spark, root).select(
        "seq", "arrival_ts", "envelope_ok", "symbol", "price", "last_trade_time", "trade_time"
    ))


def valid_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The clean quote table: messages passing every check, trade time required."""
    return one_per_seq(valid_quote_rows(spark, root, need_time=True).select(
        "seq", "arrival_ts", "symbol", "price", "last_trade_time", "trade_time"
    ))


def quote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: each failing message with its first reason and raw payload."""
    _, rejected = split_invalid(decoded_messages(spark, root), need_time=True)
    return one_per_seq(rejected.select("seq", "arrival_ts", "reason", "value"))


def summaries(spark: SparkSession, root: str, window: str = "5 seconds", by_symbol: bool = True,
              extras: bool = False) -> DataFrame:
    """Summaries of the whole topic (trade time not required)."""
    return summarize(valid_quote_rows(spark, root, need_time=False), window=window, by_symbol=by_symbol,
                     extras=extras)


def stage_decoded(spark: SparkSession, root: str, base: str, need_time: bool) -> DataFrame:
    """Decode the whole topic once into ``<base>/staged`` (partitioned by
    status, with the raw payload kept only for rejected messages), write the
    quarantine to ``<base>/quarantine`` and return the staged table.

    Both outputs of a replay come from this single decode pass, and the
    staged table cuts the plan's lineage before the heavier jobs that follow.
    """
    tagged = with_reject_reason(decoded_messages(spark, root), need_time=need_time)
    staged = tagged.select(
        "seq", "arrival_ts", "symbol", "price", "last_trade_time", "trade_time", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )
    write_table(staged, f"{base}/staged", partition_by=["status"])
    stage = spark.read.parquet(f"{base}/staged")
    write_table(
        one_per_seq(stage.where(F.col("status") == "rejected").select("seq", "arrival_ts", "reason", "value")),
        f"{base}/quarantine",
    )
    return stage


def quote_summary_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the topic from its first message and rebuild the per-symbol
    5-second summaries into a new summary folder, quarantining rejected
    messages on the way. Returns the summaries read back from
    ``<out>/summaries``."""
    base = out or new_work_dir(spark, "quote-summary-backfill")
    valid = stage_decoded(spark, root, base, need_time=False).where(F.col("status") == "valid")
    return write_and_read(spark, summarize(valid).select(*SUMMARY_COLUMNS), f"{base}/summaries")


def summary_range_and_time(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and 5-second window: min and max price and mean arrival time."""
    return summaries(spark, root, extras=True).select(
        "window_start", "window_end", "symbol", "n_records", "min_price", "max_price", "mean_time"
    )


def summary_by_symbol_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol summaries over one-minute arrival windows."""
    return summaries(spark, root, window="60 seconds", extras=True).select(
        "window_start", "window_end", "symbol", "n_records", "average", "min_price", "max_price", "last_trade_time"
    )


def summary_whole_batch(spark: SparkSession, root: str) -> DataFrame:
    """One summary per 5-second window over all symbols together, labelled by
    the window's first message, as a single-feed deployment computes it."""
    return summaries(spark, root, by_symbol=False).select(*SUMMARY_COLUMNS)


def summary_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Prices per symbol over hours and days: count, average, range and approximate median.

    The quotes are summarized into ``<out>/partials``, a table that later loads
    only add to; hours and days come from that table alone.
    """
    path = f"{out or new_work_dir(spark, 'summary-rollup')}/partials"
    partial_summaries(valid_quote_rows(spark, root, need_time=False)).write.mode("append").parquet(path)
    return roll_up(spark.read.parquet(path))
