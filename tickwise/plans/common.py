"""Shared inputs for the jobs: the decoded tables every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.points import decode_points, select_channel
from tickwise.operators.watchlists import watch_intervals
from tickwise.session import prepare, spread_for_cpu
from tickwise.sources.tables import read_table


def points(spark: SparkSession, root: str) -> DataFrame:
    """Good chart points of the chart channel, one per ``seq``."""
    prepare(spark)
    feed = select_channel(spread_for_cpu(read_table(spark, root, "summary_feed")))
    decoded = decode_points(feed)
    return decoded.where(F.col("reason").isNull()).select("seq", "published_ts", "symbol", "x", "y", "label").distinct()


def intervals(spark: SparkSession, root: str) -> DataFrame:
    """Watch intervals from every watch command."""
    prepare(spark)
    return watch_intervals(read_table(spark, root, "watch_commands"))
