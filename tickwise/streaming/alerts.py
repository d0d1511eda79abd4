"""Alerts on sharp price moves, raised while summaries arrive."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tickwise.session import new_work_dir
from tickwise.streaming.keyed_state import state_store
from tickwise.streaming.quotes import DEFAULT_WATERMARK, quote_summary_stream
from tickwise.streaming.runner import append_folder, run_available


class RecentRange(StatefulProcessor):
    """Compares each average of a symbol with the range of those shortly before it."""

    def __init__(self, rise: float, fall: float, seconds: int):
        self.rise, self.fall, self.span = rise, fall, seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", "at long, average double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        recent = [tuple(r) for r in self.recent.get()] if self.recent.exists() else []
        for at, average in sorted((row.at, row.average) for row in rows):
            recent = [r for r in recent if r[0] >= at - self.span]
            earlier = [value for then, value in recent if then < at]
            if earlier:
                low, high = min(earlier), max(earlier)
                if average >= self.rise * low or average <= self.fall * high:
                    yield Row(symbol=key[0], at=at, average=average, low=low, high=high)
            recent.append((at, average))
        self.recent.put(recent)

    def close(self) -> None:
        pass


def sharp_moves(averages: DataFrame, rise: float = 1.02, fall: float = 0.98, seconds: int = 300) -> DataFrame:
    """The rows of a stream of ``symbol, at, average`` that lie far from the symbol's recent ones.

    A row is given if its average is at least ``rise`` times the least, or at
    most ``fall`` times the greatest, average of the ``seconds`` before it
    (``low`` and ``high``). A symbol's first row gives none, and neither do
    averages of 0 or less, which are left out. The state holds the last
    ``seconds`` of each symbol. A symbol's rows must arrive in order of time
    from batch to batch, as closed windows do.
    """
    rows = averages.where(F.col("average") > 0).select("symbol", F.unix_micros("at").alias("at"), "average")
    moves = rows.groupBy("symbol").transformWithState(
        RecentRange(rise, fall, seconds), "symbol string, at long, average double, low double, high double", "Append", "None")
    return moves.withColumn("at", F.timestamp_micros("at"))


def price_alerts(spark: SparkSession, root: str, out: str | None = None, watermark: str = DEFAULT_WATERMARK,
                 max_files_per_trigger: int | None = None, topic_folder: bool = False, ended: bool = False) -> DataFrame:
    """Alert when a symbol's 5-second average has moved by 2% within five minutes.

    Quotes are summarized as in ``quote_summary_stream``, with its quarantine.
    Each alert is written once to ``<out>/alerts``, in the run that closes its window; a later run on
    the same folder goes on from there. ``ended`` also closes the newest
    windows, for a topic that gets no more quotes.
    """
    base = out or new_work_dir(spark, "price-alerts")
    published = quote_summary_stream(spark, root, out=f"{base}/quotes", watermark=watermark,
                                     max_files_per_trigger=max_files_per_trigger, topic_folder=topic_folder, ended=ended)
    summaries = spark.readStream.schema(published.schema).parquet(f"{base}/quotes/summaries")
    alerts = sharp_moves(summaries.withColumnRenamed("window_start", "at")).withColumnRenamed("at", "window_start").select(
        "window_start", "symbol", "average", "low", "high")
    with state_store(spark):
        run_available(append_folder(alerts, f"{base}/alerts"), f"{base}/_checkpoints/alerts")
    return spark.read.schema(alerts.schema).parquet(f"{base}/alerts")
