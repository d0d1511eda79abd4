"""The live ingest sampler: what each symbol's print was, as known at every second."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.sequences import running_high_mark
from tickwise.plans.ticks import quote_message
from tickwise.session import new_work_dir, prepare
from tickwise.sources.tables import read_table
from tickwise.sources.topics import read_topic_stream
from tickwise.sources.versions import PORTION, commit_version, committed, read_portions, write_version
from tickwise.streaming.runner import run_available

SECOND = 1_000_000
#: After a portion: where the current prints lie, the greatest print time and id so far, and the last second published.
STEP = f"{PORTION}, step long, state string, clock long, last_id long, published long"
PRINT = ["symbol", "tick_id", "tick_ts", "price"]


def _sampled(prints: DataFrame, clock: int | None, published: int | None, until: int) -> tuple[DataFrame, DataFrame]:
    """The seconds after ``published`` up to ``until``, and each symbol's current print.

    ``prints`` holds the new prints and, marked ``carried``, the current ones of
    the step before. A print is known once the greatest print time of all
    reaches it, and is current unless an earlier known one is newer.
    """
    known = running_high_mark(prints, "tick_id", "tick_ts")
    known = known.withColumn("known", F.greatest(F.unix_micros("tick_ts"), F.unix_micros("high_mark"), F.lit(clock))).drop("high_mark")
    best = running_high_mark(known.withColumn("print", F.struct("tick_ts", "tick_id")), "tick_id", "print", ["symbol"])
    start = F.when(F.col("carried"), F.lit(published) + 1).otherwise(F.ceil(F.col("known") / SECOND))
    changes = best.where("high_mark IS NULL OR print > high_mark").withColumn("start", start)
    by_id = Window.partitionBy("symbol").orderBy("tick_id")
    changes = changes.withColumn("next", F.lead("start").over(by_id)).withColumn("last", F.coalesce(F.least(F.col("next") - 1, F.lit(until)), F.lit(until)))
    shown = changes.where("last >= start").select(*PRINT, *quote_message(), "start", "last")
    shown = shown.select("*", F.explode(F.sequence("start", "last")).alias("second"))
    return shown.withColumn("sample_ts", F.timestamp_seconds("second")), changes.where("next IS NULL").select(*PRINT)


def quote_ingest_live(spark: SparkSession, root: str, out: str | None = None, ended: bool = False) -> DataFrame:
    """Publish every tracked symbol's current print each second, as a quote message.

    Prints arrive in ``tick_id`` order, and the clock is the greatest print time
    so far. A second is published when the clock has passed it, also without a
    new print, and never revised: a late print shows from the moment it is
    known. Messages go to ``<out>/quotes``, one portion for each batch,
    together with what the next batch goes on from, so neither the cut into
    batches nor a restart changes anything. ``ended`` also publishes a second
    that the clock has just reached, for a source that gives no more prints.
    """
    prepare(spark)
    base = out or new_work_dir(spark, "quote-ingest-live")
    path = f"{base}/quotes"
    tracked = read_table(spark, root, "symbols").where("tracked").select("symbol")
    ticks = read_topic_stream(spark, root, "exchange_ticks").where("price IS NOT NULL").join(tracked, "symbol", "left_semi").select(*PRINT)
    messages = spark.createDataFrame([], "symbol string, sample_ts timestamp, tick_id long, price double, last_trade_time string, value string")

    def publish(batch: DataFrame, number: int, close: bool = False) -> None:
        session = batch.sparkSession
        steps = committed(session, path, STEP)
        if not close and not steps.where(F.col("portion") == number).isEmpty():
            return
        last = steps.orderBy(F.col("step").desc()).first()
        carried = session.createDataFrame([], batch.schema)
        if last:
            batch = batch.where(F.col("tick_id") > last["last_id"])
            carried = session.read.schema(batch.schema).parquet(f"{base}/state/data/version={last['state']}")
        batch = batch.distinct().persist()
        new = batch.agg(F.max(F.unix_micros("tick_ts")), F.max("tick_id")).first()
        if new[0] is not None or (close and last):
            clock, last_id = (max(x for x in pair if x is not None) for pair in zip(new, (last["clock"], last["last_id"]) if last else (None, None), strict=True))
            until = clock // SECOND if close else -(-clock // SECOND) - 1
            prints = carried.withColumn("carried", F.lit(True)).unionByName(batch.withColumn("carried", F.lit(False)))
            shown, current = _sampled(prints, last and last["clock"], last and last["published"], until)
            version, state = write_version(shown.select(*messages.columns), path), write_version(current, f"{base}/state")
            row = (number, version, last["step"] + 1 if last else 0, state, clock, last_id, until)
            commit_version(path, session.createDataFrame([row], STEP))
        batch.unpersist()

    run_available(ticks.writeStream.foreachBatch(publish), f"{base}/_checkpoints/prints")
    if ended:
        publish(spark.createDataFrame([], ticks.schema), -1, close=True)
    return read_portions(spark, path, messages.schema)
