"""Live jobs over the quote topic.

Every job reads the topic as a stream with the declared message schema,
checkpoints under its own folder, and returns its final result read back from
its sinks once everything available has been processed. Rerunning a job on
the same folder resumes from the checkpoint and neither loses nor repeats
rows. Only windows have a watermark: it drops copies of a message (same
``seq``) and closes each window, whose summary is then published once. The
default delay of 20 minutes covers the topic's late deliveries. Sinks without
windows keep every message, however late.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickwise.operators.quotes import decode_quotes, with_reject_reason
from tickwise.operators.summaries import summarize_stream
from tickwise.operators.trades import TRADE_COLUMNS, named_trades, store_trades, to_trades
from tickwise.session import new_work_dir, prepare
from tickwise.sources.topics import read_topic_stream
from tickwise.streaming.runner import (
    add_unseen,
    append_folder,
    dropped_by_watermark,
    message_folder,
    read_upsert_log,
    run_available,
    seed_batches,
    upsert_log,
)

SUMMARY_COLUMNS = [
    "window_start", "window_end", "symbol", "n_records", "average",
    "last_trade_time", "last_sample_time", "value",
]
DEFAULT_WATERMARK = "20 minutes"


def _tagged_stream(spark: SparkSession, root: str, need_time: bool, max_files_per_trigger: int | None,
                   topic_folder: bool) -> DataFrame:
    prepare(spark)
    messages = read_topic_stream(
        spark, root, "quote_messages", max_files_per_trigger, as_folder=topic_folder, spread=True
    )
    return with_reject_reason(decode_quotes(messages), need_time)


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select("seq", "arrival_ts", "reason", "value")


def with_rejected_texts(tagged: DataFrame) -> DataFrame:
    """Keep a message's text (``value``) only where quarantine needs it. Valid
    quotes have their fields, and the texts are most of a stored batch."""
    return tagged.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def with_closing_mark(rows: DataFrame, marks: str) -> DataFrame:
    """A stream that ``close_topic`` can end: it also reads the marks written there."""
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(marks)
    return rows.unionByName(spark.readStream.schema(rows.schema).parquet(marks))


def close_topic(rows: DataFrame, marks: str) -> None:
    """Write a mark far in the future, which moves the watermark past every real
    window. The mark's own window never closes."""
    values = {"seq": F.lit(-1), "arrival_ts": F.lit("9999-01-01 00:00:00")}
    mark = [values.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in rows.schema]
    rows.sparkSession.range(1).select(*mark).write.mode("append").parquet(marks)


def _run_windows(rows: DataFrame, windowed: Callable[[DataFrame], DataFrame], base: str, name: str, ended: bool) -> tuple[DataFrame, int]:
    """Write each window of ``windowed(rows)`` once, when it closes, to ``<base>/<name>``.

    Returns the rows written so far and how many inputs came too late. The
    newest windows stay open until later messages arrive, unless the topic has
    ``ended``.
    """
    spark, marks, sink = rows.sparkSession, f"{base}/_closing-{name}", f"{base}/{name}"
    result = windowed(with_closing_mark(rows, marks))
    run = lambda: dropped_by_watermark(run_available(append_folder(result, sink), f"{base}/_checkpoints/{name}"))
    n_dropped = run()
    if ended:
        close_topic(rows, marks)
        n_dropped += run()
    return spark.read.schema(result.schema).parquet(sink), n_dropped


def quote_summary_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    window: str = "5 seconds",
    by_symbol: bool = True,
    watermark: str = DEFAULT_WATERMARK,
    max_files_per_trigger: int | None = None,
    topic_folder: bool = False,
    ended: bool = False,
) -> DataFrame:
    """Validate the quote stream, quarantine rejects, and publish per-symbol
    (or, with ``by_symbol=False``, whole-feed) summaries per arrival window.
    Messages are decoded once, into ``<out>/decoded``, which both follow.

    A window's summary is published once, when the watermark passes its end, so
    the newest windows stay open for the next run. ``ended`` closes them too, for
    a topic that gets no more messages: a later run drops all new ones. The number of quotes dropped behind the watermark is
    appended to ``<out>/dropped``, one row per run.
    """
    base = out or new_work_dir(spark, "quote-summary-stream")
    tagged = with_rejected_texts(_tagged_stream(spark, root, False, max_files_per_trigger, topic_folder)).select(
        "seq", "arrival_ts", "reason", "symbol", "price", "last_trade_time", "value")
    run_available(append_folder(tagged, f"{base}/decoded"), f"{base}/_checkpoints/decoded")
    decoded = spark.readStream.schema(tagged.schema).parquet(f"{base}/decoded")
    run_available(message_folder(rejected(decoded), f"{base}/quarantine"), f"{base}/_checkpoints/quarantine")
    valid = decoded.where(F.col("reason").isNull()).drop("reason", "value")
    summary = lambda quotes: summarize_stream(quotes, window, by_symbol, watermark=watermark).select(*SUMMARY_COLUMNS)
    published, n_dropped = _run_windows(valid, summary, base, "summaries", ended)
    # one row per run; the total over runs is the stream's drop count
    spark.createDataFrame([(n_dropped,)], "n_dropped long").write.mode("append").parquet(f"{base}/dropped")
    return published


def quote_summary_stream_single(spark: SparkSession, root: str, out: str | None = None, ended: bool = False) -> DataFrame:
    """One summary per 5-second window over every symbol together, labelled by
    the window's first valid message."""
    return quote_summary_stream(spark, root, out=out, by_symbol=False, ended=ended)


def stream_minute_summary(spark: SparkSession, root: str, out: str | None = None,
                          watermark: str = DEFAULT_WATERMARK, ended: bool = False) -> DataFrame:
    """Live per-symbol one-minute summaries with price range, each written once its minute closes."""
    base = out or new_work_dir(spark, "stream-minute-summary")
    tagged = _tagged_stream(spark, root, False, None, False)
    valid = tagged.where(F.col("reason").isNull()).select("seq", "arrival_ts", "symbol", "price", "last_trade_time")
    cols = ["window_start", "window_end", "symbol", "n_records", "average", "min_price", "max_price", "last_trade_time"]
    summary = lambda quotes: summarize_stream(quotes, "60 seconds", extras=True, encode=False, watermark=watermark).select(*cols)
    return _run_windows(valid, summary, base, "summaries", ended)[0]


def stream_reject_counts(spark: SparkSession, root: str, out: str | None = None,
                         watermark: str = DEFAULT_WATERMARK, ended: bool = False) -> DataFrame:
    """Live count of rejected messages per reason and one-minute arrival window, written once it closes."""
    base = out or new_work_dir(spark, "stream-reject-counts")
    bad = rejected(_tagged_stream(spark, root, True, None, False)).drop("value")

    def counts(rows: DataFrame) -> DataFrame:
        return (
            rows.withWatermark("arrival_ts", watermark)
            .dropDuplicatesWithinWatermark(["seq"])
            .groupBy(F.window("arrival_ts", "1 minute").alias("w"), "reason")
            .agg(F.count(F.lit(1)).alias("n_rejects"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reason", "n_rejects")
        )

    return _run_windows(bad, counts, base, "counts", ended)[0]


def stream_price_board(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live board of each symbol's latest quoted trade (greatest trade time,
    then larger ``seq``), whatever order quotes arrive in. The state is one
    row per symbol, and a redelivered quote cannot change a maximum."""
    base = out or new_work_dir(spark, "stream-price-board")
    tagged = _tagged_stream(spark, root, True, None, False)
    latest = F.max_by(F.struct("trade_time", "price", "seq"), F.struct("trade_time", "seq"))
    board = (
        tagged.where(F.col("reason").isNull())
        .groupBy("symbol")
        .agg(latest.alias("_l"))
        .select("symbol", "_l.trade_time", "_l.price", "_l.seq")
    )
    run_available(upsert_log(board, f"{base}/board"), f"{base}/_checkpoints/board")
    return read_upsert_log(spark, f"{base}/board", ["symbol"], ["symbol", "trade_time", "price", "seq"])


def quote_quarantine_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the quote stream into a clean quote sink and a quarantine sink.

    One query writes both sinks from each micro-batch (the batch is cached
    for the two writes). A batch replayed after a failure appends the same
    rows again. Readers drop these and any other copies, so a message counts
    once, however late it comes, and nothing is ever deleted.
    """
    base = out or new_work_dir(spark, "quote-quarantine-stream")
    tagged = with_rejected_texts(_tagged_stream(spark, root, True, None, False)).select(
        "seq", "arrival_ts", "reason", "symbol", "price", "last_trade_time", "trade_time", "value"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason", "value").write.mode("append").parquet(
            f"{base}/clean/_batch={batch_id}"
        )
        batch.where(F.col("reason").isNotNull()).select("seq", "arrival_ts", "reason", "value").write.mode(
            "append"
        ).parquet(f"{base}/quarantine/_batch={batch_id}")
        batch.unpersist()

    seed_batches(tagged, f"{base}/clean", tagged.drop("reason", "value").schema)
    seed_batches(tagged, f"{base}/quarantine", tagged.select("seq", "arrival_ts", "reason", "value").schema)
    run_available(tagged.writeStream.outputMode("append").foreachBatch(write_batch), f"{base}/_checkpoints/split")
    clean = spark.read.parquet(f"{base}/clean").select(
        "seq", "arrival_ts", F.lit(None).cast("string").alias("reason"), "symbol", "price", "trade_time"
    )
    rejected = spark.read.parquet(f"{base}/quarantine").select(
        "seq", "arrival_ts", "reason", F.lit(None).cast("string").alias("symbol"),
        F.lit(None).cast("double").alias("price"), F.lit(None).cast("timestamp").alias("trade_time"),
    )
    return clean.unionByName(rejected).distinct()


def stream_dedup_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exactly-once view of the topic: each message appended once, however late it comes."""
    prepare(spark)
    base = out or new_work_dir(spark, "stream-dedup-messages")
    messages = read_topic_stream(spark, root, "quote_messages")
    run_available(message_folder(messages, f"{base}/messages"), f"{base}/_checkpoints/messages")
    return spark.read.schema(messages.schema).parquet(f"{base}/messages").select("seq", "arrival_ts", "value")


def trade_writer(tagged: DataFrame, database: str, table: str, base: str, order: tuple[str, ...] = ("seq",)) -> DataStreamWriter:
    """A writer that appends the valid quotes of a stream to a named trade table
    and the others, with their reason, to ``<base>/quarantine``. Each batch is
    decoded once for both. The name exists before the first message."""
    spark = tagged.sparkSession
    tagged = with_rejected_texts(tagged).select(*dict.fromkeys(["seq", "arrival_ts", "reason", "symbol", "price", "trade_time", "value", *order]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store_trades(to_trades(batch.where(F.col("reason").isNull()), order), database, table, order)
            add_unseen(rejected(batch), f"{base}/quarantine", batch_id)
        finally:
            batch.unpersist()

    named_trades(spark, database, table, order)
    seed_batches(tagged, f"{base}/quarantine", rejected(tagged).schema)
    return tagged.writeStream.outputMode("append").foreachBatch(write_batch)


def trade_persist_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    database: str = "market",
    table: str | None = None,
) -> DataFrame:
    """Persist valid quotes as trades in a named table partitioned by ``trade_date``.

    Trades are appended with the ``seq`` of their message, and the name reads
    every key's largest ``seq``, so rereading, rerunning or a redelivered
    message changes nothing. Without a ``table`` the name follows from the
    job's folder, so separate data never share a table and a restart, in a new
    process too, goes on with its own.
    """
    base = out or new_work_dir(spark, "trade-persist-stream")
    table = table or f"trades_{uuid.uuid5(uuid.NAMESPACE_URL, base).hex}"
    run_available(trade_writer(_tagged_stream(spark, root, True, None, False), database, table, base), f"{base}/_checkpoints/trades")
    spark.catalog.refreshTable(f"{database}.{table}_writes")  # batches wrote in the stream's own session
    return spark.table(f"{database}.{table}").select(*TRADE_COLUMNS)


def summary_watermark_drops(
    spark: SparkSession,
    topic_dir: str,
    watermark: str = "10 seconds",
    window: str = "5 seconds",
    out: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the live per-symbol summary over a topic folder, one segment of
    ``files_per_batch`` files per micro-batch, and report how many quotes arrived behind the watermark and
    were dropped: ``(watermark, n_batches, n_dropped)``."""
    base = out or new_work_dir(spark, "summary-watermark-drops")
    tagged = _tagged_stream(spark, topic_dir, False, files_per_batch, True)
    valid = tagged.where(F.col("reason").isNull()).select("seq", "arrival_ts", "symbol", "price", "last_trade_time")
    summary = summarize_stream(valid, window=window, watermark=watermark)
    q = run_available(upsert_log(summary.select(*SUMMARY_COLUMNS), f"{base}/summaries"), f"{base}/_checkpoints/s")
    n_batches = len([p for p in q.recentProgress if p.get("numInputRows", 0)])
    return spark.createDataFrame(
        [(watermark, n_batches, dropped_by_watermark(q))], "watermark string, n_batches long, n_dropped long"
    )
