"""Running streams and reading their sinks.

Three sink shapes are used:

* append folders (the file sink): each row is written once, exactly once
  across restarts thanks to the sink's commit log;
* upsert logs, for update-mode aggregates: every micro-batch appends the rows
  it changed to its own ``_batch=<id>`` folder, and a reader resolves each
  key to its row from the latest batch. A batch replayed after a failure
  appends the same rows again, which the per-key resolution absorbs, so no
  sink file is ever deleted or overwritten;
* message folders: a batch appends the messages that the folder doesn't hold
  yet, so a message counts once however late it or its copies arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COLUMN = "_batch"


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    # drop counts are summed over the progress reports, so a long catch-up must keep them all
    SparkSession.active().conf.set("spark.sql.streaming.numRecentProgressUpdates", "100000")
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _seed(df: DataFrame, path: str) -> None:
    """Write an empty file with the stream's schema, only when ``path`` does not
    exist yet, so the sink reads back as an empty table before any batch has
    committed (for example, an empty topic). A restart leaves the folder as it
    is. A file sink's commit log makes readers skip the file afterwards, and an
    upsert log's ``_batch=-1`` folder is older than every real batch."""
    df.sparkSession.createDataFrame([], df.schema).write.mode("ignore").parquet(path)


def append_folder(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataStreamWriter:
    """The file sink: exactly-once appends, tracked in ``_spark_metadata``."""
    if not partition_by:
        _seed(df, f"{path}")
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def kafka_topic(df: DataFrame, bootstrap_servers: str, topic: str, key: str | None = None) -> DataStreamWriter:
    """A writer publishing ``value`` (and ``key`` when given) to a Kafka topic.

    The Kafka sink is at-least-once: a batch replayed after a failure may be
    published again, so consumers resolve by key (summaries by window and
    symbol) rather than count messages. Needs the Kafka connector.
    """
    cols = [F.col("value").cast("binary").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return (
        df.select(*cols)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )


def upsert_log(df: DataFrame, path: str, output_mode: str = "update") -> DataStreamWriter:
    """A writer that records each micro-batch's changed rows in ``_batch=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    seed_batches(df, path)
    return df.writeStream.outputMode(output_mode).foreachBatch(write_batch)


def seed_batches(df: DataFrame, path: str, schema=None) -> None:
    """Give a per-batch folder sink an empty ``_batch=-1`` folder."""
    if schema is not None:
        df.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{BATCH_COLUMN}=-1")
    else:
        _seed(df, f"{path}/{BATCH_COLUMN}=-1")


def add_unseen(batch: DataFrame, path: str, batch_id: int, key: str = "seq") -> None:
    """Append the messages of a batch that ``path`` doesn't hold yet.

    The batch is compared with the stored keys in its own range, which file
    statistics find, so nothing is kept in memory between batches.
    """
    batch = batch.dropDuplicates([key]).persist()
    try:
        low, high = batch.agg(F.min(key), F.max(key)).first()
        if low is not None:
            held = batch.sparkSession.read.schema(batch.schema).parquet(path).where(F.col(key).between(low, high))
            new = batch.join(held.select(key), key, "left_anti").select(*batch.columns)
            new.write.mode("append").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    finally:
        batch.unpersist()


def message_folder(df: DataFrame, path: str) -> DataStreamWriter:
    """A writer that appends every message (``seq``) once, without a watermark."""
    seed_batches(df, path)
    return df.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: add_unseen(batch, path, batch_id))


def read_upsert_log(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current rows of an upsert log: per key, the row of the latest batch."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[c for c in columns if c not in keys]), BATCH_COLUMN)
    return (
        log.groupBy(*keys)
        .agg(latest.alias("_row"))
        .select(*keys, "_row.*")
        .select(*columns)
    )


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped behind the watermark, summed
    over the progress reports it still holds."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total

