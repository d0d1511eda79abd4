"""Topic readers: a folder of message files offline, or Kafka when deployed.

A topic stored as files is read with the table's declared schema, either as a
batch (a replay from the earliest message) or as a stream that picks up new
files as they land. ``read_kafka_stream`` maps a Kafka topic to the same
message schema; it needs the Kafka connector on the classpath, which the
offline test setup does not have, so only the file path is exercised there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import TABLES


def _file_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader, root.rstrip("/")


def read_topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Replay a stored topic from its earliest message as a batch DataFrame."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Messages that one task decodes, about, when a topic is read as a whole.
MESSAGES_PER_TASK = 250_000


def decoding_tasks(spark: SparkSession, path: str) -> int | None:
    """Over how many tasks to deal the messages stored at ``path``: one for every
    core, and more for a larger topic. None when its files already scan as so many."""
    cores = spark.sparkContext.defaultParallelism
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return cores  # nothing has arrived yet
    tasks = max(cores, -(-stored.count() // MESSAGES_PER_TASK))
    return tasks if stored.rdd.getNumPartitions() < tasks else None


def read_topic_stream(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
    as_folder: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Read a stored topic as a stream.

    With ``as_folder=False`` the topic is ``<root>/<name>.parquet``, one file or a
    folder of them (other tables beside it are ignored); with ``as_folder=True``,
    ``root`` is a folder holding only the topic's segment files, read in the
    order they landed.

    ``spread=True`` deals each micro-batch round-robin over every core; jobs
    that decode JSON payloads use it, because a few large segment files
    otherwise decode on as many tasks as they have row groups. A batch that
    takes in the whole topic gets more tasks the more messages there are, or
    none of this when its files are many. (A Kafka
    source gets the same effect from its ``minPartitions`` option.)
    """
    reader, base = _file_stream(spark, root, name, max_files_per_trigger)
    # a pattern matches a single file as well as a folder of that name
    path = base if as_folder else f"{base}/{name}.parque[t]"
    stream = reader.parquet(path)
    if spread:
        tasks = spark.sparkContext.defaultParallelism if max_files_per_trigger else decoding_tasks(spark, path)
        stream = stream.repartition(tasks) if tasks else stream
    return stream


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic and expose it with the message schema.

    See ``kafka_messages`` for the columns.
    Use ``starting_offsets="earliest"`` to replay a topic from its beginning.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
        .load()
    )
    return kafka_messages(raw)


def kafka_messages(records: DataFrame, *keep: str) -> DataFrame:
    """Kafka records with the message schema, and the columns to ``keep`` as they are.

    ``seq`` combines partition and offset, so it is unique in the topic and
    ordered within a partition; messages of one symbol are ordered when the
    topic is keyed by symbol. ``arrival_ts`` is the broker timestamp.
    """
    return records.select(
        (F.shiftleft(F.col("partition").cast("long"), 44) + F.col("offset")).alias("seq"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value"),
        *keep,
    )
