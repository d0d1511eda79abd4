"""Folder sinks: Parquet tables written once to a new location.

Jobs never overwrite a path they read. A rerun writes a fresh folder, and the
caller reads the result back from it, which also cuts the plan's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it."""
    write_table(df, path, partition_by)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


def publish_messages(
    df: DataFrame,
    path: str,
    key: str,
    ts: str,
    value: str = "value",
    extra: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append encoded messages to a topic: ``key``, ``arrival_ts`` and binary
    ``value`` (plus ``extra`` columns for a file topic).

    With ``fmt="kafka"`` the rows go to a Kafka topic given in ``options``
    (``kafka.bootstrap.servers``, ``topic``), keyed by ``key`` so that one
    symbol's messages stay in order on one partition.
    """
    out = df.select(
        F.col(key).cast("string").alias("key"),
        F.col(ts).alias("arrival_ts"),
        F.col(value).cast("binary").alias("value"),
        *(extra or []),
    )
    if fmt == "kafka":
        out.select("key", "value").write.format("kafka").options(**(options or {})).save()
        return
    out.write.mode("append").parquet(path)
