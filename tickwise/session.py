"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Trade times carry a literal ``Z`` and reports truncate to UTC hours and
    dates, so parsing and formatting must not follow the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is the cluster's ``spark.checkpoint.dir``; jobs that write tables or
    run streams need it, because a machine-local folder does not survive the
    loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call SparkContext.setCheckpointDir) before running jobs that write"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the working root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a scan over every core before CPU-heavy per-row work (JSON
    decoding) when the files yield fewer splits than the cluster has cores.

    A large table already scans as many splits, and then nothing changes; a
    small table stored as one or two row groups would otherwise decode on one
    or two cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
