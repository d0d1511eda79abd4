"""From raw documents to a sharded training mixture, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps;
every result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, mixing, quality, sharding, simhash
from tickwise.llm.corpus import parted_by_keys, read, stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose id is in ``ids``; only texts that may be among them can get shuffled."""
    gone = stored(ids.select(F.col("doc_id").alias("gone")), "removed")
    may, others = parted_by_keys(docs, F.xxhash64("doc_id"), gone.select(F.xxhash64("gone")))
    return others.unionByName(may.join(gone, may["doc_id"].eqNullSafe(gone["gone"]), "left_anti"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, quality.quality_verdicts(docs).where("not kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return _without(docs, simhash.near_duplicate_groups(docs).where("doc_id <> component_id"))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return _without(docs, decontamination.benchmark_leaks(docs, read(spark, sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights.

    Rows that share an id and a size are repeated alike; those with null texts stay once.
    """
    return mixing.repeat_to_targets(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` that each document belongs to; it replaces a column of that name."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.layout(16)))


STAGES = [
    ("quality rules", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", decontaminated),
    ("mixing sources to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
