"""The corpus operators applied to whole stored tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    chat, decontamination, lexical_search, licenses, line_runs, mixing, quality, secrets, sharding, simhash, tokens, warc,
)
from tickwise.llm.corpus import read
from tickwise.session import new_work_dir


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_verdicts(read(spark, root, "documents"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    return sharding.assign_shards(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    return decontamination.benchmark_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    return mixing.mix(read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return simhash.near_duplicate_groups(read(spark, root, "documents"))


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    return chat.repair_roles(read(spark, root, "conversations"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    return secrets.secret_spans(read(spark, root, "documents"))


def license_matches(spark: SparkSession, root: str) -> DataFrame:
    return licenses.license_matches(read(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    return tokens.token_counts(read(spark, root, "documents"), tokens.read_pieces())


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_runs.without_repeated_runs(read(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read back what each record holds."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read(spark, root, "pages"), path)
    records = warc.resolved_records(warc.read_archives(spark, path))
    return records.withColumns({"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    return lexical_search.best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
