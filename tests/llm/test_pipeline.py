"""The corpus pipeline over a small made-up corpus with odd rows."""

import random

import pytest

import corpus_pipeline
from pyspark.sql import functions as F

from tickwise.llm import line_runs
from tickwise.llm.corpus import parted_by_keys

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _copy int, shard string"


def test_parts_lose_nothing(spark):
    rows = spark.range(5000).withColumn("_x", F.lit(1))
    keys = spark.range(0, 5000, 50)
    may, others = parted_by_keys(rows, rows["id"], keys)
    found, rest = ({r["id"] for r in part.collect()} for part in (may, others))
    assert set(range(0, 5000, 50)) <= found and len(found) < 1500 and found | rest == set(range(5000)) and not found & rest


def test_first_copy_of_a_periodic_run_stays_whole(spark):
    """Made-up lines of 30 words: a run of 50 words takes two of them."""
    line = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "\n".join([line] * 4)), (2, "\n".join([line, "x", line, line]))], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_runs.without_repeated_runs(docs).collect()}
    assert got == {1: f"{line}\n{line}", 2: f"{line}\nx"}
