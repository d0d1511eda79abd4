"""Batch readers for the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``root``.

    Parquet keeps column pruning and filter pushdown, so a job that needs two
    columns reads two columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
