"""What the corpus operators share: words, stored intermediate tables, row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.session import new_work_dir

#: Blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table stored as ``<root>/<table>.parquet``, a file or a folder."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def fixed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often they are used.

    A one-row generator keeps Catalyst from copying the expressions into each
    place that refers to them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    This cuts lineage, survives lost executors, and lets Spark plan later
    joins by the table's real size.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_place(key: Column, parts: int) -> Column:
    """Where ``numbered`` puts a key: its piece, then its place in the piece."""
    return F.struct(F.pmod(F.xxhash64(F.lit(7), key), F.lit(parts)).alias("piece"), F.xxhash64(key).alias("hash"))


def numbered(
    df: DataFrame, by: list[str], key: str, slot: str, parts: int = 1024, groups: DataFrame | None = None
) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in hash order of ``key``.

    A group is cut into ``parts`` pieces by the key's hash; rows are ranked
    within their piece and raised by the size of the pieces before it, so a
    group that holds most of the table spreads over many tasks. ``by`` columns
    must not be null. ``groups`` may hold one row of further columns per group;
    they travel with the pieces' starts, so a large group stays spread.
    """
    cut = df.withColumn("_piece", hash_place(F.col(key), parts)["piece"])
    before = Window.partitionBy(*by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*by, "_piece").agg(F.count("*").alias("_rows"))
        .select(*by, "_piece", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    if groups is not None:
        starts = starts.join(groups, by)
    inside = Window.partitionBy(*by, "_piece").orderBy(F.xxhash64(key), key)
    return (
        cut.withColumn("_rank", F.row_number().over(inside) - 1)
        .join(starts, [*by, "_piece"])
        .withColumn(slot, (F.col("_start") + F.col("_rank")).cast("long"))
        .drop("_piece", "_rank", "_start")
    )


def parted_by_keys(rows: DataFrame, key: Column, keys: DataFrame, most_bits: int = 1 << 23) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` (a long) may be in the one column of ``keys``, and those whose key surely isn't.

    A join then moves the first part only. Keys are hashed to about 8 bits
    each, at most ``most_bits``, which are broadcast as numbers of 64 bits: 131,072
    rows at most. Beyond that, more rows count as possible ones.
    """
    bits = min(most_bits, max(64, 8 * keys.count()))
    bit = lambda of: F.pmod(F.xxhash64(F.lit(11), of), F.lit(bits))
    here = bit(F.col(keys.columns[0]))
    masks = keys.select((here / 64).cast("int").alias("_word"), F.expr("1L").alias("one"), (here % 64).cast("int").alias("at"))
    masks = masks.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(one, at)")).alias("_mask"))
    marked = rows.withColumn("_bit", bit(key)).withColumn("_word", (F.col("_bit") / 64).cast("int")).join(F.broadcast(masks), "_word", "left")
    may = F.coalesce(F.expr("shiftright(_mask, int(_bit % 64)) & 1L") == 1, F.lit(False))
    return marked.where(may).select(*rows.columns), marked.where(~may).select(*rows.columns)
