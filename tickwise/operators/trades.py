"""The trade table: one price per (symbol, trade time), last write winning.

Parquet has no MERGE, so writes are appended with the ``seq`` of the message
that made them and every read resolves a key to its largest ``seq``. That
resolution is idempotent and order-free: loading the same rows twice or in
another order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import TRADE
from tickwise.sources.versions import commit_version, committed, write_version

TRADE_COLUMNS = ["stock_symbol", "trade_time", "trade_price", "seq", "trade_date"]
TRADE_KEY = ["stock_symbol", "trade_time"]


def to_trades(valid_quotes: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Storage rows from valid quotes (trade time required); the price is
    narrowed to a 32-bit float, as the table stores it. ``order`` names the
    columns that tell which write of a key is the last."""
    return valid_quotes.select(
        F.col("symbol").alias("stock_symbol"),
        "trade_time",
        F.col("price").cast("float").alias("trade_price"),
        *order,
        F.to_date("trade_time").alias("trade_date"),
    )


def latest_trades(trades: DataFrame) -> DataFrame:
    """One row per key: the write with the largest ``seq``, columns unchanged.

    An aggregate with partial (map-side) combining, so repeated writes of a
    busy key are reduced before the shuffle.
    """
    last = lambda column: F.max_by(column, "seq").alias(column)
    return (
        trades.groupBy(*TRADE_KEY)
        .agg(last("trade_price"), last("trade_date"), F.max("seq").alias("last_seq"))
        .select(*TRADE_KEY, "trade_price", F.col("last_seq").alias("seq"), "trade_date")
    )


def upsert_trades(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new writes into a trade table; the last write per key wins."""
    return latest_trades(existing.select(*TRADE_COLUMNS).unionByName(incoming.select(*TRADE_COLUMNS)))


def cluster_trades(trades: DataFrame) -> DataFrame:
    """Lay trades out as the table keeps them: by date, then symbol and time.

    Range partitioning on the full sort key splits a busy symbol's day across
    tasks, and each written file holds a contiguous run of symbols, so reads
    filtered on date and symbol skip most row groups.
    """
    return trades.repartitionByRange("trade_date", "stock_symbol", "trade_time").sortWithinPartitions(
        "trade_date", "stock_symbol", "trade_time"
    )


def write_trade_table(trades: DataFrame, path: str) -> None:
    """Write a trade table to a new location, partitioned by ``trade_date``."""
    cluster_trades(trades).write.mode("errorifexists").partitionBy("trade_date").parquet(path)


def read_trade_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a trade table, resolving every key to its last write."""
    return latest_trades(spark.read.schema(TRADE).parquet(path))


#: Columns that can tell which write of a key is the last.
ORDER_TYPES = {"seq": "BIGINT", "timestamp": "TIMESTAMP", "partition": "INT", "offset": "BIGINT"}


def named_trades(spark: SparkSession, database: str, table: str, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The trade table by its name, each key's last write; created if missing.

    The writes lie at a fixed place in the database's folder. If the catalog
    doesn't know them, as after a restart without a metastore, they are
    registered again with the partitions that are there.
    """
    name, stored = f"`{database}`.`{table}`", f"`{database}`.`{table}_writes`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(f"{database}.{table}_writes"):
        place = spark.sql(f"DESCRIBE DATABASE `{database}`").where("info_name = 'Location'").first()["info_value"]
        kinds = ", ".join(f"`{column}` {ORDER_TYPES[column]}" for column in order)
        columns = f"stock_symbol STRING, trade_time TIMESTAMP, trade_price FLOAT, {kinds}, trade_date DATE"
        folder = f"{place}/{table}_writes"
        spark.createDataFrame([], columns).write.mode("ignore").partitionBy("trade_date").parquet(folder)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({columns}) USING parquet PARTITIONED BY (trade_date) LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {stored} RECOVER PARTITIONS")
    last = f"struct({', '.join(order)})"
    spark.sql(
        f"""
        CREATE VIEW IF NOT EXISTS {name} AS
        SELECT stock_symbol, trade_time, max_by(trade_price, {last}) AS trade_price,
               {", ".join(f"max({last}).{column} AS {column}" for column in order)}, max_by(trade_date, {last}) AS trade_date
        FROM {stored} GROUP BY stock_symbol, trade_time
        """
    )
    return spark.table(name)


def store_trades(trades: DataFrame, database: str, table: str, order: tuple[str, ...] = ("seq",)) -> None:
    """Append writes to the named trade table; create it in the warehouse only if missing.

    ``<table>_writes`` holds every write, partitioned by date. ``<table>`` is
    what users read: a view giving each key's last write by ``order``, so a run
    that is repeated changes nothing.
    """
    named_trades(trades.sparkSession, database, table, order)
    cluster_trades(trades.select(*TRADE_KEY, "trade_price", *order, "trade_date")).write.mode("append").insertInto(f"`{database}`.`{table}_writes`")


MERGE = "merge long, trade_date date, version string"


def _dates_by_version(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(date, version)``: which version holds each date of a merged table. One entry per date."""
    newest = committed(spark, path, MERGE).groupBy("trade_date").agg(F.max_by("version", "merge").alias("version"))
    return [(str(date), version) for date, version in newest.collect()]


def _read_dates(spark: SparkSession, path: str, dates: list[tuple[str, str]]) -> DataFrame:
    if not dates:
        return spark.createDataFrame([], TRADE)
    folders = [f"{path}/data/version={version}/trade_date={date}" for date, version in dates]
    return spark.read.schema(TRADE).option("basePath", f"{path}/data").parquet(*folders).select(*TRADE_COLUMNS)


def read_merged_trades(spark: SparkSession, path: str) -> DataFrame:
    """A table kept by ``merge_by_date``: one row per key."""
    return _read_dates(spark, path, _dates_by_version(spark, path))


def merge_by_date(incoming: DataFrame, path: str) -> DataFrame:
    """Merge trades into the table at ``path``, writing only the dates that change.

    An incoming row is added if its key is new, and replaces the stored one if
    its ``seq`` is larger. A changed date gets a new version of its files; the
    others keep theirs, and the same trades merged again change nothing. All
    dates change at once: readers see the table before or after the merge.
    Returns ``trade_date, n_added, n_replaced`` of the changed dates.
    """
    spark = incoming.sparkSession
    new = latest_trades(incoming).persist()
    try:
        touched = {str(row[0]) for row in new.select("trade_date").distinct().collect()}
        dates = [entry for entry in _dates_by_version(spark, path) if entry[0] in touched]
        stored = _read_dates(spark, path, dates)
        old = stored.select(*TRADE_KEY, F.col("seq").alias("old_seq"))
        winners = new.join(old, TRADE_KEY, "left").where("old_seq IS NULL OR seq > old_seq").persist()
        changes = winners.groupBy("trade_date").agg(
            F.count(F.when(F.col("old_seq").isNull(), 1)).alias("n_added"), F.count("old_seq").alias("n_replaced")).collect()
        if changes:
            changed = {str(row["trade_date"]) for row in changes}
            before = _read_dates(spark, path, [entry for entry in dates if entry[0] in changed])
            version = write_version(cluster_trades(upsert_trades(before, winners)), path, ("trade_date",))
            merge = (committed(spark, path, MERGE).agg(F.max("merge")).first()[0] or 0) + 1
            commit_version(path, spark.createDataFrame([(merge, row["trade_date"], version) for row in changes], MERGE))
        winners.unpersist()
    finally:
        new.unpersist()
    return spark.createDataFrame(changes, "trade_date date, n_added long, n_replaced long")
