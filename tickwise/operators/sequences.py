"""Order-dependent scans split into blocks so no single task sees a whole key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_high_mark(
    rows: DataFrame,
    order_col: str,
    value_col: str,
    keys: list[str] | None = None,
    rows_per_block: int = 1_000_000,
) -> DataFrame:
    """Add ``high_mark``: the greatest ``value_col`` over earlier rows by
    ``order_col`` within the same ``keys`` (null when there is none).

    A prefix maximum is computed in two levels instead of one window per key:
    rows are cut into blocks of consecutive ``order_col`` values; each block's
    maximum is taken, prefix maxima run over the small table of blocks, and
    each row combines the prefix before its block with a running maximum
    inside its block. A key holding most rows is spread over many blocks.
    """
    keys = keys or []
    stats = rows.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return rows.withColumn("high_mark", F.lit(None).cast(rows.schema[value_col].dataType))
    n_blocks = max(1, stats["n"] // rows_per_block + 1)
    width = max(1, (stats["hi"] - stats["lo"]) // n_blocks + 1)
    blocked = rows.withColumn("_block", F.floor((F.col(order_col) - F.lit(stats["lo"])) / F.lit(width)))
    block_max = blocked.groupBy(*keys, "_block").agg(F.max(value_col).alias("_block_max"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*keys, "_block", F.max("_block_max").over(before).alias("_carry"))
    inside = Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.withColumn("_inside", F.max(value_col).over(inside))
        .join(carried, [*keys, "_block"])
        .withColumn("high_mark", F.greatest("_inside", "_carry"))
        .drop("_block", "_inside", "_carry")
    )


def next_in_key(rows: DataFrame, key: str, ts: str, tiebreak: str, block_seconds: int = 60) -> DataFrame:
    """Add ``next_ts``: the ``ts`` of the following row of the same ``key`` in
    ``(ts, tiebreak)`` order, or null for the key's last row.

    Like ``gaps_over``, keys are split into time blocks; a block's last row
    takes the first ``ts`` of the key's next non-empty block.
    """
    b = F.lit(block_seconds)
    blocked = rows.withColumn("_blk", F.floor(F.unix_seconds(ts) / b))
    blocks = blocked.groupBy(key, "_blk").agg(F.min(ts).alias("_first"))
    blocks = blocks.select(
        key, "_blk", F.lead("_first").over(Window.partitionBy(key).orderBy("_blk")).alias("_next_block_first")
    )
    in_block = Window.partitionBy(key, "_blk").orderBy(ts, tiebreak)
    return (
        blocked.join(blocks, [key, "_blk"])
        .withColumn("next_ts", F.coalesce(F.lead(ts).over(in_block), F.col("_next_block_first")))
        .drop("_blk", "_next_block_first")
    )


def gaps_over(events: DataFrame, key: str, ts: str, tiebreak: str, max_gap_seconds: float,
              block_seconds: int = 60) -> DataFrame:
    """Per ``key``, consecutive events (ordered by ``ts`` then ``tiebreak``) more
    than ``max_gap_seconds`` apart: ``gap_start``, ``gap_end``, ``gap_seconds``.

    Each key is split into time blocks; the previous event of a block's first
    row is the last event of the key's previous non-empty block, read from a
    small per-block table, so a key carrying most events is spread over many
    tasks.
    """
    b = F.lit(block_seconds)
    blocked = events.select(key, ts, tiebreak, F.floor(F.unix_seconds(ts) / b).alias("_blk"))
    in_block = Window.partitionBy(key, "_blk").orderBy(ts, tiebreak)
    blocks = blocked.groupBy(key, "_blk").agg(F.max(ts).alias("_last"))
    blocks = blocks.select(
        key, "_blk", F.lag("_last").over(Window.partitionBy(key).orderBy("_blk")).alias("_prev_block_last")
    )
    prev = F.coalesce(F.lag(ts).over(in_block), F.col("_prev_block_last"))
    seconds = (F.unix_micros(ts) - F.unix_micros("_prev")) / F.lit(1_000_000.0)
    return (
        blocked.join(blocks, [key, "_blk"])
        .withColumn("_prev", prev)
        .where(F.col("_prev").isNotNull() & (seconds > F.lit(max_gap_seconds)))
        .select(key, F.col("_prev").alias("gap_start"), F.col(ts).alias("gap_end"), seconds.alias("gap_seconds"))
    )


def _seq_blocks(rows: DataFrame, order_col: str, rows_per_block: int) -> DataFrame:
    """Tag rows with ``_block``: consecutive ranges of ``order_col`` holding
    about ``rows_per_block`` rows on average (one scalar pass for the range)."""
    stats = rows.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return rows.withColumn("_block", F.lit(0).cast("long"))
    n_blocks = max(1, stats["n"] // rows_per_block + 1)
    width = max(1, (stats["hi"] - stats["lo"]) // n_blocks + 1)
    return rows.withColumn("_block", F.floor((F.col(order_col) - F.lit(stats["lo"])) / F.lit(width)))


def previous_in_key(rows: DataFrame, keys: list[str], order_col: str, value_col: str, out: str,
                    rows_per_block: int = 1_000_000) -> DataFrame:
    """Add ``out``: ``value_col`` of the previous row of the same ``keys`` in
    ``order_col`` order (null for a key's first row), split into blocks of
    ``order_col`` so that one key never has to fit in one task."""
    blocked = _seq_blocks(rows, order_col, rows_per_block)
    last = blocked.groupBy(*keys, "_block").agg(F.max_by(value_col, order_col).alias("_last"))
    carried = last.select(
        *keys, "_block", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block")).alias("_carry")
    )
    inside = F.lag(value_col).over(Window.partitionBy(*keys, "_block").orderBy(order_col))
    first_in_block = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(order_col)) == 1
    return (
        blocked.join(carried, [*keys, "_block"])
        .withColumn(out, F.when(first_in_block, F.col("_carry")).otherwise(inside))
        .drop("_block", "_carry")
    )


def following_in_key(rows: DataFrame, keys: list[str], order_col: str, value_cols: list[str], prefix: str,
                     rows_per_block: int = 1_000_000) -> DataFrame:
    """Add ``<prefix><col>`` for each of ``value_cols``: the values of the next
    row of the same ``keys`` in ``order_col`` order (null for the last row),
    split into blocks like ``previous_in_key``."""
    blocked = _seq_blocks(rows, order_col, rows_per_block)
    firsts = blocked.groupBy(*keys, "_block").agg(
        F.min_by(F.struct(*value_cols), order_col).alias("_first")
    )
    carried = firsts.select(
        *keys, "_block", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block")).alias("_carry")
    )
    w = Window.partitionBy(*keys, "_block").orderBy(order_col)
    last_in_block = F.lead(F.lit(1)).over(w).isNull()
    out = blocked.join(carried, [*keys, "_block"])
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.when(last_in_block, F.col("_carry")[c]).otherwise(F.lead(c).over(w)))
    return out.drop("_block", "_carry")
