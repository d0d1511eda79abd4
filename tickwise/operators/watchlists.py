"""Watchlists: viewers' add and remove clicks reduced to watch intervals.

Per (viewer, symbol), in ``seq`` order, a viewer starts out not watching; an
``add`` while watching or a ``remove`` while not watching changes nothing.
Because every valid command leaves the state equal to its own action, a
command is effective exactly when its action differs from the previous valid
command's (``remove`` before the first). Copies of a command are adjacent in
that order and repeat its action, so they are never effective and the
interval logic needs no separate deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.sequences import following_in_key, previous_in_key

COMMAND_COLUMNS = ["seq", "ts", "viewer_id", "action", "symbol"]


def valid_command() -> Column:
    """A command counts when its action is exactly add or remove and its
    symbol is neither null nor empty."""
    action, symbol = F.col("action"), F.col("symbol")
    return F.coalesce(action.isin("add", "remove") & symbol.isNotNull() & (symbol != ""), F.lit(False))


def effective_commands(commands: DataFrame) -> DataFrame:
    """Commands that change a viewer's watch state, with ``action`` and ``ts``.

    The previous valid action of a (viewer, symbol) pair is found over blocks
    of ``seq`` (see ``previous_in_key``), so a pair holding a large share of
    all commands is still processed by many tasks.
    """
    valid = commands.where(valid_command())
    with_prev = previous_in_key(valid, ["viewer_id", "symbol"], "seq", "action", "_prev")
    return with_prev.where(F.col("action") != F.coalesce(F.col("_prev"), F.lit("remove"))).drop("_prev")


def intervals_from_effective(effective: DataFrame) -> DataFrame:
    """Pair each effective add with the next effective remove of its pair."""
    return (
        following_in_key(effective, ["viewer_id", "symbol"], "seq", ["seq", "ts"], "_next_")
        .withColumnRenamed("_next_seq", "remove_seq")
        .withColumnRenamed("_next_ts", "removed_at")
        .where(F.col("action") == "add")
        .select(
            "viewer_id",
            "symbol",
            F.col("seq").alias("add_seq"),
            F.col("ts").alias("added_at"),
            "remove_seq",
            "removed_at",
        )
    )


def watch_intervals(commands: DataFrame) -> DataFrame:
    """``(viewer_id, symbol, add_seq, added_at, remove_seq, removed_at)``; open
    intervals have null ``remove_seq`` and ``removed_at``."""
    return intervals_from_effective(effective_commands(commands))


def command_outcomes(commands: DataFrame) -> DataFrame:
    """Every distinct command with ``effective`` and, when not effective, the
    first ``reason``: bad_action, bad_symbol or no_change."""
    one = commands.select(*COMMAND_COLUMNS).distinct()
    action_ok = F.coalesce(F.col("action").isin("add", "remove"), F.lit(False))
    symbol_ok = F.col("symbol").isNotNull() & (F.col("symbol") != "")
    valid = previous_in_key(one.where(action_ok & symbol_ok), ["viewer_id", "symbol"], "seq", "action", "_prev")
    judged = valid.withColumn(
        "reason", F.when(F.col("action") == F.coalesce(F.col("_prev"), F.lit("remove")), F.lit("no_change"))
    ).drop("_prev")
    invalid = one.where(~(action_ok & symbol_ok)).withColumn(
        "reason", F.when(~action_ok, F.lit("bad_action")).otherwise(F.lit("bad_symbol"))
    )
    return judged.unionByName(invalid).withColumn("effective", F.col("reason").isNull())


def open_intervals(intervals: DataFrame) -> DataFrame:
    return intervals.where(F.col("removed_at").isNull())
