"""As-of sampling of exchange prints at fixed instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.sequences import next_in_key


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def sample_ticks(ticks: DataFrame, start: Column, end: Column, every_seconds: int = 1, extra: tuple[Column, ...] = ()) -> DataFrame:
    """For every instant ``t`` from ``start`` to ``end`` (timestamp columns;
    instants are whole multiples of ``every_seconds`` since the epoch), each
    symbol's current print: the one with the greatest ``tick_ts <= t``, ties
    broken by the larger ``tick_id``. Nothing is emitted before a symbol's
    first print, and a print replaced between two instants is never emitted.

    Instead of pairing every instant with every print, each print is expanded
    over the instants during which it is current: from its own time up to, not
    including, the next print of its symbol. ``ticks`` holds
    ``(tick_id, symbol, tick_ts, price)`` with one row per print. ``extra``
    columns are made once for each print, before it is expanded.
    """
    step = F.lit(every_seconds)
    with_next = next_in_key(ticks, "symbol", "tick_ts", "tick_id")
    first_i = F.greatest(
        F.ceil(_seconds(F.col("tick_ts")) / step) * step,
        F.ceil(_seconds(start) / step) * step,
    )
    # the last instant strictly before the next print, and never after the end
    end_i = F.floor(_seconds(end) / step) * step
    last_i = F.when(
        F.col("next_ts").isNotNull(),
        F.least((F.ceil(_seconds(F.col("next_ts")) / step) - F.lit(1)) * step, end_i),
    ).otherwise(end_i)
    spans = with_next.select(
        "symbol", "tick_id", "tick_ts", "price",
        first_i.cast("long").alias("_lo"), last_i.cast("long").alias("_hi"),
    )
    made = spans.where(F.col("_hi") >= F.col("_lo")).select("*", *extra)
    expanded = made.select(
        *[c for c in made.columns if c not in ("_lo", "_hi")],
        F.explode(F.sequence("_lo", "_hi", step.cast("long"))).alias("_t"),
    )
    return expanded.withColumn("sample_ts", F.timestamp_seconds("_t")).drop("_t")
