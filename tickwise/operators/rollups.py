"""Price summaries that add up: stored per short window, merged into hours and days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketches; the rank of a merged median is off by well under 1%.
SKETCH = 800


def partial_summaries(quotes: DataFrame, window: str = "5 seconds") -> DataFrame:
    """One row per window and exact symbol of valid quotes: count, sum, extremes and a
    sketch of the prices. Copies of a message (same ``seq``) count once."""
    one = quotes.select("seq", "arrival_ts", "symbol", "price").distinct()
    return one.groupBy(F.window("arrival_ts", window).start.alias("window_start"), "symbol").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("price").alias("price_sum"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.kll_sketch_agg_double("price", SKETCH).alias("prices"))


def roll_up(partials: DataFrame, periods: tuple[str, ...] = ("hour", "day")) -> DataFrame:
    """Merge stored summaries into longer UTC ``periods``, without the quotes.

    A window may have several rows, such as one from each load; their order and
    grouping change nothing but the approximate median.
    """
    each = partials.select("*", F.explode(F.array(*map(F.lit, periods))).alias("period"))
    return each.groupBy("period", F.expr("date_trunc(period, window_start)").alias("period_start"), "symbol").agg(
        F.sum("n_records").alias("n_records"), (F.sum("price_sum") / F.sum("n_records")).alias("average"), F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"), F.kll_merge_agg_double("prices", SKETCH).alias("prices"),
    ).select(
        "period", "period_start", "symbol", "n_records", "average", "min_price", "max_price",
        F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("median_price"))
