"""Mix sources to target weights by entropy balancing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.corpus import hash_place, numbered, stored, words

#: Pieces that the documents of one source and size are numbered in.
PIECES = 64


def source_targets(sizes: DataFrame, cap: int = 3) -> DataFrame:
    """Words wanted from each source: shares by weight 1, 2, 3 repeating in source
    order (null last), stopped at ``cap`` times the source, the excess reshared.

    Filling by weight stops sources in order of their cap per weight, so running
    sums over one row per source find the common level: the highest one, as
    stopping a source raises it only while the source lies below its share.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    totals = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
        .withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
        .withColumn("room", cap * F.col("source_size") / F.col("weight"))
    )
    ahead = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = (
        (F.sum("source_size").over(everything) - F.coalesce(cap * F.sum("source_size").over(ahead), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0)))
    )
    return (
        totals.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), cap * F.col("source_size").cast("double")))
        .select("source", "source_size", "docs", F.coalesce("target", F.lit(0.0)).alias("target"))
    )


def tilts(cells: DataFrame, targets: DataFrame, cap: int = 3, most_steps: int = 60) -> DataFrame:
    """Solve each source's dual for its exponent ``tilt`` by safeguarded Newton steps.

    A document of ``x`` times the source's mean size gets rate exp(tilt * x),
    at most ``cap``: the rates nearest to 1 in relative entropy that meet the
    target. ``cells`` holds ``source, size, n``: the gradient and curvature are
    sums over sizes, computed in Spark each step.
    """
    state = stored(
        targets.select(
            "source", "target", (F.col("source_size") / F.col("docs")).alias("mean"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"),
            F.when(F.col("target") >= cap * F.col("source_size") * (1 - 1e-12), 1e6).otherwise(0.0).alias("tilt"),
        ).where("mean > 0"), "tilts")
    for _ in range(most_steps):
        c, s = cells.alias("c"), state.alias("s")
        x = F.col("size") / F.col("mean")
        power, most = F.col("tilt") * x, F.log(F.lit(float(cap)))
        rate = F.exp(F.least(power, most))
        mass = F.col("n") * F.col("size") * rate
        sums = c.join(s, F.expr("c.source <=> s.source")).groupBy("s.source", "target", "mean", "low", "high", "tilt").agg(
            F.sum(mass).alias("got"), F.sum(F.when(power < most, mass * x).otherwise(0.0)).alias("slope"))
        off = F.abs(F.col("got") / F.col("target") - 1)
        low = F.when(F.col("got") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("got") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(F.col("got"), F.col("slope")) * F.log(F.col("got") / F.col("target"))
        moved = F.when(off < 1e-7, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = stored(sums.select("source", "target", "mean", low.alias("low"), high.alias("high"), moved.alias("tilt"), off.alias("off")), "tilts")
        worst = state.where("tilt < 1e6").agg(F.max("off")).first()[0]
        if worst is None or worst < 1e-7:
            break
    return state.select("source", "mean", F.round("tilt", 9).alias("tilt"))


def _cell(text: Column) -> Column:
    """Documents of one source and size are alike to the mix."""
    return F.to_json(F.struct("source", F.size(words(text)).cast("long").alias("size")))


def _ranked(docs: DataFrame, cap: int) -> DataFrame:
    """Every document's ``slot`` in its cell of ``n``, to which the mix gives ``copies`` in all."""
    sized = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sized, cap), "targets")
    cells = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "cells")
    rates = tilts(cells, targets, cap).withColumnRenamed("source", "of")
    rated = cells.join(rates, cells.source.eqNullSafe(rates.of), "left").select(
        "source", "size", "n", F.coalesce(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.log(F.lit(float(cap))))), F.lit(1.0)).alias("rate"))

    def whole(cells: pd.DataFrame) -> pd.DataFrame:
        cells, want, took, copies = cells.sort_values("size", ascending=False), 0.0, 0, []
        for size, n, rate in zip(cells["size"], cells["n"], cells["rate"], strict=True):
            want += n * size * rate
            copies.append(min(cap * n, max(0, round((want - took) / size))) if size else n)
            took += copies[-1] * size
        return cells.assign(copies=copies)[["source", "size", "n", "copies"]]

    counts = rated.groupBy("source").applyInPandas(whole, "source string, size long, n long, copies long")
    totals = targets.select(F.col("source").alias("of"), "source_size", "target")
    cell = F.to_json(F.struct("source", F.col("size").cast("long").alias("size"))).alias("cell")
    counts = counts.join(totals, F.col("source").eqNullSafe(F.col("of"))).select(cell, "n", "copies", "source_size", "target")
    return numbered(sized.select("doc_id", "size", cell), ["cell"], "doc_id", "slot", parts=PIECES, groups=stored(counts, "copies"))


def mix(docs: DataFrame, cap: int = 3) -> DataFrame:
    """Copies of every document that bring each source near its target.

    Needs ``doc_id, text, source``; null texts have size 0 and are taken once.
    Rates are rounded over a source's sizes from the largest down, carrying
    the error, so only small documents decide what is left over. Rows that
    repeat an id are documents of their own.
    """
    copies = F.floor(F.col("copies") / F.col("n")) + (F.col("slot") < F.col("copies") % F.col("n")).cast("long")
    return _ranked(docs, cap).withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def repeat_to_targets(docs: DataFrame, cap: int = 3, most_cells: int = 1_000_000) -> DataFrame:
    """``docs`` with every row repeated or dropped as ``mix`` decides, columns unchanged.

    Texts stay where they are: they only meet one row for each source and size,
    which holds the number of copies and up to which place in hash order
    documents get one more. That table is broadcast up to ``most_cells`` rows.
    Rows that share an id and a size are repeated alike.
    """
    place = hash_place(F.col("doc_id"), PIECES)
    more = F.col("copies") % F.col("n")
    rules = stored(_ranked(docs, cap).groupBy("cell").agg(
        F.max(F.floor(F.col("copies") / F.col("n"))).cast("int").alias("least"),
        F.max(F.when(F.col("slot") < more, place)).alias("last")), "copy-rules")
    rules = F.broadcast(rules) if rules.count() <= most_cells else rules
    placed = docs.select(F.struct(*docs.columns).alias("doc"), _cell(F.col("text")).alias("cell"), place.alias("place"))
    times = F.col("least") + F.coalesce(F.col("place") <= F.col("last"), F.lit(False)).cast("int")
    return placed.join(rules, "cell").select("doc", times.alias("times")).where("times > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
