"""Block-split ordered scans equal plain per-key windows, across block edges."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators.sequences import following_in_key, gaps_over, previous_in_key, running_high_mark


def _rows(spark, n=300, seed=7):
    rnd = random.Random(seed)
    # made-up keyed events: (key, seq, value) with seqs spread unevenly
    seq, data = 0, []
    for _ in range(n):
        seq += rnd.randint(1, 9)
        data.append((rnd.choice(["a", "b", "c"]), seq, rnd.randint(0, 1000)))
    return spark.createDataFrame(data, "k string, seq long, v long")


def _collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_previous_and_following_match_windows(spark):
    df = _rows(spark)
    w = Window.partitionBy("k").orderBy("seq")
    want_prev = df.withColumn("p", F.lag("v").over(w))
    want_next = df.withColumn("n_seq", F.lead("seq").over(w)).withColumn("n_v", F.lead("v").over(w))
    got_prev = previous_in_key(df, ["k"], "seq", "v", "p", rows_per_block=7)
    got_next = following_in_key(df, ["k"], "seq", ["seq", "v"], "n_", rows_per_block=7)
    assert _collect(got_prev, ["k", "seq", "p"]) == _collect(want_prev, ["k", "seq", "p"])
    assert _collect(got_next, ["k", "seq", "n_seq", "n_v"]) == _collect(want_next, ["k", "seq", "n_seq", "n_v"])


def test_running_high_mark_matches_window(spark):
    df = _rows(spark)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("high_mark", F.max("v").over(w))
    got = running_high_mark(df, "seq", "v", keys=["k"], rows_per_block=5)
    assert _collect(got, ["k", "seq", "high_mark"]) == _collect(want, ["k", "seq", "high_mark"])


def test_gaps_match_window(spark):
    # made-up arrivals for two symbols over about an hour
    rnd = random.Random(3)
    data = [(rnd.choice(["x", "y"]), i, rnd.randint(0, 3600)) for i in range(200)]
    df = spark.createDataFrame(data, "s string, seq long, t long").select(
        "s", "seq", F.timestamp_seconds("t").alias("ts"))
    w = Window.partitionBy("s").orderBy("ts", "seq")
    prev = F.lag("ts").over(w)
    secs = F.unix_seconds("ts") - F.unix_seconds("gap_start")
    want = df.withColumn("gap_start", prev).where(F.col("gap_start").isNotNull() & (secs > 60))
    got = gaps_over(df, "s", "ts", "seq", 60, block_seconds=120)
    assert _collect(got, ["s", "gap_start", "gap_end"]) == _collect(
        want.withColumnRenamed("ts", "gap_end"), ["s", "gap_start", "gap_end"])
