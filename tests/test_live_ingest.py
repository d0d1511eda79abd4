"""The live sampler against a second-by-second replay, and rollups against the quotes."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.helpers import at, ticks
from tickwise.plans import quotes
from tickwise.plans.ticks import quote_ingest
from tickwise.schemas import SYMBOLS
from tickwise.streaming.ingest import quote_ingest_live


def replay(rows):
    """What is known at every second, from made-up prints (tick_id, symbol, seconds, price)."""
    rows, clock, known = sorted(set(r for r in rows if r[3] is not None and r[1] != "OFF")), float("-inf"), []
    for tick_id, symbol, seconds, _ in rows:
        clock = max(clock, seconds)
        known.append((clock, symbol, seconds, tick_id))
    out = []
    for t in range(int(min(k[0] for k in known)), int(clock) + 1):
        for symbol in {k[1] for k in known}:
            seen = [(k[2], k[3]) for k in known if k[1] == symbol and k[0] <= t]
            if seen:
                out.append((symbol, at(t), max(seen)[1]))
    return sorted(out)


def test_every_cut_gives_what_was_known(spark, workdir):
    rng = random.Random(1)
    rows = [(i, rng.choice(["AAA", "BBB", "OFF"]), i / 4 + rng.choice([0, 0, 0, -9.5, 3]), rng.choice([1.5, 2.0, None])) for i in range(200)]
    rows += [rows[30], rows[31], (200, "BBB", 60.0, 7.0), (201, "BBB", 60.0, 8.0)]  # two copies, and prints at the last second
    spark.createDataFrame([(s, None, "X", "USD", s != "OFF", None) for s in ("AAA", "BBB", "OFF")], SYMBOLS).write.parquet(f"{workdir}/symbols.parquet")
    want = replay(rows)
    for name, cuts in (("whole", [0, 300]), ("cut", [0, 50, 51, 120, 201, 300])):
        root = f"{workdir}/{name}"
        spark.read.parquet(f"{workdir}/symbols.parquet").write.parquet(f"{root}/symbols.parquet")
        for low, high in zip(cuts, cuts[1:]):
            part = [r for r in rows if low <= r[0] < high]
            ticks(spark, part).write.mode("append").parquet(f"{root}/exchange_ticks.parquet")
            live = quote_ingest_live(spark, root, out=f"{root}/out", ended=high == 300)
        assert sorted((r["symbol"], r["sample_ts"].astimezone(dt.timezone.utc), r["tick_id"]) for r in live.collect()) == want


def test_without_late_prints_it_equals_the_batch_sampler(spark, data_root, workdir):
    root = f"{data_root}/sf0.001"
    prints = spark.read.parquet(f"{root}/exchange_ticks.parquet").where("price IS NOT NULL").distinct().orderBy("tick_ts", "tick_id")
    in_order = prints.withColumn("tick_id", F.monotonically_increasing_id())
    in_order.write.parquet(f"{workdir}/exchange_ticks.parquet")
    spark.read.parquet(f"{root}/symbols.parquet").write.parquet(f"{workdir}/symbols.parquet")
    live, batch = quote_ingest_live(spark, workdir, out=f"{workdir}/out", ended=True), quote_ingest(spark, workdir)
    assert spark_rows(live, batch.columns) == spark_rows(batch, batch.columns)


def test_rollups_come_from_stored_summaries(spark, data_root, workdir):
    root = f"{data_root}/sf0.001"
    got = {(r["period"], r["period_start"], r["symbol"]): r for r in quotes.summary_rollup(spark, root, out=workdir).collect()}
    valid = quotes.valid_quote_rows(spark, root, need_time=False).select("seq", "arrival_ts", "symbol", "price").distinct().toPandas()
    n = 0
    for period, rule in (("hour", "h"), ("day", "D")):
        for (start, symbol), prices in valid.groupby([valid["arrival_ts"].dt.floor(rule), "symbol"])["price"]:
            row, n = got[period, start.to_pydatetime(), symbol], n + 1
            assert (row["n_records"], row["min_price"], row["max_price"]) == (len(prices), prices.min(), prices.max())
            assert abs(row["average"] - prices.mean()) < 1e-9 * abs(row["average"]) + 1e-12
            assert (prices <= row["median_price"]).mean() >= 0.48 and (prices >= row["median_price"]).mean() >= 0.48
    assert n == len(got)
