"""Prices as of an instant, correlations and alerts on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, quote_payload
from tickwise.operators.prices import minute_returns, price_as_of, return_correlations
from tickwise.schemas import MESSAGE
from tickwise.streaming.alerts import price_alerts

TRADE = "stock_symbol string, trade_time timestamp, trade_price float"


@pytest.mark.parametrize("rows_per_block", [1, 1_000_000])
def test_price_as_of_takes_the_last_trade_up_to_the_instant(spark, rows_per_block):
    trades = spark.createDataFrame([("A", at(0), 1.0), ("A", at(10), 2.0), ("A", at(500), 3.0), ("B", at(5), 9.0)], TRADE)
    asked = [("A", at(-1)), ("A", at(0)), ("A", at(9.5)), ("A", at(10)), ("A", at(499)), ("A", at(9999)), ("B", at(1)), ("C", at(1)), ("A", at(10))]
    instants = spark.createDataFrame(asked, "symbol string, at timestamp")
    got = price_as_of(instants, trades, rows_per_block).withColumn("s", F.unix_seconds("at") - F.unix_seconds(F.lit(at(0)))).collect()
    assert {(r["symbol"], r["s"]): r["price_then"] for r in got} == {
        ("A", -1): None, ("A", 0): 1.0, ("A", 9): 1.0, ("A", 10): 2.0, ("A", 499): 2.0, ("A", 9999): 3.0, ("B", 1): None, ("C", 1): None}
    assert len(got) == 8


def test_correlations_need_three_common_minutes_and_movement(spark):
    prices = {"A": [1, 2, 1, 2, 4], "B": [4, 2, 4, 2, 1], "FLAT": [5, 5, 5, 5, 5], "GAP": [1, 2, None, 2, 3]}
    rows = [(s, at(60 * i + d), p * f) for s, ps in prices.items() for i, p in enumerate(ps) if p for d, f in ((1, 7.0), (2, 1.0))]
    got = {(r["symbol_a"], r["symbol_b"]): r for r in return_correlations(minute_returns(spark.createDataFrame(rows, TRADE))).collect()}
    assert set(got) == {("A", "B"), ("A", "FLAT"), ("B", "FLAT")}
    assert got["A", "B"]["n_minutes"] == 4 and math.isclose(got["A", "B"]["correlation"], -1)
    assert got["A", "FLAT"]["correlation"] is None


def test_alerts_are_written_once_across_restarts(spark, workdir):
    """A move is seen although the earlier average came in an earlier run. The quotes are made up."""
    topic = f"{workdir}/topic"

    def send(rows):
        data = [(seq, at(t), bytearray(quote_payload(s, p, "2017-04-28T15:59:58Z"))) for seq, t, s, p in rows]
        spark.createDataFrame(data, MESSAGE).coalesce(1).write.mode("append").parquet(topic)

    run = lambda **options: price_alerts(spark, topic, out=f"{workdir}/job", watermark="10 seconds", topic_folder=True, **options)
    shown = lambda df: sorted((r["symbol"], r["average"], r["low"], r["high"]) for r in df.collect())
    send([(1, 0, "A", "100"), (2, 0, "B", "100"), (2, 0, "B", "100"), (3, 6, "A", "101"), (4, 60, "C", "1")])
    assert shown(run()) == []
    send([(5, 65, "A", "103"), (6, 70, "B", "98"), (7, 350, "B", "100"), (8, 400, "A", "200"), (9, 401, "Z", "0")])
    assert shown(run(ended=True)) == [("A", 103.0, 100.0, 101.0), ("B", 98.0, 100.0, 100.0), ("B", 100.0, 98.0, 98.0)]
    assert len(shown(run(ended=True))) == 3
