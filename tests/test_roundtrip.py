"""Encoding then decoding a quote gives the quote back; labels from seconds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tickwise.functions.encode import encode_quote
from tickwise.functions.times import iso_second_text, time_of_day_label_from_seconds
from tickwise.operators.quotes import decode_quotes, with_reject_reason
from tickwise.plans.ticks import price_text
from tickwise.session import prepare


def test_decode_inverts_encode(spark):
    prepare(spark)
    rnd = random.Random(11)
    letters = "ABCXYZ.-é ü"
    rows = []
    for i in range(300):
        symbol = "".join(rnd.choice(letters) for _ in range(rnd.randint(1, 6)))
        price = rnd.choice([0.0, 1e-5, 123.456, 99999.99, rnd.uniform(0, 5000), rnd.uniform(0, 1)])
        ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rnd.randint(0, 200000))
        rows.append((i, ts, symbol, price))
    df = spark.createDataFrame(rows, "seq long, arrival_ts timestamp, symbol string, price double")
    encoded = df.select(
        "seq", "arrival_ts",
        encode_quote(F.col("symbol"), price_text(F.col("price")), iso_second_text(F.col("arrival_ts")))
        .cast("binary").alias("value"),
    )
    decoded = with_reject_reason(decode_quotes(encoded), need_time=True)
    back = {r.seq: (r.reason, r.symbol, r.price, r.trade_time) for r in decoded.collect()}
    for i, ts, symbol, price in rows:
        reason, s, p, t = back[i]
        assert reason is None and s == symbol and p == price
        assert t.replace(tzinfo=dt.timezone.utc) == ts


def test_label_from_epoch_seconds(spark):
    prepare(spark)
    row = spark.range(1).select(time_of_day_label_from_seconds(F.lit(1493395205)).alias("l")).first()
    assert row.l == "16:00:05"


def test_ingest_messages_decode_to_the_sampled_prints(spark, data_root, workdir):
    from tickwise.plans.ticks import quote_ingest

    sampled = quote_ingest(spark, f"{data_root}/sf0.001", topic_out=f"{workdir}/topic")
    topic = spark.read.parquet(f"{workdir}/topic").select(
        F.monotonically_increasing_id().alias("seq"), "arrival_ts", "value", F.col("key").alias("expect_symbol"),
        F.col("price").alias("expect_price"), F.col("last_trade_time").alias("expect_ltt"),
    )
    decoded = with_reject_reason(decode_quotes(topic), need_time=True)
    bad = decoded.where(
        F.col("reason").isNotNull()
        | (F.col("symbol") != F.col("expect_symbol"))
        | (F.col("price") != F.col("expect_price"))
        | (F.col("last_trade_time") != F.col("expect_ltt"))
    )
    assert sampled.count() > 0 and bad.count() == 0
