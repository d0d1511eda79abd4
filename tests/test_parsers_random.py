"""Price and trade-time parsing on random text, against plain Python rules."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tickwise.functions.numbers import decimal_text_to_double
from tickwise.functions.times import parse_utc_second
from tickwise.session import prepare

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z")


def _price(text):
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


def _time(text):
    m = TIME.fullmatch(text)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def test_prices_match_python(spark):
    prepare(spark)
    rnd = random.Random(2)
    texts = ["".join(rnd.choice("0123456789.+-eE ,dxn") for _ in range(rnd.randint(0, 8))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.p for r in df.select("i", decimal_text_to_double(F.col("t")).alias("p")).collect()}
    assert all(got[i] == _price(t) for i, t in enumerate(texts))


def test_trade_times_match_python(spark):
    prepare(spark)
    rnd = random.Random(4)
    texts = []
    for _ in range(600):
        parts = [str(rnd.choice([2017, 2026, 999, 20260])), str(rnd.randint(0, 13)), str(rnd.randint(0, 32)),
                 str(rnd.randint(0, 25)), str(rnd.randint(0, 61)), str(rnd.randint(0, 61))]
        parts = [p.zfill(2) if rnd.random() < 0.5 else p for p in parts]
        text = f"{parts[0]}-{parts[1]}-{parts[2]}T{parts[3]}:{parts[4]}:{parts[5]}Z"
        if rnd.random() < 0.1:
            text = text.replace("T", " ")
        texts.append(text)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.ts for r in df.select("i", parse_utc_second(F.col("t")).alias("ts")).collect()}
    for i, t in enumerate(texts):
        want = _time(t)
        have = None if got[i] is None else got[i].replace(tzinfo=None)
        assert have == want, t
