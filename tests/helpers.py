"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from tickwise.schemas import CHANNEL_MESSAGE, EXCHANGE_TICKS, MESSAGE, WATCH_COMMAND

T0 = dt.datetime(2017, 4, 28, 16, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def quote_payload(symbol, price, trade_time) -> bytes:
    return json.dumps([{"StockSymbol": symbol, "LastTradePrice": price, "LastTradeDateTime": trade_time}]).encode()


def messages(spark, rows):
    """rows: (seq, arrival seconds after T0, payload bytes or None)."""
    data = [(seq, at(t), None if v is None else bytearray(v)) for seq, t, v in rows]
    return spark.createDataFrame(data, MESSAGE)


# Quotes of the summary examples: (seq, arrival offset, symbol, price, trade time).
SUMMARY_ROWS = [
    (1, 0.0, "AAA", "10.00", "2017-04-28T15:59:58Z"),
    (2, 1.0, "AAA", "11.00", "2017-04-28T16:00:01Z"),
    (3, 2.0, "BBB", "100.00", "2017-04-28T16:00:02Z"),
    (4, 4.999, "AAA", "12.00", "2017-04-28T16:00:01Z"),
    (5, 5.0, "AAA", "12.00", "2017-04-28T16:00:01Z"),
    (6, 16.0, "BBB", "101.50", "2017-04-28T16:00:15Z"),
]


def summary_messages(spark, rows=SUMMARY_ROWS):
    return messages(spark, [(s, t, quote_payload(sym, p, tt)) for s, t, sym, p, tt in rows])


def commands(spark, rows):
    """rows: (seq, ts seconds, viewer, action, symbol)."""
    return spark.createDataFrame([(s, at(t), v, a, sym) for s, t, v, a, sym in rows], WATCH_COMMAND)


def feed(spark, rows):
    """rows: (seq, published seconds, channel, payload dict/bytes/None)."""
    out = []
    for s, t, ch, v in rows:
        if isinstance(v, dict):
            v = json.dumps(v).encode()
        out.append((s, at(t), ch, None if v is None else bytearray(v)))
    return spark.createDataFrame(out, CHANNEL_MESSAGE)


def ticks(spark, rows):
    """rows: (tick_id, symbol, seconds, price)."""
    return spark.createDataFrame([(i, s, at(t), p) for i, s, t, p in rows], EXCHANGE_TICKS)
