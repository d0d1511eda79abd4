"""Tumbling summaries on a handful of quotes."""

import datetime as dt

from tests.helpers import at, summary_messages
from tickwise.operators.quotes import decode_quotes, split_invalid
from tickwise.operators.summaries import summarize
from tickwise.session import prepare


def _valid(spark, rows=None):
    prepare(spark)
    msgs = summary_messages(spark) if rows is None else summary_messages(spark, rows)
    valid, _ = split_invalid(decode_quotes(msgs), need_time=False)
    return valid


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_per_symbol_windows(spark):
    out = summarize(_valid(spark), extras=True).collect()
    got = {(_naive_ts(r.window_end), r.symbol): r for r in out}
    assert set(got) == {(_naive(at(5)), "AAA"), (_naive(at(5)), "BBB"), (_naive(at(10)), "AAA"), (_naive(at(20)), "BBB")}
    a = got[(_naive(at(5)), "AAA")]
    assert (a.n_records, a.average, a.min_price, a.max_price) == (3, 11.0, 10.0, 12.0)
    assert a.last_trade_time == "2017-04-28T15:59:58Z"
    assert a.last_sample_time == "2017-04-28T16:00:05Z"
    assert _naive_ts(a.mean_time) == _naive(at(1.999666))


def _naive_ts(t):
    return t.replace(tzinfo=None) if t.tzinfo is None else _naive(t)


def test_whole_batch_labelled_by_first_message(spark):
    out = summarize(_valid(spark), by_symbol=False).collect()
    first = [r for r in out if r.window_start.replace(tzinfo=None) == _naive(at(0))][0]
    assert (first.symbol, first.n_records, first.average) == ("AAA", 4, 33.25)
    assert len(out) == 3  # the window ending at +15 is empty and yields no row


def test_copies_count_once(spark):
    from tests.helpers import SUMMARY_ROWS

    rows = SUMMARY_ROWS + [SUMMARY_ROWS[0]]
    out = {r.symbol: r.n_records for r in summarize(_valid(spark, rows)).collect() if r.window_start.replace(tzinfo=None) == _naive(at(0))}
    assert out == {"AAA": 3, "BBB": 1}


def test_summary_payload_has_exactly_four_fields(spark):
    import json

    row = summarize(_valid(spark)).first()
    assert set(json.loads(row.value)) == {"symbol", "last_trade_time", "last_sample_time", "average"}


def test_whole_feed_equals_per_symbol_on_one_symbol(spark):
    from tests.helpers import SUMMARY_ROWS

    rows = [r for r in SUMMARY_ROWS if r[2] == "AAA"]
    valid = _valid(spark, rows)
    cols = ["window_start", "symbol", "n_records", "average", "last_trade_time", "last_sample_time", "value"]
    single = sorted(tuple(r) for r in summarize(valid, by_symbol=False).select(*cols).collect())
    per_symbol = sorted(tuple(r) for r in summarize(valid).select(*cols).collect())
    assert single == per_symbol
