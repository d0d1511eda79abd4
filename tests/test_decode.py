"""Decoding and validation of quote payloads, one odd case per row."""

from pyspark.sql import functions as F

from tests.helpers import messages, quote_payload
from tickwise.operators.quotes import decode_quotes, split_invalid, with_reject_reason
from tickwise.session import prepare

GOOD_TIME = "2017-04-28T15:59:58Z"

# Payloads made up for the test, each changing one thing in a valid quote.
CASES = [
    ("valid", quote_payload("AAA", "10.00", GOOD_TIME), None, 10.0),
    ("two quotes", b'[{"StockSymbol":"AAA","LastTradePrice":"1","LastTradeDateTime":"2017-04-28T15:59:58Z"},'
                   b'{"StockSymbol":"BBB","LastTradePrice":"2","LastTradeDateTime":"2017-04-28T15:59:58Z"}]', None, 1.0),
    ("number price", quote_payload("AAA", 10.5, GOOD_TIME), None, 10.5),
    ("padded exponent", quote_payload("AAA", " 1e3 ", GOOD_TIME), None, 1000.0),
    ("minus", quote_payload("AAA", "-1", GOOD_TIME), None, -1.0),
    ("unpadded time", quote_payload("AAA", "1", "2017-4-8T6:0:0Z"), None, 1.0),
    ("empty array", b"[]", "bad_envelope", None),
    ("null element", b"[null]", "bad_envelope", None),
    ("not json", b"not json", "bad_envelope", None),
    ("null value", None, "bad_envelope", None),
    ("bare object", b'{"StockSymbol":"AAA","LastTradePrice":"1","LastTradeDateTime":"2017-04-28T15:59:58Z"}',
     "bad_envelope", None),
    ("single quotes", b"[{'StockSymbol':'AAA','LastTradePrice':'1','LastTradeDateTime':'2017-04-28T15:59:58Z'}]",
     "bad_envelope", None),
    ("invalid utf8", b'[{"StockSymbol":"\xff","LastTradePrice":"1","LastTradeDateTime":"2017-04-28T15:59:58Z"}]',
     "bad_envelope", None),
    ("trailing text", quote_payload("AAA", "1", GOOD_TIME) + b" xyz", "bad_envelope", None),
    ("trailing bracket", quote_payload("AAA", "1", GOOD_TIME) + b"]", "bad_envelope", None),
    ("text between brackets", quote_payload("AAA", "1", GOOD_TIME) + b"] junk }]", "bad_envelope", None),
    ("infinite price", quote_payload("AAA", "1e400", GOOD_TIME), "bad_price", None),
    ("second not object", b'[{"StockSymbol":"AAA","LastTradePrice":"1","LastTradeDateTime":"2017-04-28T15:59:58Z"},3]',
     "bad_envelope", None),
    ("thousands", quote_payload("AAA", "1,234.50", GOOD_TIME), "bad_price", None),
    ("empty price", quote_payload("AAA", "", GOOD_TIME), "bad_price", None),
    ("suffix", quote_payload("AAA", "12.5d", GOOD_TIME), "bad_price", None),
    ("nan text", quote_payload("AAA", "nan", GOOD_TIME), "bad_price", None),
    ("inf text", quote_payload("AAA", "inf", GOOD_TIME), "bad_price", None),
    ("boolean", quote_payload("AAA", True, GOOD_TIME), "bad_price", None),
    ("blank not T", quote_payload("AAA", "1", "2017-04-28 16:00:00"), "bad_time", None),
    ("30 February", quote_payload("AAA", "1", "2017-02-30T00:00:00Z"), "bad_time", None),
    ("fraction", quote_payload("AAA", "1", "2017-04-28T16:00:00.5Z"), "bad_time", None),
    ("null symbol", quote_payload(None, "1", GOOD_TIME), "bad_symbol", None),
    ("empty symbol", quote_payload("", "1", GOOD_TIME), "bad_symbol", None),
]


def test_each_payload_gets_its_reason(spark):
    prepare(spark)
    rows = [(i, float(i), payload) for i, (_, payload, _, _) in enumerate(CASES)]
    tagged = with_reject_reason(decode_quotes(messages(spark, rows)), need_time=True)
    got = {r["seq"]: (r["reason"], r["price"]) for r in tagged.collect()}
    for i, (name, _, reason, price) in enumerate(CASES):
        assert got[i][0] == reason, name
        if reason is None:
            assert got[i][1] == price, name


def test_symbol_kept_exactly(spark):
    prepare(spark)
    rows = [(1, 0.0, quote_payload(" aaa ", "1", GOOD_TIME)), (2, 0.0, quote_payload("ＡＡＡ", "1", GOOD_TIME))]
    out = {r["seq"]: r["symbol"] for r in decode_quotes(messages(spark, rows)).collect()}
    assert out == {1: " aaa ", 2: "ＡＡＡ"}


def test_time_not_required_without_need_time(spark):
    prepare(spark)
    rows = [(1, 0.0, quote_payload("AAA", "1", "yesterday"))]
    valid, rejected = split_invalid(decode_quotes(messages(spark, rows)), need_time=False)
    assert valid.count() == 1 and rejected.count() == 0


def test_valid_plus_rejected_cover_input(spark):
    prepare(spark)
    rows = [(i, float(i), payload) for i, (_, payload, _, _) in enumerate(CASES)]
    valid, rejected = split_invalid(decode_quotes(messages(spark, rows)), need_time=True)
    seqs = sorted([r.seq for r in valid.select("seq").collect()] + [r.seq for r in rejected.select("seq").collect()])
    assert seqs == list(range(len(CASES)))


def test_decode_parses_each_payload_once(spark):
    prepare(spark)
    rows = [(1, 0.0, quote_payload("AAA", "1", GOOD_TIME))]
    valid, _ = split_invalid(decode_quotes(messages(spark, rows)), need_time=True)
    plan = valid.where(F.col("price") > 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
