"""Randomly damaged payloads: the envelope check agrees with a strict parser."""

import json
import random

from tests.helpers import messages, quote_payload
from tickwise.operators.quotes import decode_quotes
from tickwise.session import prepare


def _no_constants(name):
    raise ValueError(name)


def _strict_envelope_ok(raw: bytes) -> bool:
    try:
        text = raw.decode("utf-8")
        doc = json.loads(text, parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError):
        return False
    return isinstance(doc, list) and len(doc) > 0 and all(isinstance(e, dict) for e in doc)


def _damage(rnd: random.Random, raw: bytes) -> bytes:
    kind = rnd.randrange(6)
    i = rnd.randrange(len(raw))
    if kind == 0:
        return raw[:i]  # truncated
    if kind == 1:
        return raw[:i] + bytes([rnd.choice(b"{}[],:\"' x0")]) + raw[i:]  # stray character
    if kind == 2:
        return raw[:i] + raw[i + 1:]  # dropped character
    if kind == 3:
        return raw.replace(b'"', b"'", rnd.randint(1, 4))  # single quotes
    if kind == 4:
        return raw + rnd.choice([b" ", b"\n", b" x", b"]", b",", b"}"])  # trailing text
    return b"[" + raw + b"]"  # nested one level deeper


def test_envelope_matches_strict_parser(spark):
    prepare(spark)
    rnd = random.Random(5)
    # payloads made up for the test, then damaged at random
    base = [
        quote_payload("AAA", "10.00", "2017-04-28T15:59:58Z"),
        quote_payload("BBB", 12.5, "2017-04-28T16:00:00Z"),
        b'[{"StockSymbol":"C","LastTradePrice":"1","LastTradeDateTime":"2017-04-28T15:59:58Z"},{"x":1}]',
    ]
    payloads = [rnd.choice(base) for _ in range(400)]
    payloads = [p if i < 20 else _damage(rnd, p) for i, p in enumerate(payloads)]
    rows = [(i, 0.0, p) for i, p in enumerate(payloads)]
    got = {r.seq: r.envelope_ok for r in decode_quotes(messages(spark, rows)).select("seq", "envelope_ok").collect()}
    wrong = [(payloads[i], got[i]) for i in range(len(payloads)) if got[i] != _strict_envelope_ok(payloads[i])]
    assert not wrong, wrong[:5]
