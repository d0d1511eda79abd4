"""As-of sampling of prints once per second, against a brute-force check."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import at, ticks
from tickwise.operators.sampling import sample_ticks
from tickwise.session import prepare

# Prints made up for the test: (tick_id, symbol, seconds after the start, price).
ROWS = [
    (1, "AAA", 0.0, 10.0),
    (2, "AAA", 1.0, 11.0),
    (3, "BBB", 2.0, 100.0),
    (4, "AAA", 4.999, 12.0),
    (5, "AAA", 5.0, 12.0),
    (6, "BBB", 16.0, 101.5),
    (7, "BBB", 16.0, 101.0),  # same time as print 6: the larger id wins
]


def _brute(rows, start, end):
    out = {}
    for t in range(start, end + 1):
        for sym in {r[1] for r in rows}:
            cands = [r for r in rows if r[1] == sym and r[2] <= t]
            if cands:
                out[(sym, t)] = max(cands, key=lambda r: (r[2], r[0]))[0]
    return out


def test_matches_brute_force(spark):
    prepare(spark)
    df = ticks(spark, ROWS)
    got = sample_ticks(df, F.lit(at(0)), F.lit(at(20)))
    base = int(at(0).timestamp())
    result = {(r.symbol, int(r.sample_ts.replace(tzinfo=dt.timezone.utc).timestamp()) - base): r.tick_id
              for r in got.collect()}
    assert result == _brute(ROWS, 0, 20)


def test_replaced_print_never_emitted(spark):
    prepare(spark)
    got = sample_ticks(ticks(spark, ROWS), F.lit(at(0)), F.lit(at(6)))
    seqs = sorted((r.symbol, r.tick_id) for r in got.collect())
    assert ("AAA", 4) not in seqs
    assert len(seqs) == 12
