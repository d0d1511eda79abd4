"""Watch intervals, routing and bounded chart series on hand-made clicks."""

from tests.helpers import at, commands
from tickwise.operators.watchlists import command_outcomes, watch_intervals
from tickwise.session import prepare

# Clicks made up for the test: (seq, seconds, viewer, action, symbol).
CLICKS = [
    (1, 0, 1, "add", "AAA"),
    (2, 0, 2, "add", "AAA"),
    (3, 1, 2, "remove", "BBB"),
    (4, 6, 1, "add", "BBB"),
    (5, 6, 2, "remove", "AAA"),
    (6, 7, 1, "add", "AAA"),
    (7, 8, 2, "add", "AAA"),
    (8, 9, 3, None, "AAA"),
    (9, 9, 3, "add", ""),
]


def _points(spark, rows):
    return spark.createDataFrame([(s, sym, at(x), y) for s, sym, x, y in rows], "seq long, symbol string, x timestamp, y double")


# The per-symbol summaries as chart points: (seq, symbol, x seconds, y).
POINTS = [(11, "AAA", 5, 11.0), (12, "BBB", 5, 100.0), (13, "AAA", 10, 12.0), (14, "BBB", 20, 101.5)]


def test_intervals(spark):
    prepare(spark)
    ivs = watch_intervals(commands(spark, CLICKS)).collect()
    assert sorted((r.viewer_id, r.symbol, r.add_seq, r.remove_seq) for r in ivs) == [
        (1, "AAA", 1, None), (1, "BBB", 4, None), (2, "AAA", 2, 5), (2, "AAA", 7, None)]


def test_rejects_and_effective_cover_commands(spark):
    prepare(spark)
    out = {r.seq: r.reason for r in command_outcomes(commands(spark, CLICKS + [CLICKS[0]])).collect()}
    assert out == {1: None, 2: None, 3: "no_change", 4: None, 5: None, 6: "no_change", 7: None,
                   8: "bad_action", 9: "bad_symbol"}


def _busy_symbol(spark):
    """Made-up points and clicks: two points a second, and intervals that begin and end on, between and outside them."""
    pts = _points(spark, [(i, "AAA", i // 2, float(-i)) for i in range(40)] + [(99, "BBB", 3, 1.0)])
    clicks = [(2 * v + late, at_second, v, "remove" if late else "add", "AAA")
              for v in range(1, 12) for late, at_second in enumerate((v - 3, v * v - 3)) if not late or v % 3]
    return pts, watch_intervals(commands(spark, [*clicks, (90, 0, 1, "add", "CCC")]))


def _pairs(pts, ivs):
    return sorted((i.add_seq, p.x, p.seq, p.y) for i in ivs.collect() for p in pts.collect()
                  if p.symbol == i.symbol and i.added_at <= p.x and (i.removed_at is None or p.x < i.removed_at))
