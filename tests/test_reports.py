"""Reports without reference SQL, checked against brute-force versions."""

import math
import unicodedata

from pyspark.sql import functions as F

from tickwise.plans import common, reports, watchlists


def test_approx_viewers_within_error(spark, sf001):
    approx = {r.symbol: r.approx_viewers for r in watchlists.approx_viewers_per_symbol(spark, sf001).collect()}
    exact = {
        r.symbol: r.n
        for r in common.intervals(spark, sf001).groupBy("symbol").agg(F.count_distinct("viewer_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    errors = [abs(approx[s] - exact[s]) / exact[s] for s in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_lag_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.symbol: r for r in reports.approx_quote_lag_quantiles(spark, sf001).collect()}
    lags = reports._lags(spark, sf001).groupBy("symbol").agg(F.sort_array(F.collect_list("lag")).alias("l"))
    for row in lags.collect():
        values, q = row.l, got[row.symbol]
        assert q.n_messages == len(values)
        assert q.p50 <= q.p90 <= q.p99
        for p, v in [(0.5, q.p50), (0.9, q.p90), (0.99, q.p99)]:
            want = math.ceil(p * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and ranks[0] - 0.01 * len(values) <= want <= ranks[-1] + 0.01 * len(values)


def test_heavy_symbols_threshold(spark, sf001):
    counts = {r.symbol: r.n_messages for r in reports._quote_counts(spark, sf001).collect()}
    total = sum(counts.values())
    heavy = {r.symbol: r.approx_messages for r in reports.approx_heavy_symbols(spark, sf001).collect()}
    assert {s for s, n in counts.items() if n >= 0.01 * total} <= set(heavy)
    assert all(counts[s] >= 0.009 * total and abs(heavy[s] - counts[s]) <= 0.001 * total for s in heavy)


def _fold(text):
    return unicodedata.normalize("NFKC", text.strip()).upper()


def test_symbol_variants_fold_like_python(spark, sf001):
    known = {r.symbol for r in spark.read.parquet(f"{sf001}/symbols.parquet").collect()}
    out = reports.quote_symbol_variants(spark, sf001).collect()
    assert out
    for r in out:
        assert r.raw_symbol not in known
        folded = _fold(r.raw_symbol)
        assert r.matched == (folded if folded in known else None)


def test_unmatched_watch_symbols_fold_like_python(spark, sf001):
    known = {r.symbol for r in spark.read.parquet(f"{sf001}/symbols.parquet").collect()}
    for r in watchlists.unmatched_watch_symbols(spark, sf001).collect():
        assert r.symbol not in known and r.n_viewers >= 1
        folded = _fold(r.symbol)
        assert r.matched == (folded if folded in known else None)
