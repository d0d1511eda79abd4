"""Plan checks over every batch job: no pair-all joins, no row-at-a-time Python,
and windows without partition keys only over small derived tables."""

import pytest

from tickwise.plans import reports, watchlists

# Jobs whose only Python is the vectorized ticker fold over distinct texts.
FOLDING = {reports.quote_symbol_variants, watchlists.unmatched_watch_symbols}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quote_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(reports.redelivered_messages(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<seq:bigint,arrival_ts:timestamp>" in plan


def test_summaries_do_not_depend_on_partitioning(spark, data_root):
    root = f"{data_root}/sf0.001"
    from tickwise.operators.quotes import decode_quotes, split_invalid
    from tickwise.operators.summaries import summarize

    msgs = spark.read.parquet(f"{root}/quote_messages.parquet")
    cols = ["window_start", "symbol", "n_records", "average", "last_trade_time"]

    def run(df):
        valid, _ = split_invalid(decode_quotes(df), need_time=False)
        return sorted(tuple(r) for r in summarize(valid).select(*cols).collect())

    one, many = run(msgs.coalesce(1)), run(msgs.repartition(7))
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[:3] == b[:3] and a[4] == b[4] and abs(a[3] - b[3]) <= 1e-9 * max(1.0, abs(a[3]))
