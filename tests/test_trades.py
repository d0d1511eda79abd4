"""Last-write-wins trade table: order-free and idempotent."""

import datetime as dt
import os

from tickwise.operators.trades import latest_trades, read_trade_table, store_trades, upsert_trades, write_trade_table
from tickwise.schemas import TRADE

U = dt.timezone.utc


def _t(h, m, s):
    return dt.datetime(2017, 4, 28, h, m, s, tzinfo=U)


D = dt.date(2017, 4, 28)
# Writes made up for the test: (symbol, trade time, price, seq).
WRITES = [
    ("AAA", _t(15, 59, 58), 10.0, 1),
    ("AAA", _t(16, 0, 1), 11.0, 2),
    ("BBB", _t(16, 0, 2), 100.0, 3),
    ("AAA", _t(16, 0, 1), 12.0, 4),
    ("AAA", _t(16, 0, 1), 12.0, 5),
    ("BBB", _t(16, 0, 15), 101.5, 6),
]
EXPECTED = {("AAA", 58): (10.0, 1), ("AAA", 1): (12.0, 5), ("BBB", 2): (100.0, 3), ("BBB", 15): (101.5, 6)}


def _df(spark, rows):
    return spark.createDataFrame([(s, t, p, q, D) for s, t, p, q in rows], TRADE)


def _as_dict(df):
    return {(r.stock_symbol, r.trade_time.second): (r.trade_price, r.seq) for r in df.collect()}


def test_either_load_order_gives_same_table(spark):
    first, second = _df(spark, WRITES[:3]), _df(spark, WRITES[3:])
    assert _as_dict(upsert_trades(first, second)) == EXPECTED
    assert _as_dict(upsert_trades(second, first)) == EXPECTED


def test_loading_twice_changes_nothing(spark):
    once = upsert_trades(_df(spark, WRITES[:3]), _df(spark, WRITES[3:]))
    assert _as_dict(upsert_trades(once, _df(spark, WRITES))) == EXPECTED
    assert _as_dict(latest_trades(once)) == EXPECTED


def test_nan_price_survives(spark):
    rows = [("CCC", _t(16, 0, 0), float("nan"), 9)]
    out = latest_trades(_df(spark, rows)).first()
    assert out.trade_price != out.trade_price


def test_written_table_reads_back_resolved(spark, workdir):
    path = f"{workdir}/trades"
    write_trade_table(_df(spark, WRITES), path)
    assert _as_dict(read_trade_table(spark, path)) == EXPECTED
    assert {p.name for p in __import__("pathlib").Path(path).iterdir() if p.is_dir()} == {"trade_date=2017-04-28"}


def test_backfill_quarantines_and_lays_out_by_date(spark, data_root, workdir):
    import pathlib

    from tickwise.plans import quotes, trades

    root = f"{data_root}/sf0.001"
    table = trades.trade_table_backfill(spark, root, out=workdir)
    quarantine = spark.read.parquet(f"{workdir}/quarantine")
    assert quarantine.count() == quotes.quote_rejects(spark, root).count()
    dates = {p.name for p in pathlib.Path(f"{workdir}/trades").iterdir() if p.is_dir()}
    assert dates == {f"trade_date={r.trade_date}" for r in table.select("trade_date").distinct().collect()}
    for part in pathlib.Path(f"{workdir}/trades").glob("trade_date=*/*.parquet"):
        keys = [(r.stock_symbol, r.trade_time) for r in spark.read.parquet(str(part)).collect()]
        assert keys == sorted(keys)
    again = latest_trades(table)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def test_named_table_reads_last_writes_after_every_run(spark):
    store_trades(_df(spark, WRITES[:3]), "named_table_test", "trades")
    assert len(_as_dict(spark.table("named_table_test.trades"))) == 3
    for _ in range(2):  # a repeated run changes nothing
        store_trades(_df(spark, WRITES[3:]), "named_table_test", "trades")
        assert _as_dict(spark.table("named_table_test.trades")) == EXPECTED


def test_a_new_process_finds_the_table_again(spark, data_root, workdir):
    """The storage job runs twice over the same folder, each time in a process of its own."""
    import subprocess
    import sys

    job = f"""
from pyspark.sql import SparkSession
from tickwise.streaming.quotes import trade_persist_stream
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", {workdir + "/warehouse"!r}).getOrCreate())
trades = trade_persist_stream(spark, {data_root + "/sf0.001"!r}, out={workdir + "/job"!r}, table="trades")
print("found", trades.count(), spark.sql("SELECT sum(hash(*)) FROM market.trades").first()[0])
"""
    runs = [subprocess.run([sys.executable, "-c", job], capture_output=True, text=True, cwd=os.getcwd()) for _ in range(2)]
    first, second = (run.stdout.strip().splitlines()[-1:] for run in runs)
    assert first == second and first[0].startswith("found ") and not first[0].startswith("found 0"), runs[1].stderr[-2000:]


def test_merge_writes_only_changed_dates(spark, workdir):
    """Made-up trades on three dates: one changes, one is touched in vain, one isn't touched."""
    from tickwise.operators.trades import merge_by_date, read_merged_trades

    trade = lambda day, price, seq: ("AAA", dt.datetime(2026, 3, day, 9, tzinfo=U), price, seq, dt.date(2026, 3, day))
    table = lambda *rows: spark.createDataFrame(list(rows), TRADE)
    report = lambda df: sorted((r["trade_date"].day, r["n_added"], r["n_replaced"]) for r in df.collect())
    files = lambda: {r["trade_date"].day: r["f"] for r in read_merged_trades(spark, workdir).selectExpr("trade_date", "input_file_name() f").collect()}
    assert read_merged_trades(spark, workdir).count() == 0
    assert report(merge_by_date(table(trade(1, 1.0, 1), trade(2, 2.0, 5), trade(3, 3.0, 1)), workdir)) == [(1, 1, 0), (2, 1, 0), (3, 1, 0)]
    before, incoming = files(), table(trade(1, 1.0, 7), trade(2, 9.0, 4), trade(4, 4.0, 8), trade(4, 5.0, 9))
    assert report(merge_by_date(incoming, workdir)) == [(1, 0, 1), (4, 1, 0)]
    after = files()
    assert [after[day] == before.get(day) for day in (1, 2, 3, 4)] == [False, True, True, False]
    assert merge_by_date(incoming, workdir).count() == 0 and files() == after
    got = {r["trade_time"].day: (r["trade_price"], r["seq"]) for r in read_merged_trades(spark, workdir).collect()}
    assert got == {1: (1.0, 7), 2: (2.0, 5), 3: (3.0, 1), 4: (5.0, 9)}


def test_merge_by_date_equals_the_backfill(spark, data_root, workdir):
    from tests.compare import spark_rows
    from tickwise.operators.trades import read_merged_trades
    from tickwise.plans import trades

    root = f"{data_root}/sf0.001"
    report = trades.trade_table_merge_by_date(spark, root, out=workdir).collect()
    merged, want = read_merged_trades(spark, f"{workdir}/trades"), trades.trade_table_backfill(spark, root)
    assert spark_rows(merged, want.columns) == spark_rows(want, want.columns)
    assert all(r["n_after"] == r["n_before"] + r["n_added"] and r["rewritten"] == (r["n_added"] + r["n_replaced"] > 0) for r in report)
    assert sum(r["n_after"] for r in report) == want.count() and {r["rewritten"] for r in report} == {True, False}
