"""Live jobs: their final results equal the batch jobs, and restarts resume."""

import pytest
from pyspark.sql import functions as F

from tests.compare import _norm
from tests.helpers import SUMMARY_ROWS, quote_payload
from tickwise.plans import quotes, trades
from tickwise.operators.quotes import decode_quotes, split_invalid
from tickwise.operators.summaries import summarize
from tickwise.schemas import MESSAGE
from tickwise.session import prepare
from tickwise.streaming import quotes as live_quotes


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_summary_stream_equals_batch(spark, small, workdir):
    live = live_quotes.quote_summary_stream(spark, small, out=workdir, ended=True)
    cols = ["window_start", "symbol", "n_records", "average", "last_trade_time", "last_sample_time"]
    assert rows(live, cols) == rows(quotes.summaries(spark, small), cols)
    assert spark.read.parquet(f"{workdir}/dropped").agg(F.sum("n_dropped")).first()[0] == 0


def test_whole_feed_stream_equals_batch(spark, small, workdir):
    live = live_quotes.quote_summary_stream_single(spark, small, out=workdir, ended=True)
    cols = ["window_start", "symbol", "n_records", "average", "last_trade_time"]
    assert rows(live, cols) == rows(quotes.summary_whole_batch(spark, small), cols)


def test_minute_summary_stream_equals_batch(spark, small, workdir):
    assert rows(live_quotes.stream_minute_summary(spark, small, out=workdir, ended=True)) == rows(
        quotes.summary_by_symbol_minute(spark, small))


def test_quarantine_stream_splits_like_batch(spark, small, workdir):
    live = live_quotes.quote_quarantine_stream(spark, small, out=workdir)
    clean = live.where(F.col("reason").isNull())
    assert rows(clean, ["seq", "symbol", "price", "trade_time"]) == rows(
        quotes.valid_quotes(spark, small), ["seq", "symbol", "price", "trade_time"])
    assert rows(live.where(F.col("reason").isNotNull()), ["seq", "reason"]) == rows(
        quotes.quote_rejects(spark, small), ["seq", "reason"])


def test_dedup_stream_keeps_one_per_seq(spark, small, workdir):
    live = live_quotes.stream_dedup_messages(spark, small, out=workdir)
    assert live.count() == live.select("seq").distinct().count() == quotes.decoded_quotes(spark, small).count()


def test_persist_stream_resolves_last_write(spark, small, workdir):
    live = live_quotes.trade_persist_stream(spark, small, out=workdir)
    from tickwise.operators.trades import latest_trades

    assert rows(live) == rows(latest_trades(trades.incoming_trades(spark, small)))


def test_reject_counts_stream(spark, small, workdir):
    live = live_quotes.stream_reject_counts(spark, small, out=workdir, ended=True)
    batch = (quotes.quote_rejects(spark, small).groupBy(F.window("arrival_ts", "1 minute").start.alias("window_start"), "reason")
             .agg(F.count(F.lit(1)).alias("n_rejects")))
    assert rows(live, ["window_start", "reason", "n_rejects"]) == rows(batch)


def test_price_board_stream(spark, small, workdir):
    live = live_quotes.stream_price_board(spark, small, out=workdir)
    latest = F.max_by(F.struct("trade_time", "price", "seq"), F.struct("trade_time", "seq"))
    batch = quotes.valid_quotes(spark, small).groupBy("symbol").agg(latest.alias("l")).select("symbol", "l.*")
    assert rows(live) == rows(batch, ["symbol", "trade_time", "price", "seq"])


def test_restart_resumes_without_loss_or_repeat(spark, workdir):
    """Three topic segments arrive one after another; the job is stopped after
    each and restarted on the same checkpoint."""
    prepare(spark)
    topic = f"{workdir}/topic"
    out = f"{workdir}/out"
    # made-up quotes: the summary example rows plus a late one for AAA
    segments = [SUMMARY_ROWS[:5], SUMMARY_ROWS[5:], [(7, 3.0, "AAA", "99.00", "2017-04-28T16:00:03Z")]]
    from tests.helpers import at

    for i, seg in enumerate(segments):
        data = [(s, at(t), bytearray(quote_payload(sym, p, tt))) for s, t, sym, p, tt in seg]
        spark.createDataFrame(data, MESSAGE).coalesce(1).write.mode("append").parquet(topic)
        live = live_quotes.quote_summary_stream(spark, topic, out=out, topic_folder=True, max_files_per_trigger=1,
                                                ended=i == len(segments) - 1)
    everything = spark.read.parquet(topic)
    valid, _ = split_invalid(decode_quotes(everything), need_time=False)
    cols = ["window_start", "symbol", "n_records", "average", "last_trade_time"]
    assert rows(live, cols) == rows(summarize(valid), cols)


def test_each_window_is_published_once(spark, workdir):
    """Made-up quotes over ten minutes in four batches: no window is written twice."""
    from tests.helpers import at

    prepare(spark)
    topic = f"{workdir}/topic"
    for i in range(4):
        data = [(s, at(float(s)), bytearray(quote_payload("AAA", "5.00", "2017-04-28T16:00:00Z"))) for s in range(i * 150, i * 150 + 150, 2)]
        spark.createDataFrame(data, MESSAGE).coalesce(1).write.mode("append").parquet(topic)
    live = live_quotes.quote_summary_stream(
        spark, topic, out=f"{workdir}/out", watermark="1 minute", topic_folder=True, max_files_per_trigger=1, ended=True)
    assert live.count() == live.select("window_start").distinct().count() == 120
    assert live.agg(F.sum("n_records")).first()[0] == 300


def test_sinks_without_windows_keep_very_late_messages(spark, workdir):
    """A first delivery that comes days late is kept, and a late copy isn't."""
    from tests.helpers import at

    prepare(spark)
    message = lambda seq, t: (seq, at(t), bytearray(b"made up, not JSON"))
    for batch in ([message(5, 400_000.0), message(6, 400_001.0)], [message(1, 1.0), message(5, 400_000.0)]):
        spark.createDataFrame(batch, MESSAGE).write.mode("append").parquet(f"{workdir}/t/quote_messages.parquet")
        once = live_quotes.stream_dedup_messages(spark, f"{workdir}/t", out=f"{workdir}/once")
        split = live_quotes.quote_quarantine_stream(spark, f"{workdir}/t", out=f"{workdir}/split")
        live_quotes.trade_persist_stream(spark, f"{workdir}/t", out=f"{workdir}/trades")
    for found in (once, split, spark.read.parquet(f"{workdir}/trades/quarantine")):
        assert sorted(r["seq"] for r in found.select("seq").collect()) == [1, 5, 6]


def test_persist_rerun_keeps_the_table(spark, small, workdir):
    first = rows(live_quotes.trade_persist_stream(spark, small, out=workdir))
    assert first and rows(live_quotes.trade_persist_stream(spark, small, out=workdir)) == first


def test_decoding_tasks_grow_with_the_topic(spark, workdir, monkeypatch):
    from tickwise.sources import topics

    cores = spark.sparkContext.defaultParallelism
    assert topics.decoding_tasks(spark, f"{workdir}/none.parque[t]") == cores
    spark.range(1000).coalesce(1).write.parquet(f"{workdir}/topic.parquet")
    assert topics.decoding_tasks(spark, f"{workdir}/topic.parque[t]") == cores
    monkeypatch.setattr(topics, "MESSAGES_PER_TASK", 10)
    assert topics.decoding_tasks(spark, f"{workdir}/topic.parque[t]") == 100


def test_stored_batches_keep_the_texts_of_rejects_only(spark, small, workdir, monkeypatch):
    texts = []

    def to_trades(valid, order):
        texts.append(valid.where("value IS NOT NULL").count())
        return stored(valid, order)

    stored = live_quotes.to_trades
    monkeypatch.setattr(live_quotes, "to_trades", to_trades)
    live_quotes.trade_persist_stream(spark, small, out=f"{workdir}/trades")
    live_quotes.quote_quarantine_stream(spark, small, out=f"{workdir}/split")
    assert texts and not any(texts)
    want = rows(quotes.quote_rejects(spark, small), ["seq", "reason", "value"])
    for job in ("trades", "split"):
        assert rows(spark.read.parquet(f"{workdir}/{job}/quarantine").distinct(), ["seq", "reason", "value"]) == want
