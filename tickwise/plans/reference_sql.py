"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the tables registered as views under
their own names; the test suite runs it in DuckDB and compares the rows with
the Spark job of the same name. The shared common table expressions restate
the decoding, validation and watchlist rules independently of the Spark code.
"""

# Quote messages decoded: one row per seq, with envelope check and typed fields.
QUOTE_DECODE_CTES = r"""
qm AS (SELECT DISTINCT seq, arrival_ts, value FROM quote_messages),
qt AS (SELECT *, try(decode(value)) AS t FROM qm),
qj AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t::JSON END AS j FROM qt),
qe AS (
  SELECT *, coalesce(json_type(j) = 'ARRAY' AND json_array_length(j) > 0
         AND list_bool_and(list_transform(json_extract(j, '$[*]'), lambda e: json_type(e) = 'OBJECT')), false) AS envelope_ok
  FROM qj),
qf AS (
  SELECT seq, arrival_ts, value, envelope_ok,
    CASE WHEN envelope_ok AND json_type(j, '$[0].StockSymbol') = 'VARCHAR'
         THEN json_extract_string(j, '$[0].StockSymbol') END AS symbol,
    CASE WHEN NOT envelope_ok THEN NULL
         WHEN json_type(j, '$[0].LastTradePrice') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
           THEN CASE WHEN isfinite(json_extract(j, '$[0].LastTradePrice')::DOUBLE)
                     THEN json_extract(j, '$[0].LastTradePrice')::DOUBLE END
         WHEN json_type(j, '$[0].LastTradePrice') = 'VARCHAR'
              AND regexp_full_match(trim(json_extract_string(j, '$[0].LastTradePrice')),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN try_cast(trim(json_extract_string(j, '$[0].LastTradePrice')) AS DOUBLE) END AS price,
    CASE WHEN envelope_ok AND json_type(j, '$[0].LastTradeDateTime') = 'VARCHAR'
         THEN json_extract_string(j, '$[0].LastTradeDateTime') END AS last_trade_time
  FROM qe),
dq AS (
  SELECT *,
    CASE WHEN regexp_full_match(last_trade_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z')
         THEN timezone('UTC', try_strptime(last_trade_time, '%Y-%m-%dT%H:%M:%SZ')) END AS trade_time
  FROM qf),
tagged_t AS (
  SELECT *, CASE WHEN NOT envelope_ok THEN 'bad_envelope' WHEN price IS NULL THEN 'bad_price'
                 WHEN trade_time IS NULL THEN 'bad_time'
                 WHEN symbol IS NULL OR symbol = '' THEN 'bad_symbol' END AS reason
  FROM dq),
tagged_f AS (
  SELECT *, CASE WHEN NOT envelope_ok THEN 'bad_envelope' WHEN price IS NULL THEN 'bad_price'
                 WHEN symbol IS NULL OR symbol = '' THEN 'bad_symbol' END AS reason
  FROM dq),
vq_t AS (SELECT * FROM tagged_t WHERE reason IS NULL),
vq_f AS (SELECT * FROM tagged_f WHERE reason IS NULL)
"""

# Watch commands reduced to intervals under the set semantics of watchlists.
WATCH_CTES = r"""
wc AS (SELECT DISTINCT seq, ts, viewer_id, action, symbol FROM watch_commands),
wv AS (SELECT * FROM wc WHERE action IN ('add', 'remove') AND symbol IS NOT NULL AND symbol <> ''),
wj AS (SELECT *, coalesce(lag(action) OVER (PARTITION BY viewer_id, symbol ORDER BY seq), 'remove') AS prev FROM wv),
we AS (SELECT * FROM wj WHERE action <> prev),
wi AS (
  SELECT viewer_id, symbol, seq AS add_seq, ts AS added_at, action,
         lead(seq) OVER (PARTITION BY viewer_id, symbol ORDER BY seq) AS remove_seq,
         lead(ts) OVER (PARTITION BY viewer_id, symbol ORDER BY seq) AS removed_at
  FROM we),
iv AS (SELECT viewer_id, symbol, add_seq, added_at, remove_seq, removed_at FROM wi WHERE action = 'add')
"""

# Chart points from the chart channel, one per seq.
POINT_CTES = r"""
fm AS (SELECT DISTINCT seq, published_ts, channel, value FROM summary_feed WHERE channel = 'price-averages'),
ft AS (SELECT *, try(decode(value)) AS t FROM fm),
fj AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM ft),
ff AS (
  SELECT seq, published_ts, value, j IS NOT NULL AS json_ok,
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
    CASE WHEN json_type(j, '$.last_sample_time') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.last_sample_time'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN timezone('UTC', try_strptime(json_extract_string(j, '$.last_sample_time'), '%Y-%m-%dT%H:%M:%SZ')) END AS x,
    CASE WHEN json_type(j, '$.average') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
           THEN CASE WHEN isfinite(json_extract(j, '$.average')::DOUBLE) THEN json_extract(j, '$.average')::DOUBLE END
         WHEN json_type(j, '$.average') = 'VARCHAR'
              AND regexp_full_match(trim(json_extract_string(j, '$.average')),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN try_cast(trim(json_extract_string(j, '$.average')) AS DOUBLE) END AS y
  FROM fj),
fr AS (
  SELECT *, CASE WHEN NOT json_ok THEN 'bad_json' WHEN symbol IS NULL OR symbol = '' THEN 'bad_symbol'
                 WHEN x IS NULL THEN 'bad_sample_time' WHEN y IS NULL THEN 'bad_average' END AS reason
  FROM ff),
pts AS (SELECT seq, published_ts, symbol, x, y FROM fr WHERE reason IS NULL)
"""

# Trades: incoming from valid quotes, existing from the trade table, merged.
TRADE_CTES = r"""
incoming AS (
  SELECT symbol AS stock_symbol, trade_time, price::FLOAT AS trade_price, seq,
         (trade_time AT TIME ZONE 'UTC')::DATE AS trade_date
  FROM vq_t),
existing AS (SELECT DISTINCT stock_symbol, trade_time, trade_price, seq, trade_date FROM trade_history),
all_writes AS (SELECT * FROM existing UNION ALL SELECT * FROM incoming),
merged AS (
  SELECT stock_symbol, trade_time, arg_max(trade_price, seq) AS trade_price, max(seq) AS seq,
         arg_max(trade_date, seq) AS trade_date
  FROM all_writes GROUP BY stock_symbol, trade_time)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


DECODED_QUOTES_SQL = _with(QUOTE_DECODE_CTES) + """
SELECT seq, arrival_ts, envelope_ok, symbol, price, last_trade_time, trade_time FROM dq
"""

VALID_QUOTES_SQL = _with(QUOTE_DECODE_CTES) + """
SELECT seq, arrival_ts, symbol, price, last_trade_time, trade_time FROM vq_t
"""

QUOTE_REJECTS_SQL = _with(QUOTE_DECODE_CTES) + """
SELECT seq, arrival_ts, reason, value FROM tagged_t WHERE reason IS NOT NULL
"""


def _window_summary_sql(seconds: int, extras: bool, symbol_key: bool = True) -> str:
    ws = f"to_timestamp(floor(epoch_us(arrival_ts) / {seconds * 1_000_000}) * {seconds})"
    return _with(QUOTE_DECODE_CTES) + f"""
, w AS (SELECT *, {ws} AS window_start FROM vq_f)
SELECT window_start, window_start + INTERVAL {seconds} SECOND AS window_end,
       {'symbol' if symbol_key else 'arg_min(symbol, seq) AS symbol'}, count(*) AS n_records,
       sum(price) / count(*) AS average,
       min(price) AS min_price, max(price) AS max_price,
       arg_min(last_trade_time, seq) AS last_trade_time,
       strftime(timezone('UTC', window_start + INTERVAL {seconds} SECOND), '%Y-%m-%dT%H:%M:%SZ') AS last_sample_time,
       make_timestamp((epoch_us(window_start) + (sum(epoch_us(arrival_ts) - epoch_us(window_start)) // count(*)))::BIGINT) AS mean_time
FROM w GROUP BY window_start{', symbol' if symbol_key else ''}
"""


SUMMARY_RANGE_AND_TIME_SQL = "SELECT window_start, window_end, symbol, n_records, min_price, max_price, " \
    "timezone('UTC', mean_time) AS mean_time FROM (" + _window_summary_sql(5, True) + ")"

SUMMARY_BY_SYMBOL_MINUTE_SQL = "SELECT window_start, window_end, symbol, n_records, average, min_price, " \
    "max_price, last_trade_time FROM (" + _window_summary_sql(60, True) + ")"

SUMMARY_FIVE_SECOND_SQL = "SELECT window_start, window_end, symbol, n_records, average, last_trade_time, " \
    "last_sample_time FROM (" + _window_summary_sql(5, False) + ")"

SUMMARY_WHOLE_FEED_SQL = "SELECT window_start, window_end, symbol, n_records, average, last_trade_time, " \
    "last_sample_time FROM (" + _window_summary_sql(5, False, symbol_key=False) + ")"

REJECT_REASON_COUNTS_SQL = _with(QUOTE_DECODE_CTES) + """
, h AS (SELECT date_trunc('hour', arrival_ts) AS hour, reason FROM tagged_t)
SELECT hour, reason, count(*) AS n_rejects,
       count(*) / any_value(n_hour) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY hour) AS n_hour FROM h)
WHERE reason IS NOT NULL GROUP BY hour, reason
"""

REDELIVERED_MESSAGES_SQL = """
SELECT seq, min(arrival_ts) AS arrival_ts, count(*) AS copies FROM quote_messages GROUP BY seq HAVING count(*) > 1
"""

LATE_QUOTES_SQL = """
WITH m AS (SELECT DISTINCT seq, arrival_ts FROM quote_messages),
k AS (SELECT *, max(arrival_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark FROM m)
SELECT seq, arrival_ts, high_mark, (epoch_us(high_mark) - epoch_us(arrival_ts)) / 1e6 AS lag_seconds
FROM k WHERE high_mark IS NOT NULL AND (epoch_us(high_mark) - epoch_us(arrival_ts)) / 1e6 > 60
"""

FEED_GAPS_SQL = _with(QUOTE_DECODE_CTES) + """
, g AS (SELECT symbol, lag(arrival_ts) OVER (PARTITION BY symbol ORDER BY arrival_ts, seq) AS gap_start,
               arrival_ts AS gap_end FROM vq_f)
SELECT symbol, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 60
"""

QUOTE_REPEAT_RATE_SQL = _with(QUOTE_DECODE_CTES) + """
SELECT symbol, count(*) AS n_messages, count(DISTINCT trade_time) AS n_trades,
       1 - count(DISTINCT trade_time) / count(*) AS repeat_share
FROM vq_t GROUP BY symbol
"""

QUOTE_STALENESS_SQL = _with(QUOTE_DECODE_CTES) + """
, l AS (SELECT symbol, date_trunc('hour', arrival_ts) AS hour,
               (epoch_us(arrival_ts) - epoch_us(trade_time)) / 1e6 AS lag FROM vq_t)
SELECT symbol, hour, count(*) AS n_messages, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS avg_lag
FROM l GROUP BY symbol, hour
"""

TOP_QUOTED_SYMBOLS_SQL = _with(QUOTE_DECODE_CTES) + """
, c AS (SELECT symbol, count(*) AS n_messages FROM vq_f GROUP BY symbol)
SELECT row_number() OVER (ORDER BY n_messages DESC, symbol) AS rank, symbol, n_messages,
       n_messages / sum(n_messages) OVER () AS share
FROM c ORDER BY rank LIMIT 20
"""

SILENT_SYMBOLS_SQL = _with(QUOTE_DECODE_CTES) + """
SELECT symbol, company FROM symbols WHERE tracked AND symbol NOT IN (SELECT symbol FROM vq_f)
"""

UNTRACKED_SYMBOL_QUOTES_SQL = _with(QUOTE_DECODE_CTES) + """
, c AS (SELECT symbol, count(*) AS n_messages, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
        FROM vq_f GROUP BY symbol)
SELECT c.symbol, CASE WHEN s.symbol IS NOT NULL THEN 'untracked' ELSE 'unknown' END AS status,
       n_messages, first_arrival, last_arrival
FROM c LEFT JOIN symbols s ON s.symbol = c.symbol
WHERE s.tracked IS NULL OR NOT s.tracked
"""

WATCH_INTERVALS_SQL = _with(WATCH_CTES) + "SELECT * FROM iv"

OPEN_WATCHLISTS_SQL = _with(WATCH_CTES) + """
SELECT viewer_id, count(*) AS n_symbols, list_sort(list(symbol)) AS symbols
FROM iv WHERE removed_at IS NULL GROUP BY viewer_id
"""

WATCHERS_PER_SYMBOL_SQL = _with(WATCH_CTES) + """
SELECT symbol, count(DISTINCT viewer_id) AS n_viewers FROM iv WHERE removed_at IS NULL GROUP BY symbol
"""

TOP_WATCHED_SYMBOLS_SQL = "SELECT row_number() OVER (ORDER BY n_viewers DESC, symbol) AS rank, symbol, " \
    "n_viewers FROM (" + WATCHERS_PER_SYMBOL_SQL + ") ORDER BY rank LIMIT 10"

WATCH_COMMAND_REJECTS_SQL = _with(WATCH_CTES) + """
SELECT seq, viewer_id, ts,
       CASE WHEN action IS NULL OR action NOT IN ('add', 'remove') THEN 'bad_action'
            WHEN symbol IS NULL OR symbol = '' THEN 'bad_symbol' ELSE 'no_change' END AS reason
FROM wc WHERE seq NOT IN (SELECT seq FROM we)
"""

WATCH_CHURN_SQL = _with(WATCH_CTES) + """
SELECT symbol, date_trunc('hour', ts) AS hour, count(*) FILTER (WHERE action = 'add') AS n_adds,
       count(*) FILTER (WHERE action = 'remove') AS n_removes
FROM we GROUP BY symbol, date_trunc('hour', ts)
"""

VIEWER_ACTIVITY_SQL = _with(WATCH_CTES) + """
, c AS (SELECT viewer_id, count(*) AS n_commands, min(ts) AS first_ts, max(ts) AS last_ts FROM wc GROUP BY viewer_id),
e AS (SELECT viewer_id, count(*) AS n_effective FROM we GROUP BY viewer_id),
i AS (SELECT viewer_id, count(*) AS n_intervals, count(*) FILTER (WHERE removed_at IS NULL) AS n_open
      FROM iv GROUP BY viewer_id)
SELECT c.viewer_id, n_commands, coalesce(n_effective, 0) AS n_effective, coalesce(n_intervals, 0) AS n_intervals,
       coalesce(n_open, 0) AS n_open, first_ts, last_ts
FROM c LEFT JOIN e USING (viewer_id) LEFT JOIN i USING (viewer_id)
"""

SUMMARY_POINTS_SQL = _with(POINT_CTES) + """
SELECT seq, symbol, x, y, strftime(x AT TIME ZONE 'UTC', '%H:%M:%S') AS label FROM pts
"""

SUMMARY_FEED_REJECTS_SQL = _with(POINT_CTES) + """
SELECT seq, published_ts, reason, value FROM fr WHERE reason IS NOT NULL
"""

LAST_POINTS_PER_SYMBOL_SQL = _with(POINT_CTES) + """
SELECT seq, symbol, x, y, recency FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY x DESC, seq DESC) AS recency FROM pts)
WHERE recency <= 100
"""

SUMMARY_CONFLICTS_SQL = _with(POINT_CTES) + """
SELECT symbol, x, count(*) AS n_messages, count(DISTINCT y) AS n_values, min(y) AS min_y, max(y) AS max_y
FROM pts GROUP BY symbol, x HAVING count(DISTINCT y) >= 2
"""

SUMMARY_PUBLISH_DELAY_SQL = _with(POINT_CTES) + """
, d AS (SELECT date_trunc('hour', x) AS hour, (epoch_us(published_ts) - epoch_us(x)) / 1e6 AS delay FROM pts)
SELECT hour, count(*) AS n_points, avg(delay) AS avg_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 5) AS n_late
FROM d GROUP BY hour
"""

CHANNEL_TRAFFIC_SQL = """
WITH m AS (SELECT DISTINCT seq, channel, published_ts, value FROM summary_feed)
SELECT channel, date_trunc('minute', published_ts) AS minute, count(*) AS n_messages,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM m GROUP BY channel, date_trunc('minute', published_ts)
"""

ROUTE_POINTS_SQL = _with(WATCH_CTES, POINT_CTES) + """
SELECT iv.viewer_id, iv.symbol, iv.add_seq, iv.added_at, iv.removed_at, pts.seq, pts.x, pts.y
FROM iv JOIN pts ON pts.symbol = iv.symbol AND iv.added_at <= pts.x
                 AND (iv.removed_at IS NULL OR pts.x < iv.removed_at)
"""

TRADE_HISTORY_COMPACTION_SQL = """
SELECT stock_symbol, trade_time, arg_max(trade_price, seq) AS trade_price, max(seq) AS seq,
       arg_max(trade_date, seq) AS trade_date
FROM trade_history GROUP BY stock_symbol, trade_time
"""

TRADE_TABLE_BACKFILL_SQL = _with(QUOTE_DECODE_CTES, TRADE_CTES) + "SELECT * FROM merged"

OVERWRITTEN_TRADES_SQL = _with(QUOTE_DECODE_CTES, TRADE_CTES) + """
, o AS (SELECT stock_symbol, trade_time, arg_max(trade_price, seq) AS old_price, max(seq) AS old_seq
        FROM existing GROUP BY ALL),
n AS (SELECT stock_symbol, trade_time, arg_max(trade_price, seq) AS new_price, max(seq) AS new_seq
      FROM incoming GROUP BY ALL)
SELECT stock_symbol, trade_time, old_price, new_price, old_seq, new_seq
FROM o JOIN n USING (stock_symbol, trade_time)
WHERE old_price IS DISTINCT FROM new_price
"""

TRADE_PRICE_CORRECTIONS_SQL = _with(QUOTE_DECODE_CTES, TRADE_CTES) + """
, d AS (SELECT DISTINCT stock_symbol, trade_time, trade_price, seq FROM all_writes)
SELECT stock_symbol, trade_time, count(*) AS n_writes, count(DISTINCT trade_price) AS n_prices,
       arg_max(trade_price, seq) AS final_price
FROM d GROUP BY stock_symbol, trade_time HAVING count(DISTINCT trade_price) >= 2
"""

LATEST_PRICE_BOARD_SQL = _with(QUOTE_DECODE_CTES, TRADE_CTES) + """
SELECT stock_symbol, max(trade_time) AS trade_time, arg_max(trade_price, trade_time) AS trade_price,
       arg_max(seq, trade_time) AS seq
FROM merged GROUP BY stock_symbol
"""

TRADE_DAILY_RANGE_SQL = _with(QUOTE_DECODE_CTES, TRADE_CTES) + """
SELECT stock_symbol, trade_date, count(*) AS n_trades, arg_min(trade_price, trade_time) AS first_price,
       arg_max(trade_price, trade_time) AS last_price, min(trade_price) AS low, max(trade_price) AS high
FROM merged WHERE NOT isnan(trade_price) GROUP BY stock_symbol, trade_date
"""

TRADE_PARTITION_STATS_SQL = _with(QUOTE_DECODE_CTES, TRADE_CTES) + """
SELECT trade_date, count(*) AS n_rows, count(DISTINCT stock_symbol) AS n_symbols,
       min(trade_time) AS first_time, max(trade_time) AS last_time
FROM merged GROUP BY trade_date
"""

TICK_PRICE_BOARD_SQL = """
WITH t AS (SELECT DISTINCT * FROM exchange_ticks WHERE price IS NOT NULL)
SELECT symbol, arg_max(tick_ts, (tick_ts, tick_id)) AS tick_ts, arg_max(tick_id, (tick_ts, tick_id)) AS tick_id,
       arg_max(price, (tick_ts, tick_id)) AS price
FROM t GROUP BY symbol
"""

TICK_QUALITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM exchange_ticks),
m AS (SELECT *, max(tick_ts) OVER (PARTITION BY symbol ORDER BY tick_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark FROM t)
SELECT symbol, count(*) AS n_ticks, count(*) FILTER (WHERE price IS NULL) AS n_null_price,
       count(*) FILTER (WHERE price = 0) AS n_zero_price,
       count(*) FILTER (WHERE tick_ts < high_mark) AS n_out_of_order
FROM m GROUP BY symbol
"""

# Sampling each tracked symbol's current print once per second (an as-of join).
QUOTE_INGEST_SAMPLES_SQL = """
WITH t AS (SELECT DISTINCT k.* FROM exchange_ticks k JOIN symbols s ON s.symbol = k.symbol AND s.tracked
           WHERE k.price IS NOT NULL),
span AS (SELECT ceil(epoch_us(min(tick_ts)) / 1e6)::BIGINT AS lo, floor(epoch_us(max(tick_ts)) / 1e6)::BIGINT AS hi FROM t),
instants AS (SELECT to_timestamp(s) AS sample_ts FROM span, range(lo, hi + 1) r(s)),
grid AS (SELECT sym.symbol, i.sample_ts FROM (SELECT DISTINCT symbol FROM t) sym, instants i),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, tick_ts ORDER BY tick_id DESC) AS rk FROM t)
SELECT g.symbol, g.sample_ts, r.tick_id, r.price,
       strftime(date_trunc('second', r.tick_ts) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS last_trade_time
FROM grid g ASOF JOIN (SELECT * FROM ranked WHERE rk = 1) r ON g.symbol = r.symbol AND r.tick_ts <= g.sample_ts
"""

VIEWER_CHART_FEED_SQL = _with(WATCH_CTES, POINT_CTES) + """
, o AS (SELECT * FROM iv WHERE removed_at IS NULL),
j AS (SELECT o.add_seq, p.seq, p.x, p.y,
             row_number() OVER (PARTITION BY o.add_seq ORDER BY p.x DESC, p.seq DESC) AS rk
      FROM o JOIN pts p ON p.symbol = o.symbol AND p.x >= o.added_at),
s AS (SELECT add_seq, list({'x': x, 'y': y} ORDER BY x, seq) AS vals FROM j WHERE rk <= 100 GROUP BY add_seq)
SELECT o.viewer_id, o.symbol, o.added_at, coalesce(s.vals, []) AS "values"
FROM o LEFT JOIN s USING (add_seq)
"""

INTERVAL_SERIES_SQL = _with(WATCH_CTES, POINT_CTES) + """
, r AS (SELECT iv.add_seq, pts.seq, pts.x, pts.y FROM iv JOIN pts ON pts.symbol = iv.symbol
          AND iv.added_at <= pts.x AND (iv.removed_at IS NULL OR pts.x < iv.removed_at)),
s AS (SELECT add_seq, list({'x': x, 'y': y} ORDER BY x, seq) AS vals FROM r GROUP BY add_seq)
SELECT viewer_id, symbol, add_seq, added_at, removed_at, len(coalesce(s.vals, [])) AS n_points,
       coalesce(s.vals, []) AS "values"
FROM iv LEFT JOIN s USING (add_seq)
"""

SYMBOL_DAY_SERIES_SQL = _with(POINT_CTES) + """
SELECT symbol, (x AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_points,
       list({'x': x, 'y': y} ORDER BY x, seq) AS "values"
FROM pts GROUP BY symbol, (x AT TIME ZONE 'UTC')::DATE
"""

TRADE_PERSIST_SQL = _with(QUOTE_DECODE_CTES, TRADE_CTES) + """
SELECT stock_symbol, trade_time, arg_max(trade_price, seq) AS trade_price, max(seq) AS seq,
       arg_max(trade_date, seq) AS trade_date
FROM incoming GROUP BY stock_symbol, trade_time
"""

QUOTE_QUARANTINE_SQL = _with(QUOTE_DECODE_CTES) + """
SELECT seq, arrival_ts, reason,
       CASE WHEN reason IS NULL THEN symbol END AS symbol,
       CASE WHEN reason IS NULL THEN price END AS price,
       CASE WHEN reason IS NULL THEN trade_time END AS trade_time
FROM tagged_t
"""

STREAM_DEDUP_MESSAGES_SQL = "SELECT DISTINCT seq, arrival_ts, value FROM quote_messages"

SUMMARY_RELAY_SQL = """
SELECT DISTINCT seq, published_ts, 'chart-updates' AS channel, value FROM summary_feed WHERE channel = 'price-averages'
"""

STREAM_REJECT_COUNTS_SQL = _with(QUOTE_DECODE_CTES) + """
SELECT date_trunc('minute', arrival_ts) AS window_start, date_trunc('minute', arrival_ts) + INTERVAL 1 MINUTE AS window_end,
       reason, count(*) AS n_rejects
FROM tagged_t WHERE reason IS NOT NULL GROUP BY ALL
"""

STREAM_PRICE_BOARD_SQL = _with(QUOTE_DECODE_CTES) + """
SELECT symbol, arg_max(trade_time, (trade_time, seq)) AS trade_time, arg_max(price, (trade_time, seq)) AS price,
       arg_max(seq, (trade_time, seq)) AS seq
FROM vq_t GROUP BY symbol
"""

SUMMARY_AUDIT_SQL = _with(QUOTE_DECODE_CTES, POINT_CTES) + """
, w AS (SELECT *, to_timestamp(floor(epoch_us(arrival_ts) / 5000000) * 5) AS window_start FROM vq_f),
s AS (SELECT symbol, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS n_records,
             sum(price) / count(*) AS average FROM w GROUP BY symbol, window_start)
SELECT pts.seq, pts.symbol, pts.x, pts.y AS feed_average, s.average AS recomputed_average, s.n_records,
       pts.y - s.average AS diff
FROM pts JOIN s ON s.symbol = pts.symbol AND s.window_end = pts.x
"""

DAILY_PRICE_CHANGE_SQL = """
SELECT *, CASE WHEN previous_close <> 0
               THEN 100 * (close::DOUBLE - previous_close::DOUBLE) / previous_close::DOUBLE END AS change_percent
FROM (SELECT stock_symbol, trade_date, last_price AS close,
             lag(trade_date) OVER d AS previous_date, lag(last_price) OVER d AS previous_close
      FROM (""" + TRADE_DAILY_RANGE_SQL + """) WINDOW d AS (PARTITION BY stock_symbol ORDER BY trade_date))
WHERE previous_date IS NOT NULL
"""

TRADE_TABLE_BY_NAME_SQL = """
SELECT m.stock_symbol, m.trade_time, m.trade_price, m.seq, m.trade_date, b.trade_price AS price_before
FROM (""" + TRADE_TABLE_BACKFILL_SQL + ") m LEFT JOIN (" + TRADE_HISTORY_COMPACTION_SQL + """) b
  ON m.stock_symbol = b.stock_symbol AND m.trade_time = b.trade_time
"""

SUMMARY_LATE_DROPS_SQL = _with(QUOTE_DECODE_CTES) + """
, marks AS (
  SELECT seq, max(arrival_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark FROM qm),
w AS (
  SELECT symbol, high_mark, to_timestamp(floor(epoch_us(arrival_ts) / 5000000) * 5) AS window_start
  FROM vq_f JOIN marks USING (seq))
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, symbol, count(*) AS n_records,
       count(*) FILTER (window_start + INTERVAL 5 SECOND <= high_mark - INTERVAL 10 SECOND) AS n_dropped
FROM w GROUP BY window_start, symbol
"""

QUOTE_INGEST_ROUNDTRIP_SQL = """
SELECT tick_id, min(symbol) AS symbol, min(price) AS price,
       timezone('UTC', strptime(min(last_trade_time), '%Y-%m-%dT%H:%M:%SZ')) AS trade_time,
       count(*) AS n_messages, count(*) AS n_equal
FROM (""" + QUOTE_INGEST_SAMPLES_SQL + """) GROUP BY tick_id
"""

PRICE_ALERTS_SQL = """
SELECT window_start, symbol, average, low, high
FROM (SELECT *, min(average) OVER recent AS low, max(average) OVER recent AS high
      FROM (""" + SUMMARY_FIVE_SECOND_SQL + """) WHERE average > 0
      WINDOW recent AS (PARTITION BY symbol ORDER BY epoch(window_start) RANGE BETWEEN 300 PRECEDING AND 1 PRECEDING))
WHERE average >= 1.02 * low OR average <= 0.98 * high
"""

REPUBLISHED_SUMMARIES_SQL = _with(POINT_CTES) + """
, m AS (SELECT seq, published_ts, value, symbol, x FROM fr WHERE reason IS NULL)
SELECT m.seq, f.seq AS first_seq, m.symbol, m.x, (epoch_us(m.published_ts) - epoch_us(f.published_ts)) / 1000000.0 AS delay_seconds
FROM m JOIN m f ON f.value = m.value AND f.seq < m.seq
WHERE NOT EXISTS (SELECT 1 FROM m e WHERE e.value = m.value AND e.seq < f.seq)
"""

SYMBOL_CORRELATIONS_SQL = _with(QUOTE_DECODE_CTES, TRADE_CTES) + """
, closes AS (
  SELECT stock_symbol AS symbol, epoch_us(trade_time) // 60000000 AS minute, arg_max(trade_price, trade_time)::DOUBLE AS close
  FROM merged WHERE trade_price > 0 AND isfinite(trade_price) GROUP BY ALL),
returns AS (
  SELECT c.symbol, c.minute, ln(c.close / p.close) AS r FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.minute = c.minute - 1),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_minutes,
         CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS c
  FROM returns a JOIN returns b ON a.minute = b.minute AND a.symbol < b.symbol GROUP BY ALL)
SELECT symbol_a, symbol_b, n_minutes, CASE WHEN abs(c) < 0.000001 THEN 0 ELSE c END AS correlation
FROM pairs WHERE n_minutes >= 3
"""

WATCHLIST_GAINS_SQL = _with(QUOTE_DECODE_CTES, TRADE_CTES, WATCH_CTES) + """
, t AS (SELECT stock_symbol, trade_time, trade_price FROM merged WHERE NOT isnan(trade_price)),
latest AS (SELECT stock_symbol, arg_max(trade_price, trade_time) AS price_now, max(trade_time) AS time_now FROM t GROUP BY stock_symbol)
SELECT iv.viewer_id, iv.symbol, iv.added_at, t.trade_price AS price_then, t.trade_time AS time_then, price_now, time_now,
       CASE WHEN t.trade_price <> 0 THEN 100 * (price_now::DOUBLE - t.trade_price::DOUBLE) / t.trade_price::DOUBLE END AS change_percent
FROM iv ASOF LEFT JOIN t ON t.stock_symbol = iv.symbol AND t.trade_time <= iv.added_at
LEFT JOIN latest ON latest.stock_symbol = iv.symbol
WHERE iv.removed_at IS NULL
"""
