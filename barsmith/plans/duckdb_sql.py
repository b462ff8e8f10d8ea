"""Independent DuckDB statements of what the jobs return.

Each constant states in plain SQL what one job in :mod:`barsmith.plans.jobs` returns, over views
named like the landed tables (``daily_fetches``, ``intraday_fetches``, ``trades``, ``watchlist``,
``silver_prior``). The test suite runs them with DuckDB and compares the results with the Spark
jobs. They are tests of the jobs, not part of how the jobs run.

Position in the table is ``row_number() OVER ()`` over the landed view, which follows file order.
"""

from __future__ import annotations


def _missing(column: str) -> str:
    # NULL or NaN. NaN is tested through its text form: DuckDB 2.0 can drop isnan() filters it
    # pushes into a Parquet scan.
    return f"({column} IS NULL OR lower(CAST({column} AS VARCHAR)) LIKE '%nan')"


_M = {f"m_{c}": _missing(c) for c in ("open", "high", "low", "close", "volume", "daily_return")}

# Daily bronze after same-day replacement, with each row's position in the landed table.
_DAILY_BRONZE = """
raw AS (SELECT *, row_number() OVER () AS pos FROM daily_fetches),
staged AS (
  SELECT Date AS date, Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume,
         ticker, ingested_at, CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) AS snapshot_date,
         CAST(ingested_at AS TIMESTAMP) AS fetched, pos
  FROM raw),
bronze AS (
  SELECT * FROM staged
  QUALIFY fetched = max(fetched) OVER (PARTITION BY ticker, snapshot_date))
"""

# Intraday bronze: bar instants as UTC wall-clock time.
_INTRADAY_BRONZE = """
raw AS (SELECT *, row_number() OVER () AS pos FROM intraday_fetches),
staged AS (
  SELECT timezone('UTC', Datetime) AS date, Open AS open, High AS high, Low AS low, Close AS close,
         Volume AS volume, ticker, ingested_at,
         CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) AS snapshot_date,
         CAST(ingested_at AS TIMESTAMP) AS fetched, pos
  FROM raw),
bronze AS (
  SELECT * FROM staged
  QUALIFY fetched = max(fetched) OVER (PARTITION BY ticker, snapshot_date))
"""

_SILVER_FROM_BRONZE_T = """
dedup AS (
  SELECT * FROM bronze
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot_date, pos) = 1),
cleaned AS (
  SELECT date, open, high, low, close, TRY_CAST(volume AS BIGINT) AS volume, ticker, ingested_at
  FROM dedup
  WHERE date IS NOT NULL
    AND NOT {m_open} AND NOT {m_high} AND NOT {m_low} AND NOT {m_close} AND NOT {m_volume}
    AND close > 0 AND volume >= 0),
silver AS (
  SELECT date, open, high, low, close, volume, ticker, ingested_at,
         close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS daily_return
  FROM cleaned)
"""

_SILVER_FROM_BRONZE = _SILVER_FROM_BRONZE_T.format(**_M)

_ENRICHED = """
enriched AS (
  SELECT *,
    CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS ma_7,
    CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma_30,
    CASE WHEN count(close) OVER w90 = 90 THEN avg(close) OVER w90 END AS ma_90
  FROM silver
  WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         w90 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW))
"""

_MONTHLY = """
monthly AS (
  SELECT ticker, year_month, open, close, high, low, avg_volume, total_volume, avg_daily_return,
         volatility, trading_days,
         CASE WHEN open = 0 THEN CAST('inf' AS DOUBLE) ELSE (close - open) / open END AS monthly_return
  FROM (
    SELECT ticker, strftime(date, '%Y-%m') AS year_month,
           arg_min(open, date) AS open, arg_max(close, date) AS close,
           max(high) AS high, min(low) AS low, avg(volume) AS avg_volume,
           CAST(sum(volume) AS BIGINT) AS total_volume,
           avg(daily_return) AS avg_daily_return, stddev_samp(daily_return) AS volatility,
           count(date) AS trading_days
    FROM silver GROUP BY ALL)),
top AS (
  SELECT * FROM monthly
  QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY monthly_return DESC NULLS LAST, ticker) <= 3)
"""

_COLS_BRONZE = "date, open, high, low, close, volume, ticker, ingested_at, snapshot_date"
_COLS_SILVER = "date, open, high, low, close, volume, ticker, ingested_at, daily_return"
_COLS_MONTHLY = (
    "ticker, year_month, open, close, high, low, avg_volume, total_volume, avg_daily_return, "
    "volatility, trading_days, monthly_return"
)

_WATCH = "watch AS (SELECT DISTINCT ticker FROM watchlist)"


def _daily(*parts: str) -> str:
    return "WITH " + ",\n".join([_DAILY_BRONZE.strip(), *[p.strip() for p in parts]]) + "\n"


def _intraday(*parts: str) -> str:
    return "WITH " + ",\n".join([_INTRADAY_BRONZE.strip(), *[p.strip() for p in parts]]) + "\n"


INGEST_DAILY_BARS_SQL = _daily(_WATCH) + f"SELECT {_COLS_BRONZE} FROM bronze WHERE ticker IN (SELECT ticker FROM watch)"
INGEST_INTRADAY_BARS_SQL = _intraday(_WATCH) + f"SELECT {_COLS_BRONZE} FROM bronze WHERE ticker IN (SELECT ticker FROM watch)"

DEDUPE_SNAPSHOTS_SQL = _daily(
    "dedup AS (SELECT * FROM bronze QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot_date, pos) = 1)"
) + f"SELECT {_COLS_BRONZE} FROM dedup"

REJECTED_BARS_SQL = _daily(
    "dedup AS (SELECT * FROM bronze QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot_date, pos) = 1)"
) + """
SELECT {cols}, reason FROM (
  SELECT *, CASE
      WHEN date IS NULL THEN 'no_date'
      WHEN {m_open} OR {m_high} OR {m_low} OR {m_close} OR {m_volume} THEN 'missing'
      WHEN close <= 0 OR volume < 0 THEN 'invalid' END AS reason
  FROM dedup) WHERE reason IS NOT NULL
""".format(cols=_COLS_BRONZE, **_M)

SNAPSHOT_CONFLICTS_SQL = _daily() + """
SELECT ticker, date, count(DISTINCT snapshot_date) AS snapshots, min(close) AS min_close, max(close) AS max_close
FROM bronze WHERE date IS NOT NULL AND NOT {m_close}
GROUP BY ticker, date
HAVING count(DISTINCT snapshot_date) >= 2 AND min(close) <> max(close)
""".format(**_M)

MISSING_TICKERS_SQL = """
SELECT ticker, count(*) AS times_listed FROM watchlist
WHERE ticker NOT IN (SELECT DISTINCT ticker FROM daily_fetches)
GROUP BY ticker
"""

SILVER_PRICES_SQL = _daily(_SILVER_FROM_BRONZE) + f"SELECT {_COLS_SILVER} FROM silver"
SILVER_INTRADAY_PRICES_SQL = _intraday(_SILVER_FROM_BRONZE) + f"SELECT {_COLS_SILVER} FROM silver"
ENRICHED_PRICES_SQL = _daily(_SILVER_FROM_BRONZE, _ENRICHED) + f"SELECT {_COLS_SILVER}, ma_7, ma_30, ma_90 FROM enriched"
INTRADAY_ENRICHED_PRICES_SQL = (
    _intraday(_SILVER_FROM_BRONZE, _ENRICHED) + f"SELECT {_COLS_SILVER}, ma_7, ma_30, ma_90 FROM enriched"
)
MONTHLY_SUMMARY_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + f"SELECT {_COLS_MONTHLY} FROM monthly"
INTRADAY_MONTHLY_SUMMARY_SQL = _intraday(_SILVER_FROM_BRONZE, _MONTHLY) + f"SELECT {_COLS_MONTHLY} FROM monthly"
TOP_PERFORMERS_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + f"SELECT {_COLS_MONTHLY} FROM top"
INTRADAY_TOP_PERFORMERS_SQL = _intraday(_SILVER_FROM_BRONZE, _MONTHLY) + f"SELECT {_COLS_MONTHLY} FROM top"

DISTINCT_TICKERS_SQL = _daily(_SILVER_FROM_BRONZE) + "SELECT DISTINCT ticker FROM silver ORDER BY ticker"
NON_NULL_RETURNS_SQL = _daily(_SILVER_FROM_BRONZE) + "SELECT ticker, date, daily_return FROM silver WHERE daily_return IS NOT NULL"
PRICE_TREND_SQL = _daily(_SILVER_FROM_BRONZE, _ENRICHED) + "SELECT ticker, date, close, ma_30 FROM enriched ORDER BY ticker, date"
LATEST_PRICES_SQL = _daily(_SILVER_FROM_BRONZE, _ENRICHED) + (
    "SELECT ticker, date, close, ma_7, ma_30, daily_return FROM enriched ORDER BY date DESC, ticker LIMIT 5"
)
LATEST_MONTH_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + "SELECT max(year_month) AS m FROM monthly"
LAST_N_MONTHS_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + (
    "SELECT DISTINCT year_month FROM monthly ORDER BY year_month DESC LIMIT 12"
)
RECENT_MONTHS_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + f"""
SELECT {_COLS_MONTHLY} FROM monthly
WHERE year_month IN (SELECT DISTINCT year_month FROM monthly ORDER BY year_month DESC LIMIT 6)
"""
LATEST_MONTHLY_ROWS_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + (
    f"SELECT {_COLS_MONTHLY} FROM monthly ORDER BY year_month DESC, ticker LIMIT 6"
)
LATEST_MONTH_LEADERS_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + """
SELECT ticker, year_month, monthly_return FROM top WHERE year_month = (SELECT max(year_month) FROM monthly)
"""
RETURN_HEATMAP_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + """
, months AS (SELECT DISTINCT year_month FROM monthly ORDER BY year_month DESC LIMIT 12),
  tickers AS (SELECT DISTINCT ticker FROM monthly)
SELECT t.ticker, m.year_month, s.monthly_return * 100 AS return_pct
FROM tickers t CROSS JOIN months m
LEFT JOIN monthly s ON s.ticker = t.ticker AND s.year_month = m.year_month
"""
VOLUME_PIVOT_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + """
, months AS (SELECT DISTINCT year_month FROM monthly ORDER BY year_month DESC LIMIT 6),
  tickers AS (SELECT DISTINCT ticker FROM monthly WHERE year_month IN (SELECT year_month FROM months))
SELECT m.year_month, t.ticker, s.avg_volume / 1000000 AS avg_volume_m
FROM months m CROSS JOIN tickers t
LEFT JOIN monthly s ON s.ticker = t.ticker AND s.year_month = m.year_month
"""
_HISTOGRAM = """
, xs AS (SELECT ticker, daily_return * 100 AS x FROM silver
         WHERE NOT {m_daily_return} AND NOT isinf(daily_return * 100)),
  ranges AS (SELECT ticker,
                    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
             FROM xs GROUP BY ticker),
  edges AS (SELECT r.ticker, b.bin,
                   r.lo + b.bin * ((r.hi - r.lo) / 40) AS e_lo,
                   CASE WHEN b.bin + 1 = 40 THEN r.hi ELSE r.lo + (b.bin + 1) * ((r.hi - r.lo) / 40) END AS e_hi
            FROM ranges r CROSS JOIN (SELECT CAST(generate_series AS INTEGER) AS bin FROM generate_series(0, 39)) b)
SELECT e.ticker, e.bin, e.e_lo AS lo, e.e_hi AS hi,
       (SELECT count(*) FROM xs WHERE xs.ticker = e.ticker AND xs.x >= e.e_lo
          AND (xs.x < e.e_hi OR (e.bin = 39 AND xs.x <= e.e_hi))) AS n
FROM edges e
""".format(**_M)
RETURN_HISTOGRAM_SQL = _daily(_SILVER_FROM_BRONZE) + _HISTOGRAM
INTRADAY_RETURN_HISTOGRAM_SQL = _intraday(_SILVER_FROM_BRONZE) + _HISTOGRAM
LOOKBACK_PERIODS_SQL = _daily(_SILVER_FROM_BRONZE) + f"""
SELECT p.period, {_COLS_SILVER} FROM silver
JOIN (VALUES ('1d', TIMESTAMP '2025-01-01'), ('5d', TIMESTAMP '2024-12-28'), ('1mo', TIMESTAMP '2024-12-02'),
             ('3mo', TIMESTAMP '2024-10-02'), ('6mo', TIMESTAMP '2024-07-02'), ('2y', TIMESTAMP '2023-01-02'),
             ('5y', TIMESTAMP '2020-01-02'), ('10y', TIMESTAMP '2015-01-02'), ('max', NULL)) AS p(period, start_at)
  ON (p.start_at IS NULL OR silver.date > p.start_at) AND silver.date <= TIMESTAMP '2025-01-02'
"""
LOOKBACK_1Y_SQL = _daily(_SILVER_FROM_BRONZE) + f"""
SELECT {_COLS_SILVER} FROM silver
WHERE date > TIMESTAMP '2024-01-02 00:00:00' AND date <= TIMESTAMP '2025-01-02 00:00:00'
"""
LOOKBACK_YTD_SQL = _daily(_SILVER_FROM_BRONZE) + f"""
SELECT {_COLS_SILVER} FROM silver
WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date <= TIMESTAMP '2024-11-15 12:00:00'
"""


def _resample(period_sql: str) -> str:
    return f"""
SELECT ticker, {period_sql} AS date, arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM silver GROUP BY 1, 2
"""


WEEKLY_BARS_SQL = _daily(_SILVER_FROM_BRONZE) + _resample("date_trunc('week', date)")
QUARTERLY_BARS_SQL = _daily(_SILVER_FROM_BRONZE) + _resample("date_trunc('quarter', date)")
INTRADAY_HOURLY_BARS_SQL = _intraday(_SILVER_FROM_BRONZE) + _resample("date_trunc('hour', date)")
INTRADAY_90M_BARS_SQL = _intraday(_SILVER_FROM_BRONZE) + _resample(
    "make_timestamp(CAST(floor(epoch_us(date) / 5400000000) AS BIGINT) * 5400000000)"
)

_KEPT_TRADES = """
WITH dedup AS (
  SELECT * FROM trades
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at, ts, price, size NULLS LAST) = 1),
kept AS (SELECT *, timezone('UTC', ts) AS t FROM dedup WHERE price > 0 AND size IS NOT NULL AND size >= 0)
"""


def _trade_bars(period_sql: str) -> str:
    return _KEPT_TRADES + f"""
SELECT ticker, {period_sql} AS date, first(price ORDER BY t, trade_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY t, trade_id) AS close, CAST(sum(size) AS BIGINT) AS volume,
       count(*) AS trades
FROM kept GROUP BY 1, 2
"""


TRADE_BARS_1M_SQL = _trade_bars("date_trunc('minute', t)")
TRADE_BARS_1H_SQL = _trade_bars("date_trunc('hour', t)")
DAILY_BARS_FROM_TRADES_SQL = _trade_bars("date_trunc('day', t)")

# Silver layer after a refresh: rebuilt rows of processed watchlist tickers, earlier rows of the rest.
_SILVER_AFTER_REFRESH = """
processed AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IN (SELECT ticker FROM daily_fetches)),
refreshed AS (
  SELECT date, open, high, low, close, volume, ticker, ingested_at, daily_return FROM silver
  WHERE ticker IN (SELECT ticker FROM processed)
  UNION ALL
  SELECT date, open, high, low, close, volume, ticker, ingested_at, daily_return FROM silver_prior
  WHERE ticker NOT IN (SELECT ticker FROM processed))
"""
SILVER_REFRESH_SQL = _daily(_SILVER_FROM_BRONZE, _SILVER_AFTER_REFRESH) + f"SELECT {_COLS_SILVER} FROM refreshed"

_GOLD_FROM_REFRESH = (
    _SILVER_AFTER_REFRESH.strip()
    + ",\n"
    + _WATCH
    + ",\n"
    + "gold_silver AS (SELECT * FROM refreshed WHERE ticker IN (SELECT ticker FROM watch))"
)
_GOLD_COUNTS = _MONTHLY.replace("FROM silver", "FROM gold_silver")
GOLD_REFRESH_SQL = _daily(_SILVER_FROM_BRONZE, _GOLD_FROM_REFRESH, _GOLD_COUNTS) + """
SELECT 'enriched_prices' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM gold_silver
UNION ALL SELECT 'monthly_summary', CAST(count(*) AS BIGINT) FROM monthly
UNION ALL SELECT 'top_performers', CAST(count(*) AS BIGINT) FROM top
"""
PUBLISH_TABLES_SQL = GOLD_REFRESH_SQL
MEDALLION_REFRESH_SQL = _daily(_SILVER_FROM_BRONZE, _GOLD_FROM_REFRESH, _GOLD_COUNTS) + """
SELECT 'bronze' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze WHERE ticker IN (SELECT ticker FROM watch)
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM refreshed
UNION ALL SELECT 'enriched_prices', CAST(count(*) AS BIGINT) FROM gold_silver
UNION ALL SELECT 'monthly_summary', CAST(count(*) AS BIGINT) FROM monthly
UNION ALL SELECT 'top_performers', CAST(count(*) AS BIGINT) FROM top
"""

# Job name -> DuckDB statement.
DUCKDB_SQL = {
    "ingest_daily_bars": INGEST_DAILY_BARS_SQL,
    "ingest_intraday_bars": INGEST_INTRADAY_BARS_SQL,
    "silver_prices": SILVER_PRICES_SQL,
    "silver_intraday_prices": SILVER_INTRADAY_PRICES_SQL,
    "silver_refresh": SILVER_REFRESH_SQL,
    "enriched_prices": ENRICHED_PRICES_SQL,
    "monthly_summary": MONTHLY_SUMMARY_SQL,
    "top_performers": TOP_PERFORMERS_SQL,
    "gold_refresh": GOLD_REFRESH_SQL,
    "publish_tables": PUBLISH_TABLES_SQL,
    "dedupe_snapshots": DEDUPE_SNAPSHOTS_SQL,
    "rejected_bars": REJECTED_BARS_SQL,
    "snapshot_conflicts": SNAPSHOT_CONFLICTS_SQL,
    "missing_tickers": MISSING_TICKERS_SQL,
    "distinct_tickers": DISTINCT_TICKERS_SQL,
    "latest_month": LATEST_MONTH_SQL,
    "last_n_months": LAST_N_MONTHS_SQL,
    "recent_months": RECENT_MONTHS_SQL,
    "non_null_returns": NON_NULL_RETURNS_SQL,
    "medallion_refresh": MEDALLION_REFRESH_SQL,
    "latest_prices": LATEST_PRICES_SQL,
    "latest_monthly_rows": LATEST_MONTHLY_ROWS_SQL,
    "latest_month_leaders": LATEST_MONTH_LEADERS_SQL,
    "price_trend": PRICE_TREND_SQL,
    "return_heatmap": RETURN_HEATMAP_SQL,
    "return_histogram": RETURN_HISTOGRAM_SQL,
    "volume_pivot": VOLUME_PIVOT_SQL,
    "intraday_monthly_summary": INTRADAY_MONTHLY_SUMMARY_SQL,
    "intraday_enriched_prices": INTRADAY_ENRICHED_PRICES_SQL,
    "intraday_top_performers": INTRADAY_TOP_PERFORMERS_SQL,
    "lookback_periods": LOOKBACK_PERIODS_SQL,
    "intraday_return_histogram": INTRADAY_RETURN_HISTOGRAM_SQL,
    "lookback_1y": LOOKBACK_1Y_SQL,
    "lookback_ytd": LOOKBACK_YTD_SQL,
    "trade_bars_1m": TRADE_BARS_1M_SQL,
    "trade_bars_1h": TRADE_BARS_1H_SQL,
    "daily_bars_from_trades": DAILY_BARS_FROM_TRADES_SQL,
    "weekly_bars": WEEKLY_BARS_SQL,
    "quarterly_bars": QUARTERLY_BARS_SQL,
    "intraday_hourly_bars": INTRADAY_HOURLY_BARS_SQL,
    "intraday_90m_bars": INTRADAY_90M_BARS_SQL,
}

# Streaming trade bars: prints received more than 24 hours after execution are left out.
STREAMING_TRADE_BARS_1M_SQL = TRADE_BARS_1M_SQL.replace(
    "SELECT * FROM trades", "SELECT * FROM trades WHERE received_at <= ts + INTERVAL 24 HOUR"
)
DUCKDB_SQL["streaming_bronze_ingest"] = INGEST_DAILY_BARS_SQL
DUCKDB_SQL["streaming_silver_prices"] = SILVER_PRICES_SQL
DUCKDB_SQL["streaming_monthly_summary"] = MONTHLY_SUMMARY_SQL
DUCKDB_SQL["streaming_trade_bars_1m"] = STREAMING_TRADE_BARS_1M_SQL

INTRADAY_DAILY_BARS_SQL = _intraday(_SILVER_FROM_BRONZE) + _resample("date_trunc('day', date)")
TRADE_BARS_5M_SQL = _trade_bars(
    "make_timestamp(CAST(floor(epoch_us(t) / 300000000) AS BIGINT) * 300000000)"
)
INTRADAY_SNAPSHOT_CONFLICTS_SQL = _intraday() + """
SELECT ticker, date, count(DISTINCT snapshot_date) AS snapshots, min(close) AS min_close, max(close) AS max_close
FROM bronze WHERE date IS NOT NULL AND NOT {m_close}
GROUP BY ticker, date
HAVING count(DISTINCT snapshot_date) >= 2 AND min(close) <> max(close)
""".format(**_M)
DUCKDB_SQL["intraday_daily_bars"] = INTRADAY_DAILY_BARS_SQL
DUCKDB_SQL["trade_bars_5m"] = TRADE_BARS_5M_SQL
DUCKDB_SQL["intraday_snapshot_conflicts"] = INTRADAY_SNAPSHOT_CONFLICTS_SQL

# Prices on one basis: the factor of each snapshot by recursion from the newest one back.
_REBASED = """
valid AS (
  SELECT * FROM bronze
  WHERE date IS NOT NULL AND NOT {m_open} AND NOT {m_high} AND NOT {m_low} AND NOT {m_close} AND NOT {m_volume}
    AND close > 0 AND volume >= 0 AND NOT isinf(close)
  QUALIFY row_number() OVER (PARTITION BY ticker, snapshot_date, date ORDER BY pos) = 1),
snaps AS (
  SELECT ticker, snapshot_date, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_date DESC) AS k
  FROM (SELECT DISTINCT ticker, snapshot_date FROM valid)),
steps AS (
  SELECT o.ticker, o.k, arg_min(nv.close / ov.close, ov.date) AS step
  FROM snaps o JOIN snaps n ON n.ticker = o.ticker AND n.k = o.k - 1
  JOIN valid ov ON ov.ticker = o.ticker AND ov.snapshot_date = o.snapshot_date
  JOIN valid nv ON nv.ticker = n.ticker AND nv.snapshot_date = n.snapshot_date AND nv.date = ov.date
  GROUP BY ALL),
factors AS (
  SELECT ticker, k, snapshot_date, CAST(1 AS DOUBLE) AS factor, snapshot_date AS basis_date FROM snaps WHERE k = 1
  UNION ALL
  SELECT s.ticker, s.k, s.snapshot_date, coalesce(f.factor * t.step, 1), CASE WHEN t.step IS NULL THEN s.snapshot_date ELSE f.basis_date END
  FROM factors f JOIN snaps s ON s.ticker = f.ticker AND s.k = f.k + 1 LEFT JOIN steps t ON t.ticker = s.ticker AND t.k = s.k),
newest AS (
  SELECT v.ticker, v.date, v.open * factor AS open, v.high * factor AS high, v.low * factor AS low, v.close * factor AS close,
         CAST(v.volume AS BIGINT) AS volume, v.snapshot_date, basis_date, factor
  FROM valid v JOIN factors f ON f.ticker = v.ticker AND f.snapshot_date = v.snapshot_date
  QUALIFY row_number() OVER (PARTITION BY v.ticker, v.date ORDER BY v.snapshot_date DESC) = 1),
rebased AS (
  SELECT *, CASE WHEN lag(basis_date) OVER w = basis_date THEN close / lag(close) OVER w - 1 END AS daily_return
  FROM newest WINDOW w AS (PARTITION BY ticker ORDER BY date))
""".format(**_M)


def _rebased(query: str) -> str:
    return _daily(_REBASED).replace("WITH ", "WITH RECURSIVE ", 1) + query


REBASED_PRICES_SQL = _rebased("SELECT ticker, date, open, high, low, close, volume, snapshot_date, basis_date, factor, daily_return FROM rebased")
RISK_REPORT_SQL = _rebased("""
SELECT ticker, count(daily_return) AS returns, stddev_samp(daily_return) AS volatility, min(drawdown) AS max_drawdown,
       CASE WHEN min(m) <> max(m) THEN covar_samp(daily_return, m) / var_samp(m) END AS beta
FROM (
  SELECT *, close / max(close) OVER (PARTITION BY ticker, basis_date ORDER BY date) - 1 AS drawdown,
         CASE WHEN daily_return IS NOT NULL THEN avg(daily_return) OVER (PARTITION BY date) END AS m
  FROM rebased)
GROUP BY ticker
""")
WATCHLIST_PERFORMANCE_SQL = _rebased("""
SELECT *, product(1 + avg_return) OVER (PARTITION BY list_name ORDER BY date) AS index_level
FROM (
  SELECT list_name, date, count(*) AS members, avg(daily_return) AS avg_return
  FROM (SELECT DISTINCT list_name, ticker FROM watchlist) JOIN rebased USING (ticker)
  WHERE daily_return IS NOT NULL GROUP BY ALL)
""")
MISSING_BARS_SQL = _daily(_SILVER_FROM_BRONZE) + """
SELECT t.ticker, d.date, CASE WHEN count(b.pos) > 0 THEN 'rejected' ELSE 'absent' END AS reason,
       coalesce(bool_or(b.pos IS NOT NULL AND NOT {m_open} AND NOT {m_high} AND NOT {m_low} AND NOT {m_close} AND NOT {m_volume} AND close > 0 AND volume >= 0), false) AS recoverable
FROM (SELECT ticker, min(date) AS lo, max(date) AS hi FROM silver GROUP BY ticker) t
JOIN (SELECT DISTINCT date FROM silver) d ON d.date BETWEEN t.lo AND t.hi
ANTI JOIN silver s ON s.ticker = t.ticker AND s.date = d.date
LEFT JOIN bronze b ON b.ticker = t.ticker AND b.date = d.date
GROUP BY t.ticker, d.date
""".format(**_M)
RECONCILE_DAILY_BARS_SQL = _daily(_SILVER_FROM_BRONZE) + """
, prints AS (
  SELECT *, timezone('America/New_York', ts) AS t FROM trades
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at, ts, price, size NULLS LAST) = 1),
sessions AS (
  SELECT ticker, date_trunc('day', t) AS date, arg_max(price, (ts, trade_id)) AS trade_close, CAST(sum(size) AS BIGINT) AS trade_volume
  FROM prints WHERE price > 0 AND size >= 0 AND CAST(t AS TIME) >= '09:30:00' AND CAST(t AS TIME) < '16:00:00' GROUP BY ALL)
SELECT ticker, date, b.close AS bar_close, trade_close, trade_close / b.close - 1 AS close_gap, b.volume AS bar_volume, trade_volume
FROM (SELECT * FROM silver WHERE date IN (SELECT date FROM sessions)) b FULL JOIN sessions USING (ticker, date)
"""
# Months of the full summary that hold a bar first seen on the newest day, or one right after such a bar.
INCREMENTAL_REFRESH_SQL = _daily(_SILVER_FROM_BRONZE, _MONTHLY) + f"""
, earlier AS (SELECT DISTINCT ticker, date FROM bronze WHERE snapshot_date < (SELECT max(snapshot_date) FROM bronze)),
flagged AS (SELECT s.ticker, s.date, e.date IS NULL AS added FROM silver s LEFT JOIN earlier e ON e.ticker = s.ticker AND e.date = s.date),
touched AS (
  SELECT ticker, strftime(date, '%Y-%m') AS year_month, CAST(sum(CAST(added AS INT)) AS BIGINT) AS added_bars
  FROM (SELECT *, lag(added) OVER (PARTITION BY ticker ORDER BY date) AS after FROM flagged) WHERE added OR after GROUP BY ALL)
SELECT {_COLS_MONTHLY}, added_bars FROM monthly JOIN touched USING (ticker, year_month)
"""
DUCKDB_SQL["incremental_refresh"] = INCREMENTAL_REFRESH_SQL
DUCKDB_SQL["rebased_prices"] = REBASED_PRICES_SQL
DUCKDB_SQL["risk_report"] = RISK_REPORT_SQL
DUCKDB_SQL["watchlist_performance"] = WATCHLIST_PERFORMANCE_SQL
DUCKDB_SQL["missing_bars"] = MISSING_BARS_SQL
DUCKDB_SQL["reconcile_daily_bars"] = RECONCILE_DAILY_BARS_SQL

LEADERS_BACKTEST_SQL = _rebased("""
, silver AS (SELECT * FROM rebased WINDOW m AS (PARTITION BY ticker, strftime(date, '%Y-%m')) QUALIFY min(basis_date) OVER m = max(basis_date) OVER m),
""" + _MONTHLY.strip() + """
, gains AS (SELECT ticker, strftime(date, '%Y-%m') AS year_month, product(1 + daily_return) - 1 AS gain FROM silver WHERE daily_return IS NOT NULL GROUP BY ALL),
leaders AS (SELECT ticker, strftime(CAST(year_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS year_month FROM top),
months AS (
  SELECT g.year_month, count(l.ticker) AS held, avg(CASE WHEN l.ticker IS NOT NULL THEN gain END) AS leaders_return, avg(gain) AS market_return
  FROM gains g LEFT JOIN leaders l ON l.ticker = g.ticker AND l.year_month = g.year_month
  WHERE g.year_month IN (SELECT year_month FROM leaders) GROUP BY ALL)
SELECT *, product(1 + coalesce(leaders_return, 0)) OVER w AS leaders_growth, product(1 + market_return) OVER w AS market_growth
FROM months WINDOW w AS (ORDER BY year_month)
""")
CROSSOVER_POSITIONS_SQL = _rebased("""
, averages AS (
  SELECT *, row_number() OVER s AS place, lead(date) OVER s AS next_date, lead(close) OVER s AS next_close,
         CASE WHEN count(*) OVER slow = 90 THEN avg(close) OVER fast / avg(close) OVER slow - 1 > 1e-9 ELSE false END AS is_on
  FROM rebased
  WINDOW s AS (PARTITION BY ticker, basis_date ORDER BY date),
         fast AS (PARTITION BY ticker, basis_date ORDER BY date ROWS 29 PRECEDING), slow AS (PARTITION BY ticker, basis_date ORDER BY date ROWS 89 PRECEDING)),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY ticker, basis_date ORDER BY date) AS run FROM averages WHERE is_on)
SELECT ticker, min(date) AS entry_date, arg_max_null(next_date, date) AS exit_date, count(*) AS bars, arg_min(close, date) AS entry_close,
       coalesce(arg_max_null(next_close, date), arg_max(close, date)) AS exit_close,
       coalesce(arg_max_null(next_close, date), arg_max(close, date)) / arg_min(close, date) - 1 AS position_return
FROM runs GROUP BY ticker, basis_date, run
""")
DUCKDB_SQL["leaders_backtest"] = LEADERS_BACKTEST_SQL
DUCKDB_SQL["crossover_positions"] = CROSSOVER_POSITIONS_SQL
COMPACT_BRONZE_SQL = _daily() + """
, firsts AS (
  SELECT *, concat_ws('|', coalesce(CAST(open AS VARCHAR), '-'), coalesce(CAST(high AS VARCHAR), '-'), coalesce(CAST(low AS VARCHAR), '-'),
                      coalesce(CAST(close AS VARCHAR), '-'), coalesce(CAST(volume AS VARCHAR), '-')) AS bar
  FROM bronze WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date, snapshot_date ORDER BY pos) = 1),
changes AS (SELECT *, lag(bar) OVER w IS DISTINCT FROM bar AS changed FROM firsts WINDOW w AS (PARTITION BY ticker, date ORDER BY snapshot_date)),
numbered AS (SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY ticker, date ORDER BY snapshot_date) AS INT) AS version FROM changes),
sized AS (SELECT *, count(*) OVER (PARTITION BY ticker, date, version) AS snapshots FROM numbered)
SELECT ticker, date, version, open, high, low, close, volume, ingested_at, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY ticker, date ORDER BY version) AS valid_to, snapshots
FROM sized WHERE changed
"""
VOLATILITY_FORECAST_SQL = _rebased("""
, monthly AS (
  SELECT ticker, date_trunc('month', date) AS m, count(*) AS n, stddev_samp(daily_return) AS v
  FROM rebased WHERE daily_return IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
latest AS (SELECT DISTINCT m FROM monthly ORDER BY m DESC LIMIT 12),
wanted AS (SELECT m FROM latest UNION SELECT max(m) + INTERVAL 1 MONTH FROM latest)
SELECT p.ticker, strftime(w.m, '%Y-%m') AS year_month, p.v AS previous,
       sum(h.v * h.n * pow(0.8, date_diff('month', h.m, w.m))) / sum(h.n * pow(0.8, date_diff('month', h.m, w.m))) AS forecast, any_value(a.v) AS actual
FROM wanted w JOIN monthly p ON p.m = w.m - INTERVAL 1 MONTH
JOIN monthly h ON h.ticker = p.ticker AND h.m < w.m AND h.m >= w.m - INTERVAL 36 MONTH
LEFT JOIN monthly a ON a.ticker = p.ticker AND a.m = w.m
GROUP BY p.ticker, w.m, p.v
""")
RELATED_TICKERS_SQL = _rebased("""
, returns AS MATERIALIZED (SELECT ticker, date, daily_return AS r FROM rebased WHERE daily_return IS NOT NULL),
pairs AS (
  SELECT a.ticker, b.ticker AS other_ticker, count(*) AS days, corr(a.r, b.r) AS correlation
  FROM returns a JOIN returns b ON a.date = b.date AND a.ticker <> b.ticker
  GROUP BY ALL HAVING count(*) >= 250 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, other_ticker) AS INT) AS rank, other_ticker, days, correlation
FROM pairs QUALIFY rank <= 10
""")
DUCKDB_SQL["compact_bronze"] = COMPACT_BRONZE_SQL
DUCKDB_SQL["volatility_forecast"] = VOLATILITY_FORECAST_SQL
DUCKDB_SQL["related_tickers"] = RELATED_TICKERS_SQL
