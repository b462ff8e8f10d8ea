"""Runnable jobs: each takes a session and the folder holding the landed tables, returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``daily_fetches.parquet``,
``intraday_fetches.parquet``, ``trades.parquet``, ``watchlist.parquet``, ``silver_prior.parquet``).
Jobs that store layers write them below a new folder under the session's checkpoint folder
(see :func:`barsmith.session.work_dir`) and return what they stored, read back. All other jobs
are lazy plans; nothing is collected except bounded month lists for the chart matrices.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import backtests, clean, forecasts, gaps, monthly, rebase, reconcile, related, reports, resample, risk, seams, series, snapshots, trades, versions, watchlist
from barsmith.plans import incremental, medallion
from barsmith.session import configure_session, stored, table_path, work_dir
from barsmith.sources import landed, snapshot_files
from barsmith.sources import layers as store
from barsmith.sources.layers import Layers
from barsmith.sources.schemas import BRONZE_COLUMNS

# As-of times of the look-back reports.
LOOKBACK_1Y_AS_OF = _dt.datetime(2025, 1, 2)
LOOKBACK_PERIODS = ("1d", "5d", "1mo", "3mo", "6mo", "2y", "5y", "10y", "max")
LOOKBACK_YTD_AS_OF = _dt.datetime(2024, 11, 15, 12, 0, 0)


def _session(spark: SparkSession) -> SparkSession:
    return configure_session(spark)


# -- building blocks ------------------------------------------------------------------------


def daily_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bronze of all tickers: landed fetches after same-day replacement (not stored)."""
    return snapshots.land_fetches(landed.read_daily_fetches(_session(spark), tables_dir), "Date")


def intraday_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday bronze of all tickers, bar times in UTC wall-clock time (not stored)."""
    return snapshots.land_fetches(landed.read_intraday_fetches(_session(spark), tables_dir), "Datetime")


def daily_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.silver_prices(daily_bronze(spark, tables_dir))


def intraday_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.silver_prices(intraday_bronze(spark, tables_dir))


def daily_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.enriched_prices(daily_bronze(spark, tables_dir))


def daily_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_summary(daily_silver(spark, tables_dir))


def stored_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily monthly summary, stored first: reports that read it more than once compute it once."""
    layers = Layers(work_dir(_session(spark), "monthly"))
    store.write_gold(daily_monthly(spark, tables_dir), layers.gold("monthly_summary"))
    return store.read_gold(spark, layers, "monthly_summary")


def daily_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.top_performers(daily_monthly(spark, tables_dir), n=3)


def _kept_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.kept_trades(landed.read_trades(_session(spark), tables_dir))


def _watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.read_watchlist(_session(spark), tables_dir)


# -- ingest ---------------------------------------------------------------------------------


def ingest_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the watchlist tickers' daily fetches as bronze; returns the stored bronze rows."""
    layers = Layers(work_dir(_session(spark), "ingest-daily"))
    fetches = landed.read_daily_fetches(spark, tables_dir)
    medallion.ingest_stage(spark, fetches, _watchlist(spark, tables_dir), layers.bronze, "Date")
    return store.read_bronze(spark, layers.bronze).select(*BRONZE_COLUMNS)


def ingest_intraday_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the watchlist tickers' 5-minute fetches as intraday bronze (UTC wall-clock bar times)."""
    layers = Layers(work_dir(_session(spark), "ingest-intraday"))
    fetches = landed.read_intraday_fetches(spark, tables_dir)
    medallion.ingest_stage(spark, fetches, _watchlist(spark, tables_dir), layers.intraday_bronze, "Datetime")
    return store.read_bronze(spark, layers.intraday_bronze).select(*BRONZE_COLUMNS)


# -- bronze to silver -----------------------------------------------------------------------


def silver_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean daily silver bars of every ticker, stored by ticker; returns the stored rows."""
    layers = Layers(work_dir(_session(spark), "silver"))
    store.restore_silver(spark, daily_silver(spark, tables_dir), layers.silver)
    return store.read_silver(spark, layers.silver)


def compact_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bronze with one row for each version of a bar, and stored silver built from it alone; returns the former."""
    compacted = stored(versions.bar_versions(daily_bronze(spark, tables_dir)), "compact-bronze")
    store.restore_silver(spark, clean.silver_prices(versions.first_versions(compacted)), Layers(work_dir(spark, "silver")).silver)
    return compacted


def silver_intraday_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean 5-minute silver bars in UTC wall-clock time with bar-to-bar returns."""
    return intraday_silver(spark, tables_dir)


def dedupe_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw bronze row per ticker and bar date, oldest snapshot first, nothing cleaned."""
    return snapshots.dedupe_snapshots(daily_bronze(spark, tables_dir)).select(*BRONZE_COLUMNS)


def rejected_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated bronze rows that cleaning drops, with the reason."""
    return clean.rejected_bars(daily_bronze(spark, tables_dir)).select(*BRONZE_COLUMNS, "reason")


def snapshot_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose close differs between snapshot days."""
    return snapshots.snapshot_conflicts(daily_bronze(spark, tables_dir))


def missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist tickers with no fetched data, and how often each is listed."""
    fetches = landed.read_daily_fetches(_session(spark), tables_dir, position=False)
    return watchlist.missing_tickers(_watchlist(spark, tables_dir), fetches)


def _seeded_layers(spark: SparkSession, tables_dir: str, name: str) -> Layers:
    """A new layer root whose silver starts as the silver stored by an earlier run."""
    layers = Layers(work_dir(_session(spark), name))
    prior = landed.read_silver_table(spark, table_path(tables_dir, "silver_prior"))
    store.restore_silver(spark, prior, layers.silver)
    return layers


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land fetches, then rebuild silver of processed watchlist tickers over the stored silver."""
    layers = _seeded_layers(spark, tables_dir, "silver-refresh")
    fetches = landed.read_daily_fetches(spark, tables_dir)
    medallion.run_refresh(spark, layers, fetches, _watchlist(spark, tables_dir), stages=("ingest", "silver"))
    return store.read_silver(spark, layers.silver)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry the newest day's snapshots into silver and monthly summaries made from all earlier ones.

    Returns the monthly summaries that this changed, with the number of bars each gained.
    """
    bronze = daily_bronze(spark, tables_dir)
    newest = bronze.agg(F.max("snapshot_date")).first()[0]
    tables = incremental.open_tables(spark, work_dir(spark, "incremental"))
    incremental.carry_snapshots(tables, bronze.where(F.col("snapshot_date") < F.lit(newest)))
    return incremental.carry_snapshots(tables, bronze.where(F.col("snapshot_date") == F.lit(newest)))


# -- gold -----------------------------------------------------------------------------------


def enriched_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bars with 7-, 30- and 90-bar trailing moving averages of close."""
    return daily_enriched(spark, tables_dir)


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and calendar month: open, close, extremes, volume, return stats, bars, return."""
    return daily_monthly(spark, tables_dir)


def top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three tickers with the highest monthly return in each month."""
    return daily_top(spark, tables_dir)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh silver, rebuild the three gold tables from it and report their row counts."""
    layers = _seeded_layers(spark, tables_dir, "gold-refresh")
    fetches = landed.read_daily_fetches(spark, tables_dir)
    wl = _watchlist(spark, tables_dir)
    counts = medallion.run_refresh(spark, layers, fetches, wl, stages=("ingest", "silver", "gold"))
    return counts.where(counts["table_name"].isin(*medallion.GOLD_NAMES))


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh through gold, publish the gold tables to SQL and report their row counts."""
    layers = _seeded_layers(spark, tables_dir, "publish")
    fetches = landed.read_daily_fetches(spark, tables_dir)
    wl = _watchlist(spark, tables_dir)
    medallion.run_refresh(spark, layers, fetches, wl, stages=("ingest", "silver", "gold"))
    return medallion.publish_stage(spark, layers)


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole refresh, all four stages; row counts of every stored table."""
    layers = _seeded_layers(spark, tables_dir, "medallion")
    fetches = landed.read_daily_fetches(spark, tables_dir)
    return medallion.run_refresh(spark, layers, fetches, _watchlist(spark, tables_dir))


# Report run over the published tables by :func:`sql_query`: months in which a ticker's mean
# daily return beat a threshold, with the matching leader flag. ``:min_days`` is a bound parameter.
PUBLISHED_SQL = """
SELECT m.ticker, m.year_month, m.monthly_return, m.avg_daily_return, m.trading_days,
       t.ticker IS NOT NULL AS is_leader
FROM monthly_summary AS m
LEFT JOIN top_performers AS t ON t.ticker = m.ticker AND t.year_month = m.year_month
WHERE m.trading_days >= :min_days
"""


def sql_query(spark: SparkSession, tables_dir: str, sql: str = PUBLISHED_SQL, args: dict | None = None) -> DataFrame:
    """Run caller-supplied Spark SQL, with bound parameters, over freshly published gold tables."""
    layers = _seeded_layers(spark, tables_dir, "sql")
    fetches = landed.read_daily_fetches(spark, tables_dir)
    medallion.run_refresh(spark, layers, fetches, _watchlist(spark, tables_dir))
    return spark.sql(sql, args=args if args is not None else {"min_days": 15})


# -- reports and chart data -----------------------------------------------------------------


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_tickers(daily_silver(spark, tables_dir))


def latest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_month(daily_monthly(spark, tables_dir))


def last_n_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.last_n_months(daily_monthly(spark, tables_dir), n=12)


def recent_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_months(stored_monthly(spark, tables_dir), n=6)


def non_null_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.non_null_returns(daily_silver(spark, tables_dir))


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_prices(daily_enriched(spark, tables_dir), limit=5)


def latest_monthly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_monthly_rows(daily_monthly(spark, tables_dir), limit=6)


def latest_month_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = stored_monthly(spark, tables_dir)
    return reports.latest_month_leaders(monthly.top_performers(m, n=3), m)


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_trend(daily_enriched(spark, tables_dir))


def return_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.return_heatmap(stored_monthly(spark, tables_dir), n=12)


def return_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.return_histogram(daily_silver(spark, tables_dir), bins=40)


def volume_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.volume_pivot(stored_monthly(spark, tables_dir), n=6)


def lookback_1y(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver history in the one-year window ending 2025-01-02 00:00."""
    return series.lookback(daily_silver(spark, tables_dir), "1y", LOOKBACK_1Y_AS_OF)


def lookback_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver history from the start of 2024 to 2024-11-15 12:00."""
    return series.lookback(daily_silver(spark, tables_dir), "ytd", LOOKBACK_YTD_AS_OF)


def lookback_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver history in each look-back window a fetch can ask for, all ending 2025-01-02 00:00."""
    return series.lookback_periods(daily_silver(spark, tables_dir), LOOKBACK_PERIODS, LOOKBACK_1Y_AS_OF)


def snapshot_seam_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False daily returns where neighbouring silver bars come from differently adjusted snapshots."""
    return seams.snapshot_seam_returns(daily_silver(spark, tables_dir), daily_bronze(spark, tables_dir))


def bronze_of_files(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Bronze of all snapshot files below ``root`` after same-day replacement (not stored).

    Spark scans the largest files first, so neighbouring tasks hold rows of the largest files, and
    same-day replacement may leave them together. The rows are therefore dealt out by bar, as
    deduplication needs them, before anything sorts them.
    """
    fetches = snapshot_files.read_mixed_snapshots(_session(spark), root, extra)
    return snapshots.land_fetches(fetches, "Date", extra=extra).repartition("ticker", "date")


def prices_of_files(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Enriched prices of all snapshot files below ``root``, however each of them stores its columns.

    ``extra`` names further numeric columns of the files; they follow under lower-case names.
    """
    return clean.enriched_prices(bronze_of_files(spark, root, extra))


# -- price history on one basis, and checks of its completeness -------------------------------


def rebased_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's valid bars on one adjustment basis, without false returns between snapshots."""
    return rebase.rebased_prices(daily_bronze(spark, tables_dir))


def risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, deepest fall from a peak and market sensitivity of every ticker."""
    return risk.risk_report(stored(rebased_prices(spark, tables_dir), "rebased-prices"))


def watchlist_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equally weighted daily return and index level of every configured list."""
    return risk.watchlist_performance(rebased_prices(spark, tables_dir), _watchlist(spark, tables_dir))


def leaders_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's three best tickers, held through the following month, against all tickers."""
    return backtests.leaders_backtest(stored(rebased_prices(spark, tables_dir), "rebased-prices"), n=3)


def crossover_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a ticker's 30-bar average stood above its 90-bar average, with their gains."""
    return backtests.crossover_positions(stored(rebased_prices(spark, tables_dir), "rebased-prices"))


def volatility_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's volatility forecast for the coming month and, to judge by, for the last twelve."""
    return forecasts.volatility_forecast(stored(rebased_prices(spark, tables_dir), "rebased-prices"))


def related_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tickers that move most like each ticker, on at least 250 shared days."""
    return related.related_tickers(stored(rebased_prices(spark, tables_dir), "rebased-prices"))


def missing_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days that a ticker's silver history skips, why, and whether a snapshot could fill them."""
    bronze = daily_bronze(spark, tables_dir)
    return gaps.missing_bars(stored(clean.clean_prices(bronze).select("ticker", "date"), "silver-days"), bronze)


def reconcile_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close and volume of daily bars against the trade feed's regular sessions, on the days it covers."""
    sessions = stored(reconcile.session_closes(_kept_trades(spark, tables_dir)), "sessions")
    # Deduplication and cleaning look at one date at a time, so other dates can go before them.
    bronze = daily_bronze(spark, tables_dir).join(sessions.select("date").distinct(), "date", "left_semi")
    return reconcile.reconcile_daily_bars(clean.clean_prices(bronze), sessions)


# -- intraday -------------------------------------------------------------------------------


def intraday_enriched_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.enriched_prices(intraday_bronze(spark, tables_dir))


def intraday_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_summary(intraday_silver(spark, tables_dir))


def intraday_return_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker histogram of bar-to-bar intraday returns in percent."""
    return reports.return_histogram(intraday_silver(spark, tables_dir), bins=40)


def intraday_top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.top_performers(intraday_monthly_summary(spark, tables_dir), n=3)


# -- resampling -----------------------------------------------------------------------------


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.resample_bars(daily_silver(spark, tables_dir), "1wk")


def quarterly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.resample_bars(daily_silver(spark, tables_dir), "3mo")


def intraday_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.resample_bars(intraday_silver(spark, tables_dir), "1h")


def intraday_90m_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.resample_bars(intraday_silver(spark, tables_dir), "90m")


def trade_bars_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.trade_bars(_kept_trades(spark, tables_dir), "1m")


def trade_bars_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.trade_bars(_kept_trades(spark, tables_dir), "1h")


def daily_bars_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resample.trade_bars(_kept_trades(spark, tables_dir), "1d")


def intraday_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday silver 5-minute bars rolled up into UTC daily bars (to compare with daily fetches)."""
    return resample.resample_bars(intraday_silver(spark, tables_dir), "1d")


def trade_bars_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute OHLCV bars from trade prints, aligned to the UTC epoch (the intraday bar width)."""
    return resample.trade_bars(_kept_trades(spark, tables_dir), "5m")


def intraday_snapshot_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday bars whose close differs between snapshot days."""
    return snapshots.snapshot_conflicts(intraday_bronze(spark, tables_dir))
