"""Snapshot handling: landing fetches as bronze rows, same-day replacement, deduplication.

A *fetch* is the set of rows sharing ``(ticker, ingested_at)``; its *snapshot day* is the UTC
date of ``ingested_at``. Fetches of one ticker overlap heavily, so the same bar arrives many
times. The operators here never group by ticker alone: same-day replacement works per
``(ticker, snapshot_date)`` and deduplication per ``(ticker, date)``, so a ticker that holds a
large share of all fetches still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import iso_text_to_ntz, utc_date, utc_wall_clock
from barsmith.sources.schemas import BRONZE_COLUMNS

_PROVIDER_PRICES = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}


def snapshot_date(ingested_at: Column | str = "ingested_at") -> Column:
    """UTC calendar date of a fetch time given as ISO text."""
    return utc_date(iso_text_to_ntz(ingested_at))


def bronze_rows(raw: DataFrame, time_column: str = "Date", extra: tuple[str, ...] = ()) -> DataFrame:
    """Provider-shaped fetch rows as bronze rows, values unchanged.

    ``time_column`` is ``Date`` (wall-clock ``TIMESTAMP_NTZ``) for daily fetches or ``Datetime``
    (an instant) for intraday fetches; an instant becomes UTC wall-clock time. NaN and NULL prices
    pass through untouched. Row positions (``source_file``, ``source_row``) are kept when present.
    ``extra`` names further provider columns to carry along, such as dividends.
    """
    time = F.col(time_column)
    date = utc_wall_clock(time) if dict(raw.dtypes)[time_column] == "timestamp" else time
    cols = [date.alias("date")]
    cols += [F.col(src).alias(dst) for dst, src in _PROVIDER_PRICES.items()]
    cols += [F.col("ticker"), F.col("ingested_at"), snapshot_date().alias("snapshot_date")]
    for position, kind in (("source_file", "string"), ("source_row", "long")):
        cols.append(F.col(position) if position in raw.columns else F.lit(None).cast(kind).alias(position))
    return raw.select(*cols, *(F.col(f"`{name}`") for name in extra))


def latest_fetch_per_day(rows: DataFrame) -> DataFrame:
    """Keep, per ``(ticker, snapshot_date)``, only the rows of the fetch with the latest ``ingested_at``.

    This is what replacing a ticker's snapshot on a second fetch of the same UTC day does. Fetch
    times compare as times, and every row of the surviving fetch stays, repeated rows included.

    The latest fetch time per ticker and day is a small aggregate (one row per fetch day, reduced
    map-side before its shuffle); the rows are then semi-joined to it. When the fetch list is small,
    as in a daily incremental run, adaptive execution broadcasts it and the landed rows are not
    shuffled at all; a long history of fetch days falls back to a shuffle join on
    ``(ticker, snapshot_date)``, whose groups are one ticker's fetches of one day.
    """
    fetched = rows.withColumn("_fetched", iso_text_to_ntz("ingested_at"))
    latest = fetched.groupBy("ticker", "snapshot_date").agg(F.max("_fetched").alias("_fetched"))
    kept = fetched.join(latest, ["ticker", "snapshot_date", "_fetched"], "left_semi")
    return kept.drop("_fetched")


def keep_tickers(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows whose ticker is one of ``tickers`` (a one-column frame), matched exactly.

    A left-semi join: the ticker list is small, so the planner broadcasts it after checking its
    size statistics, and a list too large for that still runs as a shuffle join.
    """
    return rows.join(tickers.select("ticker"), on="ticker", how="left_semi")


def land_fetches(
    raw: DataFrame, time_column: str = "Date", tickers: DataFrame | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Bronze for raw fetches: optional ticker filter, bronze rows with ``extra`` columns, same-day replacement."""
    if tickers is not None:
        raw = keep_tickers(raw, tickers)
    return latest_fetch_per_day(bronze_rows(raw, time_column, extra))


def snapshot_order(df: DataFrame) -> list[Column]:
    """Order in which snapshots win: oldest snapshot day, then position in the landed table.

    Without recorded positions (frames built by hand), the remaining values break ties so that
    the choice is still deterministic.
    """
    order = [F.col("snapshot_date").asc_nulls_last()]
    if "source_file" in df.columns and "source_row" in df.columns:
        order += [F.col("source_file").asc_nulls_last(), F.col("source_row").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ("ingested_at", "open", "high", "low", "close", "volume") if c in df.columns]
    return order


def dedupe_snapshots(bronze: DataFrame) -> DataFrame:
    """One raw row per ``(ticker, date)``: the row of the oldest snapshot, first in the table.

    Nothing is cleaned first, so an invalid old row still hides a valid newer one. A NULL date is
    one key, so a ticker keeps at most one NULL-date row. ``row_number() == 1`` lets Spark insert a
    partial per-group limit before the shuffle, so repeated copies of a bar are dropped map-side.
    """
    w = Window.partitionBy("ticker", "date").orderBy(*snapshot_order(bronze))
    return bronze.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def snapshot_conflicts(bronze: DataFrame) -> DataFrame:
    """Bars whose close differs between snapshots (restatements, split adjustments).

    Input is bronze after same-day replacement. Rows with a NULL date or a missing close are
    ignored. One row per ``(ticker, date)`` seen in at least two snapshot days with at least two
    different closes: ``snapshots`` (distinct snapshot days), ``min_close`` and ``max_close``.
    """
    present = bronze.where(F.col("date").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close"))
    per_snapshot = present.groupBy("ticker", "date", "snapshot_date").agg(
        F.min("close").alias("lo"), F.max("close").alias("hi")
    )
    per_bar = per_snapshot.groupBy("ticker", "date").agg(
        F.count("*").alias("snapshots"), F.min("lo").alias("min_close"), F.max("hi").alias("max_close")
    )
    return per_bar.where((F.col("snapshots") >= 2) & (F.col("min_close") != F.col("max_close")))


def bronze_columns(df: DataFrame) -> DataFrame:
    """Only the public bronze columns, in their declared order."""
    return df.select(*BRONZE_COLUMNS)
