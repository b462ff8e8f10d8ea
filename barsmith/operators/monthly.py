"""Monthly summary and monthly leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import year_month
from barsmith.functions.values import period_return
from barsmith.sources.schemas import MONTHLY_COLUMNS


def monthly_summary(bars: DataFrame, time: str = "date") -> DataFrame:
    """One row per ticker and calendar month that has bars.

    ``open`` is the open of the month's earliest bar and ``close`` the close of its latest;
    ``high``/``low`` are the extremes; ``avg_volume``/``total_volume`` the mean and sum of volume;
    ``avg_daily_return`` and ``volatility`` the mean and sample standard deviation (divisor
    ``n - 1``, not annualised) of the non-NULL returns; ``trading_days`` counts bars (for intraday
    input, bars rather than days); ``monthly_return = (close - open) / open`` on the month's own
    open, +Infinity when that open is 0.

    All measures are one ``groupBy().agg()``: a single shuffle on ``(ticker, year_month)`` with
    partial aggregation before it. ``min_by``/``max_by`` on the bar time replace the row-order
    ``first``/``last`` of an in-memory frame and are exact because silver times are unique.
    """
    grouped = bars.withColumn("year_month", year_month(time)).groupBy("ticker", "year_month")
    summary = grouped.agg(
        F.min_by("open", time).alias("open"),
        F.max_by("close", time).alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.avg("volume").alias("avg_volume"),
        F.sum("volume").cast("long").alias("total_volume"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.stddev_samp("daily_return").alias("volatility"),
        F.count(time).alias("trading_days"),
    )
    return summary.withColumn("monthly_return", period_return("open", "close")).select(*MONTHLY_COLUMNS)


def top_performers(monthly: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` rows with the greatest ``monthly_return`` in each ``year_month``.

    +Infinity ranks first and NULL last; equal returns are ordered by ticker, so ties never add
    rows. Rows come back unchanged, with no rank column. ``row_number() <= n`` lets Spark keep only
    ``n`` rows per month in each task before the shuffle (a partial per-group limit), so the
    shuffle carries at most ``n`` rows per month and task however many tickers there are.
    """
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    w = Window.partitionBy("year_month").orderBy(F.col("monthly_return").desc_nulls_last(), F.col("ticker").asc())
    ranked = monthly.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= n).drop("_rank")
