"""Ticker sets taken from the configured watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def watchlist_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct tickers over all lists, exactly as typed (case and spaces count).

    A ticker on several lists, or twice on one, counts once.
    """
    return watchlist.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def missing_tickers(watchlist: DataFrame, fetches: DataFrame) -> DataFrame:
    """Watchlist tickers with no fetched row, with how often each is listed (``times_listed``).

    Matching is exact, so ``' abcd'`` does not match ``ABCD``. The fetched side is reduced to its
    distinct tickers (a partial aggregate) before the anti join.
    """
    listed = watchlist.groupBy("ticker").agg(F.count("*").alias("times_listed"))
    fetched = fetches.select("ticker").distinct()
    return listed.join(fetched, on="ticker", how="left_anti")
