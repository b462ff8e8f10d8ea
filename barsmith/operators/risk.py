"""Risk of single tickers and performance of ticker lists, from prices on one adjustment basis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.values import simple_return


def drawdowns(prices: DataFrame, block: Column | None = None) -> DataFrame:
    """``drawdown``: close against the highest close so far among the ticker's rows of the same basis, minus 1.

    The highest close so far is found without a sort of a ticker's whole history. Its rows are cut
    into blocks of time (calendar years, or ``block``, which must grow with ``date``); each block's
    highest close is a small table, from which every block learns the peak before it.
    """
    blocks = prices.withColumn("_block", F.year("date") if block is None else block)
    series = ["ticker", "basis_date"]
    before = Window.partitionBy(*series).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    peaks = blocks.groupBy(*series, "_block").agg(F.max("close").alias("_highest"))
    peaks = peaks.select(*series, "_block", F.max("_highest").over(before).alias("_before"))
    so_far = Window.partitionBy(*series, "_block").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.greatest("_before", F.max("close").over(so_far))
    found = blocks.join(peaks, [*series, "_block"]).withColumn("drawdown", simple_return(F.col("close"), peak))
    return found.select(*prices.columns, "drawdown")


def risk_report(prices: DataFrame, block: Column | None = None) -> DataFrame:
    """One row per ticker: ``returns``, ``volatility``, ``max_drawdown`` and ``beta`` over its whole history.

    ``prices`` are rebased prices, stored, as they are read twice. ``returns`` counts non-null daily
    returns, ``volatility`` is their sample standard deviation, ``max_drawdown`` the deepest fall from
    a peak (0 without one). The market return of a date is the mean over all tickers; ``beta`` is the
    ticker's covariance with it over its variance, on the ticker's own dates. Volatility and beta are
    null with fewer than two returns, and beta where the market never moved differently.
    """
    market = prices.where("daily_return is not null").groupBy("date").agg(F.avg("daily_return").alias("_market"))
    rows = drawdowns(prices, block).join(market, "date", "left")
    own = F.when(F.col("daily_return").isNotNull(), F.col("_market"))
    beta = F.when(F.min(own) != F.max(own), F.covar_samp("daily_return", own) / F.var_samp(own))
    return rows.groupBy("ticker").agg(
        F.count("daily_return").alias("returns"),
        F.when(F.count("daily_return") > 1, F.stddev_samp("daily_return")).alias("volatility"),
        F.min("drawdown").alias("max_drawdown"),
        beta.alias("beta"))


def watchlist_performance(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Equally weighted daily return of every ticker list, and the index level that it gives.

    A list's members are its distinct tickers, matched exactly, over their whole history. ``members``
    counts those with a return on the date. ``index_level`` is the product of 1 plus ``avg_return``
    over the list's dates so far; a return of -100 % leaves it at zero. Only the daily rows of a list,
    one for each date, are ordered in one task, never its members' returns.
    """
    members = watchlist.select("list_name", "ticker").dropna().distinct()
    returns = prices.where("daily_return is not null").select("ticker", "date", "daily_return").join(members, "ticker")
    daily = returns.groupBy("list_name", "date").agg(F.count("*").alias("members"), F.avg("daily_return").alias("avg_return"))
    so_far = Window.partitionBy("list_name").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("index_level", F.product(F.col("avg_return") + 1).over(so_far))
