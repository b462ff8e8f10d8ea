"""Resampling: finer bars or raw trade prints rolled up into OHLCV bars of a coarser width.

Bars are labelled by the start of their period; widths and alignment are those of
:func:`barsmith.functions.time.period_start`. Periods without input get no bar. Every measure is
an ordinary aggregate with a partial (map-side) step, so a ticker with a large share of the input
is pre-aggregated in every task before the shuffle on ``(ticker, period)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.time import period_start
from barsmith.sources.schemas import RESAMPLED_COLUMNS, TRADE_BAR_COLUMNS


def resample_bars(bars: DataFrame, interval: str, time: str = "date") -> DataFrame:
    """Roll bars up into bars of width ``interval`` (``1h``, ``90m``, ``1wk``, ``3mo``, ...).

    ``open`` is the open of the period's earliest bar, ``close`` the close of its latest, ``high``
    and ``low`` the extremes, ``volume`` the sum and ``bars`` the number of input bars.
    """
    grouped = bars.withColumn("_period", period_start(time, interval)).groupBy("ticker", "_period")
    out = grouped.agg(
        F.min_by("open", time).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", time).alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.count("*").alias("bars"),
    )
    return out.withColumnRenamed("_period", "date").select(*RESAMPLED_COLUMNS)


def trade_bars(trades: DataFrame, interval: str, time: str = "date") -> DataFrame:
    """Roll kept trade prints (see :func:`barsmith.operators.trades.kept_trades`) into OHLCV bars.

    ``open``/``close`` are the prices of the first and last trade by ``(time, trade_id)``; ``high``
    and ``low`` the extreme prices; ``volume`` the summed size and ``trades`` the number of prints.
    """
    seq = F.struct(F.col(time), F.col("trade_id"))
    grouped = trades.withColumn("_period", period_start(time, interval)).groupBy("ticker", "_period")
    out = grouped.agg(
        F.min_by("price", seq).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", seq).alias("close"),
        F.sum("size").cast("long").alias("volume"),
        F.count("*").alias("trades"),
    )
    return out.withColumnRenamed("_period", "date").select(*TRADE_BAR_COLUMNS)
