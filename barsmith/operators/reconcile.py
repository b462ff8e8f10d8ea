"""Fetched daily bars against the raw trade feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.time import MICROS_PER_MINUTE, day_start, micros_of_day
from barsmith.functions.values import simple_return

EXCHANGE_ZONE = "America/New_York"
SESSION = (9 * 60 + 30, 16 * 60)  # minutes of the day between which regular trading runs, the end exclusive


def exchange_time(utc: Column | str) -> Column:
    """UTC wall-clock time as wall-clock time at the exchange, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(EXCHANGE_ZONE), F.col(utc) if isinstance(utc, str) else utc)


def session_closes(trades: DataFrame) -> DataFrame:
    """Last price and summed size of each ticker's regular session; ``date`` is the exchange's calendar day."""
    regular = trades.withColumn("_time", exchange_time("date"))
    opening, closing = (minute * MICROS_PER_MINUTE for minute in SESSION)
    regular = regular.where((micros_of_day("_time") >= opening) & (micros_of_day("_time") < closing))
    return regular.groupBy("ticker", day_start("_time").alias("date")).agg(
        F.max_by("price", F.struct("ts", "trade_id")).alias("trade_close"), F.sum("size").cast("long").alias("trade_volume"))


def reconcile_daily_bars(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Both sides of every ticker and day that the trade feed covers, also where only one has it.

    ``bars`` are silver bars and ``sessions`` what :func:`session_closes` returns, stored, as it is read
    twice. A day is covered if any ticker has a regular trade on it. Columns of an absent side are null.
    """
    covered = bars.join(sessions.select("date").distinct(), "date", "left_semi")
    held = covered.select("ticker", "date", F.col("close").alias("bar_close"), F.col("volume").alias("bar_volume"))
    return held.join(sessions, ["ticker", "date"], "full").select(
        "ticker", "date", "bar_close", "trade_close", simple_return("trade_close", "bar_close").alias("close_gap"), "bar_volume", "trade_volume")
