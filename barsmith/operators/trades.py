"""Trade prints from a consolidated feed: redelivery handling and validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import utc_wall_clock

# Columns the bar jobs need; venue and conditions (which can be thousands of characters long)
# are pruned at the scan.
TRADE_COLUMNS = ["trade_id", "ticker", "ts", "price", "size", "received_at"]


def copy_order() -> list:
    """Which copy of a redelivered trade counts: earliest arrival, then smallest (ts, price, size)."""
    return [
        F.col("received_at").asc(),
        F.col("ts").asc(),
        F.col("price").asc(),
        F.col("size").asc_nulls_last(),
    ]


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per ``trade_id``: the copy that arrived first (see :func:`copy_order`).

    A shuffle on ``trade_id`` spreads a hot ticker's prints evenly; each group holds only the
    copies of one trade.
    """
    w = Window.partitionBy("trade_id").orderBy(*copy_order())
    return trades.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def valid_trades(trades: DataFrame) -> DataFrame:
    """Prints with ``price > 0`` and a non-NULL, non-negative ``size``."""
    return trades.where((F.col("price") > 0) & F.col("size").isNotNull() & (F.col("size") >= 0))


def kept_trades(trades: DataFrame) -> DataFrame:
    """Trades that count toward bars: deduplicated first, then validated.

    Adds ``date``, the execution time as UTC wall-clock ``TIMESTAMP_NTZ``.
    """
    deduped = dedupe_trades(trades.select(*TRADE_COLUMNS))
    return valid_trades(deduped).withColumn("date", utc_wall_clock("ts"))
