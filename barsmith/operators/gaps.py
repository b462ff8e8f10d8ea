"""Holes in silver history, and what could fill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.clean import rejection_reason
from barsmith.operators.series import BLOCK_ROWS, trailing


def missing_bars(silver: DataFrame, bronze: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Trading days between a ticker's first and last silver bars on which it has none.

    A trading day is a date on which any ticker has a silver bar. Trading days are numbered, so a hole
    shows as a jump from one bar's number to the next, and only missing days are ever written out.
    ``reason`` is ``rejected`` if snapshots hold a row of that day, which cleaning dropped, and ``absent``
    if none does. ``recoverable`` tells whether any of those rows is valid. ``silver`` is read twice, so
    pass a stored table; ``bronze`` holds its snapshots after same-day replacement.
    """
    # One row for each trading day there ever was: some thousands, numbered in one task.
    calendar = silver.select("date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("date")))
    days = silver.select("ticker", "date").join(calendar, "date")
    jumps = trailing(days, {"_last": lambda w: F.lag("_day").over(w)}, halo=1, block_rows=block_rows).where("_day > _last + 1")
    holes = jumps.select("ticker", F.explode(F.sequence(F.col("_last") + 1, F.col("_day") - 1)).alias("_day")).join(calendar, "_day").select("ticker", "date")
    rows = bronze.where("date is not null").groupBy("ticker", "date").agg(F.max(rejection_reason().isNull()).alias("_valid"))
    return holes.join(rows, ["ticker", "date"], "left").select(
        "ticker", "date", F.when(F.col("_valid").isNull(), "absent").otherwise("rejected").alias("reason"), F.coalesce("_valid", F.lit(False)).alias("recoverable"))
