"""Compact bronze: one row for each version of a bar instead of one for each snapshot that repeats it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.snapshots import snapshot_order

VERSION_COLUMNS = ["ticker", "date", "version", "open", "high", "low", "close", "volume", "ingested_at", "valid_from", "valid_to", "snapshots"]
_VALUES = ("open", "high", "low", "close", "volume")


def bar_versions(bronze: DataFrame) -> DataFrame:
    """Each unbroken run of snapshots that agree on a bar, as one row with the run's first snapshot.

    ``bronze`` holds snapshots after same-day replacement. Null equals null and NaN equals NaN, but null
    differs from NaN. Snapshots without the bar do not end a run; values that come back after a change are a
    new version. Rows without a date are left out, and of copies within a snapshot the first counts. All
    steps share one shuffle by ticker and date, so no group is larger than the snapshots of one bar.
    """
    bar = Window.partitionBy("ticker", "date")
    landed = bronze.where("date is not null").withColumn("_first", ~F.lag("snapshot_date").over(bar.orderBy(*snapshot_order(bronze))).eqNullSafe(F.col("snapshot_date")))
    values = F.struct(*_VALUES)
    in_time = bar.orderBy("snapshot_date")
    rows = landed.where("_first").withColumn("_new", (~values.eqNullSafe(F.lag(values).over(in_time))).cast("int"))
    rows = rows.withColumn("version", F.sum("_new").over(in_time).cast("int"))
    kept = F.min_by(F.struct(*_VALUES, "ingested_at", F.col("snapshot_date").alias("valid_from")), "snapshot_date")
    runs = rows.groupBy("ticker", "date", "version").agg(kept.alias("kept"), F.count("*").alias("snapshots"))
    runs = runs.select("ticker", "date", "version", "kept.*", "snapshots")
    return runs.withColumn("valid_to", F.lead("valid_from").over(bar.orderBy("version"))).select(*VERSION_COLUMNS)


def first_versions(versions: DataFrame) -> DataFrame:
    """Bronze rows of every bar as it was first seen, from which silver is built."""
    return _as_bronze(versions.where("version = 1"))


def versions_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """Bronze rows of every bar as the newest snapshot up to ``day`` that holds it had it."""
    return _as_bronze(versions.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))))


def _as_bronze(versions: DataFrame) -> DataFrame:
    return versions.select("date", *_VALUES, "ticker", "ingested_at", F.col("valid_from").alias("snapshot_date"))
