"""Carry new snapshots into stored silver and monthly summaries without rebuilding them.

New snapshots lose to older ones, so they only add bars that no stored snapshot had. Each addition
also changes the return of the ticker's next bar. Work is therefore limited to each ticker's bars
from its earliest addition on, and only months with changed rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.time import year_month
from barsmith.functions.values import simple_return
from barsmith.operators.clean import clean_bars, rejection_reason
from barsmith.operators.monthly import monthly_summary
from barsmith.operators.series import BLOCK_ROWS, trailing
from barsmith.operators.snapshots import dedupe_snapshots
from barsmith.session import stored
from barsmith.sources import schemas
from barsmith.sources.versions import VersionedTables

# Silver, its monthly summary, and the bars that cleaning dropped: newer snapshots may not bring those back.
TABLES = {"silver": schemas.SILVER, "monthly_summary": schemas.MONTHLY, "rejected": schemas.ddl("ticker STRING, date TIMESTAMP_NTZ")}
_KEY = ["ticker", "date"]
_BAR = [name for name in schemas.SILVER_COLUMNS if name != "daily_return"]


def open_tables(spark: SparkSession, root: str) -> VersionedTables:
    """The incrementally kept tables below ``root``."""
    return VersionedTables(spark, root, TABLES)


def changed_bars(silver: DataFrame, added: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """New silver rows, and those whose return is measured anew because a new row comes before them.

    Of each ticker with new bars, only rows from the earliest one on are put in order, and the last
    row before it. ``added`` tells the new rows apart.
    """
    start = added.groupBy("ticker").agg(F.min("date").alias("_start"))
    held = silver.select(*_BAR).join(start, "ticker")
    last = held.where("date < _start").groupBy("ticker").agg(F.max_by(F.struct(*_BAR), "date").alias("bar")).select("bar.*")
    rows = held.where("date > _start").select(*_BAR).unionByName(last).withColumn("added", F.lit(False))
    rows = stored(rows.unionByName(added.select(*_BAR, F.lit(True).alias("added"))), "changed-series")
    columns = {"daily_return": lambda w: simple_return(F.col("close"), F.lag("close").over(w)), "_after": lambda w: F.lag("added").over(w)}
    return trailing(rows, columns, halo=1, block_rows=block_rows).where("added or _after").drop("_after")


def carry_snapshots(tables: VersionedTables, bronze: DataFrame) -> DataFrame:
    """Bring ``tables`` up to date with further snapshots, all newer than those they are made from.

    ``bronze`` holds these snapshots after same-day replacement. Afterwards the stored tables equal a
    full rebuild. They change all at once at the end, and not at all if the snapshots bring nothing new,
    as in a repeated run. Returns the new monthly summary of each ticker and month with changed rows,
    and in ``added_bars`` how many bars it gained.
    """
    known = tables.read("silver").select(*_KEY).unionByName(tables.read("rejected").select(*_KEY))
    fresh = stored(dedupe_snapshots(bronze.where("date is not null")).join(known, _KEY, "left_anti"), "fresh-bars")
    changed = stored(changed_bars(tables.read("silver"), clean_bars(fresh)).withColumn("month", year_month("date")), "changed-bars")
    dropped = fresh.where(rejection_reason().isNotNull()).select(*_KEY, year_month("date").alias("month"))
    # Lists of calendar months, however many bars there are.
    months_of = lambda rows: sorted(row["month"] for row in rows.select("month").distinct().collect())
    months, dropped_months = months_of(changed), months_of(dropped)
    run, summary = tables.new_run(), tables.spark.createDataFrame([], schemas.MONTHLY)
    if months:
        kept = tables.read("silver", months).join(changed.select(*_KEY), _KEY, "left_anti")
        silver = tables.write("silver", kept.unionByName(changed.select(*schemas.SILVER_COLUMNS)), year_month("date"), run)
        summary = tables.write("monthly_summary", monthly_summary(silver), F.col("year_month"), run)
    if dropped_months:
        rejected = tables.read("rejected", dropped_months).unionByName(dropped.select(*_KEY))
        tables.write("rejected", rejected, year_month("date"), run)
    if months or dropped_months:
        tables.commit(run, {"silver": months, "monthly_summary": months, "rejected": dropped_months})
    gained = changed.groupBy("ticker", F.col("month").alias("year_month")).agg(F.count(F.when(F.col("added"), 1)).alias("added_bars"))
    return summary.join(gained, ["ticker", "year_month"]).select(*schemas.MONTHLY_COLUMNS, "added_bars")
