"""False returns at seams between snapshots with different price adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.time import iso_text_to_ntz, utc_date
from barsmith.functions.values import is_finite, simple_return
from barsmith.operators.series import trailing


def snapshot_seam_returns(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Daily returns of silver that compare closes of two snapshots, and what they should have been.

    A bar and the ticker's previous bar form a seam if they come from different snapshot days. The
    newer of the two snapshots usually holds the older one's bar as well, restated to its own
    adjustment; with that close in place of the stored one the return is free of the adjustment.
    Seams without a usable restated close, or with an unchanged one, are left out. ``bronze`` holds
    the snapshots behind ``silver``.
    """
    bars = silver.withColumn("snapshot_date", utc_date(iso_text_to_ntz("ingested_at")))
    previous = {f"prev_{name}": (lambda w, name=name: F.lag(name).over(w)) for name in ("date", "close", "snapshot_date")}
    seams = trailing(bars, previous, halo=1).where(F.col("snapshot_date") != F.col("prev_snapshot_date"))
    later_is_older = F.col("snapshot_date") < F.col("prev_snapshot_date")
    seams = seams.withColumn("_date", F.when(later_is_older, F.col("date")).otherwise(F.col("prev_date")))
    seams = seams.withColumn("_snapshot", F.greatest("snapshot_date", "prev_snapshot_date"))

    first = F.min(F.struct("source_file", "source_row", "close"))["close"]
    restated = bronze.where(F.col("date").isNotNull()).groupBy("ticker", F.col("date").alias("_date"), F.col("snapshot_date").alias("_snapshot"))
    found = seams.join(restated.agg(first.alias("_restated")), ["ticker", "_date", "_snapshot"])
    stored = F.when(later_is_older, F.col("close")).otherwise(F.col("prev_close"))
    found = found.where(is_finite("_restated") & (F.col("_restated") > 0) & (F.col("_restated") != stored))
    right = F.when(later_is_older, simple_return(F.col("_restated"), F.col("prev_close"))).otherwise(simple_return(F.col("close"), F.col("_restated")))
    return found.withColumn("restated_return", right).select(
        "ticker", "date", "prev_date", "snapshot_date", "prev_snapshot_date", "close", "prev_close", "daily_return",
        "restated_return", (F.col("daily_return") - F.col("restated_return")).alias("false_return"))
