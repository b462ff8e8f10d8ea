"""Continuous landing of fetches and continuous upkeep of silver and the monthly summary.

Each micro-batch of fetch rows is handled by :class:`SnapshotRefresh` through ``foreachBatch``:

1. **Land**: the batch's rows are added to bronze in folders of their own, named after the batch,
   so rows of earlier batches are never rewritten and a stop during the write loses nothing.
   Readers keep the latest fetch per ticker and day (:func:`read_landed`). A fetch whose rows
   arrive over several batches lands together; a late fetch with an earlier ``ingested_at`` never
   replaces a later one.
2. **Silver** (optional): silver of every ticker touched by the batch is rebuilt from all of its
   snapshots and upserted by replacing that ticker's partition. A late, older snapshot therefore
   displaces rows newer snapshots supplied, and returns are recomputed.
3. **Monthly** (optional): the monthly summary of the same tickers is rebuilt from their silver
   and upserted the same way; months that lose all bars disappear.

Replaying a batch after a failure (the checkpoint replays the last uncommitted one) rewrites that
batch's own bronze folders and whole partitions derived from bronze, which gives the same tables.
Batches are numbered by the streaming checkpoint, so bronze and its checkpoint belong together.
When the stream is drained, the tables equal the batch jobs over all rows that arrived.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.clean import silver_prices
from barsmith.operators.monthly import monthly_summary
from barsmith.operators.snapshots import bronze_rows, keep_tickers, latest_fetch_per_day
from barsmith.session import ensure_checkpoint_dir
from barsmith.sources import layers as store
from barsmith.sources import schemas

log = logging.getLogger(__name__)


def land_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, bronze_path: str, time_column: str = "Date", tickers: DataFrame | None = None
) -> DataFrame:
    """Add one micro-batch of fetch rows to bronze; returns the tickers it touched."""
    ensure_checkpoint_dir(spark)
    rows = bronze_rows(batch, time_column)
    if tickers is not None:
        rows = keep_tickers(rows, tickers)
    store.write_bronze(rows, bronze_path, batch_id)
    return rows.select("ticker").distinct().checkpoint(eager=True)


def read_landed(spark: SparkSession, bronze_path: str, tickers: DataFrame | None = None) -> DataFrame:
    """Continuously landed bronze: the latest fetch per ticker and day over all batches."""
    bronze = store.read_bronze(spark, bronze_path).select(*[f.name for f in schemas.BRONZE.fields])
    return latest_fetch_per_day(bronze if tickers is None else store.only_tickers(bronze, tickers))


def rebuild_silver(spark: SparkSession, bronze_path: str, silver_path: str, tickers: DataFrame) -> None:
    """Rebuild and upsert the silver of ``tickers`` from all of their stored snapshots."""
    store.write_silver(spark, silver_prices(read_landed(spark, bronze_path, tickers)), silver_path, tickers)


def rebuild_monthly(spark: SparkSession, silver_path: str, monthly_path: str, tickers: DataFrame) -> None:
    """Rebuild and upsert the monthly summary of ``tickers`` from their stored silver."""
    silver = store.read_silver(spark, silver_path, tickers)
    store.replace_ticker_partitions(spark, monthly_summary(silver), monthly_path, tickers, schemas.MONTHLY)


def read_monthly(spark: SparkSession, monthly_path: str) -> DataFrame:
    """The continuously maintained monthly summary."""
    if not store.path_exists(spark, monthly_path):
        return spark.createDataFrame([], schemas.MONTHLY)
    return spark.read.schema(schemas.MONTHLY).parquet(monthly_path).where("trading_days is not null").select(*schemas.MONTHLY_COLUMNS)


class SnapshotRefresh:
    """``foreachBatch`` handler: land fetches, then optionally upsert silver and the monthly summary."""

    def __init__(
        self,
        spark: SparkSession,
        bronze_path: str,
        time_column: str = "Date",
        tickers: DataFrame | None = None,
        silver_path: str | None = None,
        monthly_path: str | None = None,
    ) -> None:
        if monthly_path and not silver_path:
            raise ValueError("the monthly summary is maintained from silver; give silver_path too")
        self.spark = spark
        self.bronze_path = bronze_path
        self.time_column = time_column
        self.tickers = tickers
        self.silver_path = silver_path
        self.monthly_path = monthly_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched = land_batch(self.spark, batch, batch_id, self.bronze_path, self.time_column, self.tickers)
        if self.silver_path is None:
            return
        rebuild_silver(self.spark, self.bronze_path, self.silver_path, touched)
        if self.monthly_path is not None:
            rebuild_monthly(self.spark, self.silver_path, self.monthly_path, touched)
        log.info("micro-batch %d applied", batch_id)
