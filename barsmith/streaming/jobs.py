"""Runnable streaming jobs over a folder of landed tables.

Each job streams one landed table through its ``foreachBatch`` handler until everything present
has been processed (``availableNow``), then returns the maintained table. Progress lives in a
streaming checkpoint next to the tables it maintains, so running the same job again with the same
``root`` folder resumes where it stopped. For a continuously running deployment use
:func:`start` with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsmith.operators.watchlist import watchlist_tickers
from barsmith.session import configure_session, work_dir
from barsmith.sources import landed
from barsmith.sources import layers as store
from barsmith.sources import schemas
from barsmith.sources.layers import Layers
from barsmith.streaming.snapshots import SnapshotRefresh, read_landed, read_monthly
from barsmith.streaming.sources import stream_table, table_glob
from barsmith.streaming.trades import TradeBars


def start(
    source: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``source`` through ``handler``; drains what is available unless ``processing_time`` is given."""
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def drain(source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything currently available, then stop."""
    start(source, handler, checkpoint).awaitTermination()


def land_daily_stream(
    spark: SparkSession,
    source_path: str,
    layers: Layers,
    tickers: DataFrame | None = None,
    silver: bool = False,
    monthly_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Drain daily fetch files arriving at ``source_path`` into bronze (and silver, monthly)."""
    source = stream_table(spark, source_path, schemas.DAILY_FETCHES, max_files_per_trigger)
    handler = SnapshotRefresh(
        spark,
        layers.bronze,
        "Date",
        tickers,
        silver_path=layers.silver if silver or monthly_path else None,
        monthly_path=monthly_path,
    )
    drain(source, handler, f"{layers.root}/_checkpoints/daily")


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    """The folder a job keeps its tables and progress in: the given one, to resume there, or a new one."""
    configure_session(spark)
    return root or work_dir(spark, name)


def streaming_bronze_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land arriving daily fetches of watchlist tickers into bronze; returns bronze when drained."""
    layers = Layers(_root(spark, root, "stream-bronze"))
    tickers = watchlist_tickers(landed.read_watchlist(spark, tables_dir))
    land_daily_stream(spark, table_glob(tables_dir, "daily_fetches"), layers, tickers)
    return read_landed(spark, layers.bronze).select(*schemas.BRONZE_COLUMNS)


def streaming_silver_prices(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep silver current from arriving daily fetches; returns silver when drained."""
    layers = Layers(_root(spark, root, "stream-silver"))
    land_daily_stream(spark, table_glob(tables_dir, "daily_fetches"), layers, silver=True)
    return store.read_silver(spark, layers.silver)


def streaming_monthly_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the monthly summary current from arriving daily fetches; returns it when drained."""
    layers = Layers(_root(spark, root, "stream-monthly"))
    monthly_path = f"{layers.root}/monthly_summary"
    land_daily_stream(spark, table_glob(tables_dir, "daily_fetches"), layers, monthly_path=monthly_path)
    return read_monthly(spark, monthly_path)


def streaming_trade_bars_1m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One-minute bars from the arriving trade feed; returns the current bars when drained."""
    root = _root(spark, root, "stream-trades")
    bars = TradeBars(spark, root, "1m")
    source = stream_table(spark, table_glob(tables_dir, "trades"), schemas.TRADES, position=False)
    drain(source, bars, f"{root}/_checkpoints/trades")
    return bars.current_bars()
