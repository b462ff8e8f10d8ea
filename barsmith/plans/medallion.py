"""The medallion refresh: landed fetches -> bronze -> silver -> gold -> published SQL tables.

Each stage is a plain function that reads the layer stored before it and ends in a write, so any
subset of stages can run alone, and a stopped run is repaired by running it again: every stage
rewrites the same partitions from the same input. Stages always run in the fixed order of
:data:`STAGES`, whatever order they are requested in.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.clean import silver_prices
from barsmith.operators.monthly import monthly_summary, top_performers
from barsmith.operators.reports import table_row_counts
from barsmith.operators.series import moving_averages
from barsmith.operators.snapshots import bronze_columns, land_fetches
from barsmith.operators.watchlist import missing_tickers, watchlist_tickers
from barsmith.sources import layers as store
from barsmith.sources.layers import Layers
from barsmith.sources.schemas import TABLE_COUNTS

log = logging.getLogger(__name__)

STAGES = ("ingest", "silver", "gold", "publish")
GOLD_NAMES = ("enriched_prices", "monthly_summary", "top_performers")


def warn_missing_tickers(watchlist: DataFrame, fetches: DataFrame) -> list[str]:
    """Log a warning for each watchlist ticker without any fetched row, and return them.

    The list is bounded by the configured watchlist, so it is collected to the driver.
    """
    missing = [r["ticker"] for r in missing_tickers(watchlist, fetches).select("ticker").collect()]
    for ticker in sorted(missing):
        log.warning("no fetched bars for watchlist ticker %r; skipped", ticker)
    return missing


def ingest_stage(
    spark: SparkSession, fetches: DataFrame, watchlist: DataFrame, bronze_path: str, time_column: str = "Date"
) -> DataFrame:
    """Land the watchlist tickers' fetches as bronze snapshots, one per ticker and UTC day.

    ``fetches`` is read with a declared schema (see ``barsmith.sources.landed``). The latest fetch
    of a day replaces earlier ones, also across runs, because each ``(snapshot_date, ticker)``
    partition is overwritten as a whole. Returns the landed rows (public bronze columns).
    """
    warn_missing_tickers(watchlist, fetches)
    bronze = land_fetches(fetches, time_column, watchlist_tickers(watchlist))
    store.write_bronze(bronze, bronze_path)
    return bronze_columns(bronze)


def silver_stage(spark: SparkSession, layers: Layers, watchlist: DataFrame) -> DataFrame:
    """Rebuild silver for the watchlist tickers that have bronze, from all their snapshots.

    Only the bronze partitions of watchlist tickers are read;
    each processed ticker's silver partition is replaced, also when it ends empty; silver of every
    other ticker is left untouched. Returns the whole stored silver layer.
    """
    tickers = watchlist_tickers(watchlist)
    bronze = store.only_tickers(store.read_bronze(spark, layers.bronze), tickers)
    processed = bronze.select("ticker").distinct()
    store.write_silver(spark, silver_prices(bronze), layers.silver, processed)
    return store.read_silver(spark, layers.silver)


def gold_stage(spark: SparkSession, layers: Layers, watchlist: DataFrame) -> bool:
    """Rebuild and wholly replace the three gold tables from stored silver of watchlist tickers.

    Stored returns are used as they are. With no silver for any listed ticker nothing is written
    and the old gold stays. ``top_performers`` is ranked from the ``monthly_summary`` just written,
    so the monthly aggregation runs once. Returns whether gold was written.
    """
    silver = store.read_silver(spark, layers.silver, watchlist_tickers(watchlist))
    if silver.isEmpty():
        log.warning("no silver for any watchlist ticker; gold left as it is")
        return False
    store.write_gold(moving_averages(silver), layers.gold("enriched_prices"))
    store.write_gold(monthly_summary(silver), layers.gold("monthly_summary"))
    monthly = store.read_gold(spark, layers, "monthly_summary")
    store.write_gold(top_performers(monthly), layers.gold("top_performers"))
    return True


def publish_stage(spark: SparkSession, layers: Layers) -> DataFrame:
    """Publish every stored gold table as a SQL table; returns ``table_name, row_count``."""
    return table_row_counts(spark, store.publish_tables(spark, layers))


def gold_counts(spark: SparkSession, layers: Layers) -> DataFrame:
    """Row counts of the stored gold tables."""
    return table_row_counts(spark, {n: store.read_gold(spark, layers, n) for n in GOLD_NAMES})


def run_refresh(
    spark: SparkSession,
    layers: Layers,
    fetches: DataFrame,
    watchlist: DataFrame,
    stages: Iterable[str] = STAGES,
) -> DataFrame:
    """Run the requested stages in the fixed order and return every stored table's row count.

    Each stage's duration and row counts are logged. The returned frame has one row per stored
    table (``bronze``, ``silver`` and the three gold tables), built from the counts taken for the
    log; tables no requested stage touched are counted as stored.
    """
    requested = set(stages)
    unknown = requested - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown))}")
    counts: dict[str, int] = {}
    for stage in STAGES:
        if stage not in requested:
            continue
        started = time.monotonic()
        if stage == "ingest":
            ingest_stage(spark, fetches, watchlist, layers.bronze)
            found = {"bronze": store.read_bronze(spark, layers.bronze).count()}
        elif stage == "silver":
            found = {"silver": silver_stage(spark, layers, watchlist).count()}
        elif stage == "gold":
            gold_stage(spark, layers, watchlist)
            found = _collect_counts(gold_counts(spark, layers))
        else:
            found = _collect_counts(publish_stage(spark, layers))
        counts.update(found)
        log.info("stage %s done in %.1f s; rows: %s", stage, time.monotonic() - started, found)
    stored = {
        "bronze": lambda: store.read_bronze(spark, layers.bronze),
        "silver": lambda: store.read_silver(spark, layers.silver),
        **{n: (lambda n=n: store.read_gold(spark, layers, n)) for n in GOLD_NAMES},
    }
    for name, read in stored.items():
        if name not in counts:
            counts[name] = read().count()
    return spark.createDataFrame([(name, int(counts[name])) for name in stored], TABLE_COUNTS)


def _collect_counts(df: DataFrame) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in df.collect()}
