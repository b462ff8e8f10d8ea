"""Properties of the pipeline that hold for any input: independence from input order and
partitioning, idempotence under repeated snapshots, independence of tickers, count identities."""

from __future__ import annotations

import os

from frames import diff_multisets, rows_of
from pyspark.sql import functions as F

from barsmith.operators import clean, monthly, reports, series, snapshots
from barsmith.plans import jobs
from barsmith.sources import landed


def _rows(df):
    return rows_of(df.toPandas())


def test_partitioning_and_row_order_do_not_matter(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = landed.read_daily_fetches(spark, tables)
    base = _rows(clean.silver_prices(snapshots.land_fetches(raw)))
    # Positions travel with the rows, so shuffling the frame into other partitions changes nothing.
    shuffled = raw.repartition(13, F.rand(seed=5)).sortWithinPartitions(F.rand(seed=9))
    assert diff_multisets(_rows(clean.silver_prices(snapshots.land_fetches(shuffled))), base) is None
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert diff_multisets(_rows(clean.silver_prices(snapshots.land_fetches(raw))), base) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_further_provider_columns_reach_enriched_prices(spark, data_root):
    raw = landed.read_daily_fetches(spark, os.path.join(data_root, "sf0.001"))
    raw = raw.withColumn("Stock Splits", F.col("Close") * 2)
    enriched = clean.enriched_prices(snapshots.land_fetches(raw, extra=("Stock Splits",)))
    assert enriched.columns[-1] == "stock_splits"
    assert enriched.count() == enriched.where("stock_splits = close * 2").count() > 0
    assert "Stock Splits" not in snapshots.land_fetches(raw).columns


def test_repeating_a_snapshot_changes_nothing(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    raw = landed.read_daily_fetches(spark, tables)
    base = _rows(clean.silver_prices(snapshots.land_fetches(raw)))
    # The same fetch delivered again (same ticker, ingested_at and positions).
    twice = raw.unionByName(raw)
    assert diff_multisets(_rows(clean.silver_prices(snapshots.land_fetches(twice))), base) is None


def test_tickers_do_not_affect_each_other(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = landed.read_daily_fetches(spark, tables)
    full = clean.silver_prices(snapshots.land_fetches(raw))
    one = raw.select("ticker").distinct().orderBy("ticker").first()["ticker"]
    alone = clean.silver_prices(snapshots.land_fetches(raw.where(F.col("ticker") == one)))
    assert diff_multisets(_rows(alone), _rows(full.where(F.col("ticker") == one))) is None


def test_count_identities(spark, data_root):
    tables = os.path.join(data_root, "odd")
    silver = jobs.silver_prices(spark, tables).cache()
    summary = monthly.monthly_summary(silver)
    assert summary.agg(F.sum("trading_days")).first()[0] == silver.count()
    finite_returns = silver.where(F.col("daily_return").isNotNull() & ~F.isnan("daily_return")).count()
    assert reports.return_histogram(silver).agg(F.sum("n")).first()[0] == finite_returns
    enriched = series.moving_averages(silver)
    assert enriched.count() == silver.count()
    per_ticker = silver.groupBy("ticker").count().collect()
    expected_ma90 = sum(max(0, r["count"] - 89) for r in per_ticker)
    assert enriched.where(F.col("ma_90").isNotNull()).count() == expected_ma90
    deduped = snapshots.dedupe_snapshots(jobs.daily_bronze(spark, tables)).count()
    assert silver.count() + jobs.rejected_bars(spark, tables).count() == deduped
    silver.unpersist()


def test_top_performers_are_at_most_three_per_month(spark, data_root):
    top = jobs.top_performers(spark, os.path.join(data_root, "odd"))
    assert top.groupBy("year_month").count().agg(F.max("count")).first()[0] <= 3
    ordered = series.sort_bars(jobs.silver_prices(spark, os.path.join(data_root, "sf0.001")), display=True)
    keys = [(r["ticker"], r["date"]) for r in ordered.select("ticker", "date").collect()]
    assert keys == sorted(keys)
