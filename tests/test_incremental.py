"""Incrementally kept tables against full rebuilds, and runs that stop or repeat."""

from __future__ import annotations

import os

import pytest
from frames import diff_multisets, rows_of
from pyspark.sql import functions as F

from barsmith.operators.clean import silver_prices
from barsmith.operators.monthly import monthly_summary
from barsmith.plans import incremental, jobs
from barsmith.sources.schemas import SILVER_COLUMNS


@pytest.fixture(scope="module")
def bronze(spark, data_root):
    return jobs.stored(jobs.daily_bronze(spark, os.path.join(data_root, "odd")), "bronze")


def same(one, other) -> None:
    assert diff_multisets(rows_of(one.toPandas()), rows_of(other.toPandas())) is None


def test_days_carried_one_after_another_equal_a_rebuild(spark, bronze, scratch_dir):
    tables = incremental.open_tables(spark, scratch_dir)
    days = sorted(row[0] for row in bronze.select("snapshot_date").distinct().collect())
    cuts = [days[len(days) // 2], days[-3], days[-2], days[-1]]
    for after, day in zip([None, *cuts], cuts):
        new = F.col("snapshot_date") <= F.lit(day)
        before = tables.months()
        incremental.carry_snapshots(tables, bronze.where(new if after is None else new & (F.col("snapshot_date") > F.lit(after))))
        rebuilt = silver_prices(bronze.where(new)).select(*SILVER_COLUMNS)
        same(tables.read("silver").select(*SILVER_COLUMNS), rebuilt)
        same(tables.read("monthly_summary"), monthly_summary(rebuilt))
    # The last day leaves most months as they were.
    now = tables.months()["silver"]
    assert sum(now[month] != run for month, run in before["silver"].items()) < len(now) / 2
    # Repeating it changes nothing.
    version = tables.version()
    assert incremental.carry_snapshots(tables, bronze.where(F.col("snapshot_date") == F.lit(days[-1]))).isEmpty()
    assert tables.version() == version


def test_a_run_that_stops_leaves_the_old_tables(spark, bronze, scratch_dir, monkeypatch):
    tables = incremental.open_tables(spark, scratch_dir)
    newest = bronze.agg(F.max("snapshot_date")).first()[0]
    old, new = bronze.where(F.col("snapshot_date") < F.lit(newest)), bronze.where(F.col("snapshot_date") == F.lit(newest))
    incremental.carry_snapshots(tables, old)
    expected = silver_prices(old).select(*SILVER_COLUMNS)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental.VersionedTables, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.carry_snapshots(tables, new)
    same(tables.read("silver").select(*SILVER_COLUMNS), expected)
    # The next run takes over.
    incremental.carry_snapshots(tables, new)
    same(tables.read("silver").select(*SILVER_COLUMNS), silver_prices(bronze).select(*SILVER_COLUMNS))


def test_no_snapshots(spark, bronze, scratch_dir):
    tables = incremental.open_tables(spark, scratch_dir)
    assert incremental.carry_snapshots(tables, bronze.limit(0)).isEmpty() and tables.version() == 0 and tables.read("silver").isEmpty()
