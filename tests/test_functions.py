"""Time, period and look-back expressions, snapshot-file reading, and plan shape checks."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barsmith.functions.time import INTERVALS, PERIODS, lookback_bounds, period_start, year_month
from barsmith.operators import clean, series
from barsmith.plans import jobs
from barsmith.sources import schemas
from barsmith.sources.snapshot_files import read_snapshot_files, union_snapshots


def _one(spark, col, value, kind="TIMESTAMP_NTZ"):
    return spark.createDataFrame([(value,)], f"t {kind}").select(col.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "interval, value, start",
    [
        ("1m", "2024-11-03 06:59:59.999999", "2024-11-03 06:59:00"),
        ("5m", "2024-11-03 06:59:59", "2024-11-03 06:55:00"),
        ("1h", "2024-12-31 23:30:00", "2024-12-31 23:00:00"),
        ("90m", "2024-01-01 02:59:00", "2024-01-01 01:30:00"),
        ("90m", "2024-01-02 00:10:00", "2024-01-02 00:00:00"),
        ("1d", "2024-02-29 23:59:59", "2024-02-29 00:00:00"),
        ("1wk", "2025-01-01 12:00:00", "2024-12-30 00:00:00"),
        ("1wk", "2024-12-29 23:00:00", "2024-12-23 00:00:00"),
        ("1mo", "2024-02-29 23:00:00", "2024-02-01 00:00:00"),
        ("3mo", "2024-12-31 10:00:00", "2024-10-01 00:00:00"),
        ("3mo", "2024-04-01 00:00:00", "2024-04-01 00:00:00"),
    ],
)
def test_period_starts(spark, interval, value, start):
    got = _one(spark, period_start(F.col("t"), interval), dt.datetime.fromisoformat(value))
    assert got == dt.datetime.fromisoformat(start)


def test_every_interval_token_plans_and_unknown_raises(spark):
    for token in INTERVALS:
        assert _one(spark, period_start(F.col("t"), token), dt.datetime(2024, 5, 17, 13, 47)) is not None
    with pytest.raises(ValueError):
        period_start(F.col("t"), "7m")


def test_year_month_text(spark):
    assert _one(spark, year_month(F.col("t")), dt.datetime(2024, 3, 1, 0, 30)) == "2024-03"
    assert _one(spark, year_month(F.col("t")), None) is None


@pytest.mark.parametrize("period", PERIODS)
def test_lookback_bounds(spark, period):
    as_of = dt.datetime(2024, 3, 31, 12, 0)
    lower, inclusive, upper = lookback_bounds(period, as_of)
    row = spark.range(1).select(
        (lower if lower is not None else F.lit(None).cast("timestamp_ntz")).alias("lo"), upper.alias("hi")
    ).first()
    expected = {
        "1d": dt.datetime(2024, 3, 30, 12), "5d": dt.datetime(2024, 3, 26, 12),
        "1mo": dt.datetime(2024, 2, 29, 12), "3mo": dt.datetime(2023, 12, 31, 12),
        "6mo": dt.datetime(2023, 9, 30, 12), "1y": dt.datetime(2023, 3, 31, 12),
        "2y": dt.datetime(2022, 3, 31, 12), "5y": dt.datetime(2019, 3, 31, 12),
        "10y": dt.datetime(2014, 3, 31, 12), "ytd": dt.datetime(2024, 1, 1), "max": None,
    }[period]
    assert row["lo"] == expected and row["hi"] == as_of
    assert inclusive == (period in ("ytd", "max"))
    with pytest.raises(ValueError):
        lookback_bounds("2w", as_of)


def test_lookback_keeps_bounds(spark):
    days = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)]
    df = spark.createDataFrame([(d,) for d in days], "date TIMESTAMP_NTZ")
    got = [r["date"] for r in series.lookback(df, "1y", dt.datetime(2025, 1, 2)).orderBy("date").collect()]
    assert got == days[2:4]
    ytd = [r["date"] for r in series.lookback(df, "ytd", dt.datetime(2024, 11, 15, 12)).orderBy("date").collect()]
    assert ytd == days[:3]


def test_snapshot_files_layout_and_union(spark, scratch_dir):
    # Made-up bars in the one-file-per-snapshot layout; the second ticker's file has whole-number
    # volume stored as integers and is read apart, then stacked.
    os.makedirs(os.path.join(scratch_dir, "AAA"))
    os.makedirs(os.path.join(scratch_dir, "ints", "BBB"))
    for day, close in (("20240105", 10.0), ("20240106", 20.0)):
        table = pa.table({
            "Date": pa.array([dt.datetime(2024, 1, 4), dt.datetime(2024, 1, 5)], pa.timestamp("us")),
            "Open": [1.0, 1.0], "High": [1.0, 1.0], "Low": [1.0, 1.0], "Close": [close, close + 1],
            "Volume": [5.0, 6.0], "ticker": ["AAA", "AAA"], "ingested_at": [f"{day[:4]}-{day[4:6]}-{day[6:]}T06:00:00"] * 2,
        })
        pq.write_table(table, os.path.join(scratch_dir, "AAA", f"AAA_{day}.parquet"))
    pq.write_table(pa.table({
        "Date": pa.array([dt.datetime(2024, 1, 4)], pa.timestamp("us")), "Open": [2.0], "High": [2.0], "Low": [2.0],
        "Close": [2.0], "Volume": pa.array([7], pa.int64()), "ticker": ["BBB"], "ingested_at": ["2024-01-05T06:00:00"],
    }), os.path.join(scratch_dir, "ints", "BBB", "BBB_20240105.parquet"))

    floats = read_snapshot_files(spark, os.path.join(scratch_dir, "AAA"))
    ints_schema = schemas.ddl(
        "Date TIMESTAMP_NTZ, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume BIGINT, ticker STRING, ingested_at STRING"
    )
    ints = read_snapshot_files(spark, os.path.join(scratch_dir, "ints"), ints_schema)
    stacked = union_snapshots([floats, ints])
    assert dict(stacked.dtypes)["Volume"] == "double"
    silver = {(r["ticker"], r["date"].day): r["close"] for r in clean.silver_prices(stacked).collect()}
    # The older snapshot (tagged 20240105) supplies both bars; the newer one's restated closes lose.
    assert silver == {("AAA", 4): 10.0, ("AAA", 5): 11.0, ("BBB", 4): 2.0}


def test_snapshot_files_in_nanoseconds_reach_silver(spark, scratch_dir):
    # Made-up bars; the second time has a part below a microsecond, the third lies before 1970.
    nanos = [1_704_326_400_000_000_000, 1_704_412_800_123_456_789, -86_400_000_000_001, None]
    pq.write_table(pa.table({
        "Date": pa.array(nanos, pa.timestamp("ns")), "Open": [1.0] * 4, "High": [1.0] * 4, "Low": [1.0] * 4,
        "Close": [3.0, 4.0, 2.0, 5.0], "Volume": [5.0] * 4, "ticker": ["CCC"] * 4, "ingested_at": ["2024-01-06T06:00:00"] * 4,
    }), os.path.join(scratch_dir, "CCC_20240106.parquet"))
    schema = schemas.ddl(
        "Date BIGINT, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume DOUBLE, ticker STRING, ingested_at STRING"
    )
    bars = read_snapshot_files(spark, scratch_dir, schema)
    assert dict(bars.dtypes)["Date"] == "timestamp_ntz"
    assert {r["Close"]: r["Date"] for r in bars.collect()} == {
        3.0: dt.datetime(2024, 1, 4), 4.0: dt.datetime(2024, 1, 5, 0, 0, 0, 123456),
        2.0: dt.datetime(1969, 12, 30, 23, 59, 59, 999999), 5.0: None,
    }
    silver = {r["date"]: r["close"] for r in clean.silver_prices(bars).collect()}
    assert silver[dt.datetime(2024, 1, 4)] == 3.0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_reuse_partitioning(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("silver_prices", "enriched_prices", "monthly_summary", "return_histogram", "trade_bars_1m"):
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Deduplication keeps one copy per bar in every task before its shuffle.
    assert "WindowGroupLimit" in _plan(jobs.dedupe_snapshots(spark, tables))

    def keys(df):
        physical = _plan(df)
        return [part.split(")")[0].rsplit(",", 1)[0] for part in physical.split("hashpartitioning(")[1:]]

    # Bars are never shuffled on ticker alone: the fetch-day aggregate, deduplication per
    # (ticker, date), numbering per (ticker, month), windows per (ticker, block) and the monthly
    # aggregation per (ticker, year_month); the one ticker-only shuffle carries the
    # per-(ticker, month) counts.
    large = keys(jobs.monthly_summary(spark, tables))
    assert len([k for k in large if "," not in k]) == 1, large
    assert any("_block" in k for k in large) and any("_bucket" in k for k in large), large


def test_trade_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.trade_bars_1m(spark, os.path.join(data_root, "sf0.001")))
    read_schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "conditions" not in read_schema and "venue" not in read_schema
