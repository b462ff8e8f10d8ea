"""Price history on one basis, risk, gaps and reconciliation: hand-worked cases and brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from frames import diff_multisets
from pyspark.sql import functions as F

from barsmith.operators import gaps, reconcile, risk
from barsmith.plans import jobs
from barsmith.sources import snapshot_files

DAY = dt.datetime(2024, 1, 1)
BRONZE = ("date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, ticker STRING, ingested_at STRING, "
          "snapshot_date DATE, source_file STRING, source_row BIGINT")


def day(number: int) -> dt.datetime:
    return DAY + dt.timedelta(days=number)


def snapshot(ticker, taken, closes, scale=1.0):
    """Bronze rows of one snapshot; ``closes`` maps day numbers to closes."""
    return [(None if n is None else day(n), *[None if c is None else c * scale] * 4, 5.0, ticker, "", day(taken).date(), "f", 1000 * taken + at)
            for at, (n, c) in enumerate(closes.items())]


@pytest.mark.parametrize("block", [None, "dayofyear(date)", "dayofyear(date) div 4"])
def test_risk_report_equals_brute_force(spark, block):
    rng = random.Random(3)
    rows = []
    for ticker in "ABC":
        close = 10.0
        for n in range(50):
            change = rng.uniform(-0.3, 0.3) if rng.random() < 0.9 else None
            close *= 1 + (change or 0)
            rows.append((ticker, day(n), close, day(30 if n < 30 else 60).date(), None if n in (0, 30) else change))
    rows += [("D", day(3), 5.0, DAY.date(), None), ("E", day(1), 5.0, DAY.date(), None), ("E", day(2), 4.0, DAY.date(), -0.2)]
    market = {n: [r for _, d, _, _, r in rows if d == day(n) and r is not None] for n in range(50)}
    mean = lambda xs: sum(xs) / len(xs)
    expected = []
    for ticker in "ABCDE":
        own = [(d, c, b, r) for t, d, c, b, r in rows if t == ticker]
        pairs = [(r, mean(market[(d - DAY).days])) for d, _, _, r in own if r is not None]
        fall = min(c / max(x for e, x, f, _ in own if e <= d and f == b) - 1 for d, c, b, _ in own)
        if len(pairs) > 1:
            mr, mm = mean([r for r, _ in pairs]), mean([m for _, m in pairs])
            spread, shared = sum((r - mr) ** 2 for r, _ in pairs), sum((r - mr) * (m - mm) for r, m in pairs)
            expected.append((ticker, len(pairs), math.sqrt(spread / (len(pairs) - 1)), fall, shared / sum((m - mm) ** 2 for _, m in pairs)))
        else:
            expected.append((ticker, len(pairs), None, fall, None))
    prices = spark.createDataFrame(rows, "ticker STRING, date TIMESTAMP_NTZ, close DOUBLE, basis_date DATE, daily_return DOUBLE")
    assert diff_multisets([tuple(r) for r in risk.risk_report(prices, F.expr(block) if block else None).collect()], expected) is None


def test_index_level_survives_a_total_loss(spark):
    rows = [("A", day(1), 0.5), ("B", day(1), 0.1), ("A", day(2), -1.0), ("B", day(2), None), ("A", day(3), 0.2), ("Z", day(1), 9.0)]
    prices = spark.createDataFrame(rows, "ticker STRING, date TIMESTAMP_NTZ, daily_return DOUBLE")
    lists = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "x"), ("b", "y"), ("B", "X "), (None, "x")], "ticker STRING, list_name STRING")
    found = [tuple(r) for r in risk.watchlist_performance(prices, lists).collect()]
    assert diff_multisets(found, [("x", day(1), 2, 0.3, 1.3), ("x", day(2), 1, -1.0, 0.0), ("x", day(3), 1, 0.2, 0.0), ("X ", day(1), 1, 0.1, 1.1)]) is None


def test_missing_bars_and_their_reasons(spark):
    silver = spark.createDataFrame([("A", day(n)) for n in range(0, 10)] + [("B", day(n)) for n in (1, 2, 6)] + [("C", day(20))], "ticker STRING, date TIMESTAMP_NTZ")
    bronze = snapshot("B", 10, {1: 1.0, 3: None, 4: -1.0, None: 1.0}) + snapshot("B", 20, {4: 1.0, 9: 1.0})
    found = gaps.missing_bars(silver, spark.createDataFrame(bronze, BRONZE), block_rows=2)
    assert sorted((r.ticker, (r.date - DAY).days, r.reason, r.recoverable) for r in found.collect()) == [("B", 3, "rejected", False), ("B", 4, "rejected", True), ("B", 5, "absent", False)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan


def test_sessions_follow_daylight_saving(spark):
    # 9:30 in New York is 14:30 UTC in winter and 13:30 in summer; clocks change on 10 March and 3 November 2024.
    times = [("2024-03-08 14:29:59.999999", 1), ("2024-03-08 14:30:00", 2), ("2024-03-11 13:30:00", 3), ("2024-03-11 19:59:59.999999", 4), ("2024-03-11 20:00:00", 5),
             ("2024-11-01 13:30:00", 6), ("2024-11-04 13:30:00", 7), ("2024-11-04 20:59:59", 8)]
    trades = spark.createDataFrame([("A", dt.datetime.fromisoformat(t), float(n), n, n) for t, n in times], "ticker STRING, date TIMESTAMP_NTZ, price DOUBLE, size BIGINT, trade_id BIGINT")
    sessions = reconcile.session_closes(trades.withColumn("ts", F.col("date")))
    assert sorted((r.date.isoformat()[:10], r.trade_close, r.trade_volume) for r in sessions.collect()) == [("2024-03-08", 2.0, 2), ("2024-03-11", 4.0, 7), ("2024-11-01", 6.0, 6), ("2024-11-04", 8.0, 8)]
    bars = spark.createDataFrame([("A", dt.datetime(2024, 3, 8), 4.0, 9), ("B", dt.datetime(2024, 3, 8), 1.0, 1), ("B", dt.datetime(2024, 3, 9), 1.0, 1)], "ticker STRING, date TIMESTAMP_NTZ, close DOUBLE, volume BIGINT")
    found = {(r.ticker, r.date.day, r.date.month): (r.bar_close, r.trade_close, r.close_gap, r.bar_volume, r.trade_volume) for r in reconcile.reconcile_daily_bars(bars, sessions).collect()}
    assert found == {("A", 8, 3): (4.0, 2.0, -0.5, 9, 2), ("B", 8, 3): (1.0, None, None, 1, None), ("A", 11, 3): (None, 4.0, None, None, 7), ("A", 1, 11): (None, 6.0, None, None, 6), ("A", 4, 11): (None, 8.0, None, None, 8)}


def test_files_of_different_makes_give_equal_rows(spark, scratch_dir):
    times = [dt.datetime(2023, 7, 4), None, dt.datetime(2023, 7, 6, 1, 2, 3, 456789)]
    kinds = {
        "offset": pa.array(["2023-07-03T19:00:00-05:00", None, "2023-07-05T20:02:03.456789-05:00"]),
        "plain": pa.array(["2023-07-04 00:00:00", None, "2023-07-06T01:02:03.456789"]),
        "nanos": pa.array(times, pa.timestamp("ns")),
        "zone": pa.array(times, pa.timestamp("us", "America/New_York")),
        "seconds": pa.array([None if t is None else t.replace(microsecond=0) for t in times], pa.timestamp("s")),
    }
    for at, (kind, time) in enumerate(kinds.items()):
        volume = pa.array([1, 2, None], pa.int64()) if at % 2 else pa.array([1.0, 2.0, None])
        more = {"Split Ratio": pa.array([0, 0, 2])} if at % 2 else {}
        os.makedirs(f"{scratch_dir}/mixed/{kind}")
        pq.write_table(pa.table({"Datetime" if kind == "zone" else "Date": time, "Open": [1.0] * 3, "High": [1.0] * 3, "Low": [1.0] * 3, "Close": [1.0, math.nan, 3.0],
                                 "Volume": volume, "ticker": [f"00{at}"] * 3, "ingested_at": ["2023-07-07T00:00:00"] * 3, **more}), f"{scratch_dir}/mixed/{kind}/a.parquet", version="2.6")
    found = snapshot_files.read_mixed_snapshots(spark, f"{scratch_dir}/mixed", ("Split Ratio",)).orderBy("ticker", "source_row").collect()
    for at, kind in enumerate(kinds):
        rows = [r for r in found if r.ticker == f"00{at}"]
        assert [r.Date for r in rows] == (times if kind != "seconds" else [times[0], None, times[2].replace(microsecond=0)])
        assert [r.Volume for r in rows] == [1.0, 2.0, None] and [r["Split Ratio"] for r in rows] == ([0.0, 0.0, 2.0] if at % 2 else [None] * 3)


def test_time_text_that_cannot_be_read_fails(spark, scratch_dir):
    # Deliberately unreadable time text.
    os.makedirs(f"{scratch_dir}/bad")
    pq.write_table(pa.table({"Date": ["4 July"], "ticker": ["A"], "ingested_at": ["2023-07-07T00:00:00"]}), f"{scratch_dir}/bad/a.parquet")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        snapshot_files.read_mixed_snapshots(spark, f"{scratch_dir}/bad").collect()


def test_rows_of_large_files_spread_over_tasks(spark, scratch_dir):
    # One file in four is a hundred times longer than the others.
    for at in range(64):
        n = 1000 if at % 4 == 0 else 10
        pq.write_table(pa.table({"Date": pa.array([day(i) for i in range(n)], pa.timestamp("us")), **{name: [1.0] * n for name in ("Open", "High", "Low", "Close", "Volume")},
                                 "ticker": [f"T{at}"] * n, "ingested_at": ["2027-01-01T00:00:00"] * n}), f"{scratch_dir}/T{at}_20270101.parquet")
    # The list of fetches turns out small only while the query runs, as with many files.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    bronze = jobs.bronze_of_files(spark, scratch_dir)
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = [r["count"] for r in bronze.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sum(rows) == 16 * 1000 + 48 * 10
    assert max(rows) < sum(rows) / 4
