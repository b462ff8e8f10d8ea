"""Hand-worked cases: snapshot order, cleaning, returns, moving averages, ranking, time zones,
histogram edges and chart matrices. All rows are built here; tickers are made-up symbols."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barsmith.operators import clean, monthly, reports, series, snapshots
from barsmith.sources import schemas

NAN = float("nan")


def fetch_rows(spark, rows):
    """Provider-shaped daily fetch rows: (ingested_at, date, open, high, low, close, volume)."""
    data = [
        (dt.datetime.fromisoformat(d) if d else None, o, h, lo, c, v, t, ing)
        for (t, ing, d, o, h, lo, c, v) in rows
    ]
    df = spark.createDataFrame(data, schemas.DAILY_FETCHES)
    # Row positions as the landed table would carry them: input order.
    return df.withColumns({"source_file": F.lit("fetches"), "source_row": F.monotonically_increasing_id()})


H1 = [
    ("AAA", "2024-01-06T06:00:00", "2024-01-02", 99.0, 101.0, 98.0, 100.0, 1000.0),
    ("AAA", "2024-01-06T06:00:00", "2024-01-03", 100.0, 111.0, 99.0, 110.0, 2000.0),
    ("AAA", "2024-01-06T06:00:00", "2024-01-04", 110.0, 112.0, 108.0, None, 1500.0),
    ("AAA", "2024-01-06T06:00:00", "2024-01-05", 110.0, 110.0, 0.0, 0.0, 500.0),
    ("AAA", "2024-02-02T06:00:00", "2024-01-03", 50.0, 56.0, 49.0, 55.0, 4000.0),
    ("AAA", "2024-02-02T06:00:00", "2024-01-04", 110.0, 112.0, 108.0, 111.0, 1500.0),
    ("AAA", "2024-02-02T06:00:00", "2024-01-08", 110.0, 133.0, 109.0, 132.0, 0.0),
    ("AAA", "2024-02-02T06:00:00", "2024-01-09", 121.0, 125.0, 120.0, 124.0, -1.0),
    ("AAA", "2024-02-02T06:00:00", "2024-01-10", 121.0, 125.0, 120.0, NAN, 100.0),
    ("AAA", "2024-02-02T06:00:00", "2024-02-01", 120.0, 121.0, 96.0, 99.0, 3000.0),
]


def test_snapshots_to_monthly_summary(spark):
    bronze = snapshots.land_fetches(fetch_rows(spark, H1))
    silver = clean.silver_prices(bronze)
    got = {r["date"].date().isoformat(): r["daily_return"] for r in silver.collect()}
    assert set(got) == {"2024-01-02", "2024-01-03", "2024-01-08", "2024-02-01"}
    assert got["2024-01-02"] is None
    assert got["2024-01-03"] == pytest.approx(0.1)
    assert got["2024-01-08"] == pytest.approx(0.2)
    assert got["2024-02-01"] == pytest.approx(-0.25)

    rows = {r["year_month"]: r for r in monthly.monthly_summary(silver).collect()}
    jan, feb = rows["2024-01"], rows["2024-02"]
    assert (jan["open"], jan["close"], jan["high"], jan["low"]) == (99.0, 132.0, 133.0, 98.0)
    assert jan["avg_volume"] == pytest.approx(1000.0) and jan["total_volume"] == 3000
    assert jan["avg_daily_return"] == pytest.approx(0.15)
    assert jan["volatility"] == pytest.approx(0.070711, abs=1e-6)
    assert jan["trading_days"] == 3 and jan["monthly_return"] == pytest.approx(0.333333, abs=1e-6)
    assert (feb["open"], feb["close"], feb["high"], feb["low"]) == (120.0, 99.0, 121.0, 96.0)
    assert feb["volatility"] is None and feb["trading_days"] == 1
    assert feb["monthly_return"] == pytest.approx(-0.175)


def test_rejected_and_silver_partition_the_deduplicated_rows(spark):
    bronze = snapshots.land_fetches(fetch_rows(spark, H1))
    deduped = snapshots.dedupe_snapshots(bronze).count()
    rejected = {r["date"].date().isoformat(): r["reason"] for r in clean.rejected_bars(bronze).collect()}
    assert rejected == {"2024-01-04": "missing", "2024-01-05": "invalid", "2024-01-09": "invalid", "2024-01-10": "missing"}
    assert clean.silver_prices(bronze).count() + len(rejected) == deduped


def test_same_day_refetch_replaces_earlier_fetch(spark):
    rows = [
        ("BBB", "2024-03-01T14:00:00", "2024-02-28", 1.0, 1.0, 1.0, 1.0, 10.0),
        ("BBB", "2024-03-01T14:00:00", "2024-02-29", 1.0, 1.0, 1.0, 1.0, 10.0),
        # A later fetch the same UTC day lacks 02-29: that bar is gone from the day's snapshot.
        ("BBB", "2024-03-01T21:30:00.250000", "2024-02-28", 2.0, 2.0, 2.0, 2.0, 20.0),
        ("BBB", "2024-03-01T21:30:00.250000", "2024-02-28", 2.0, 2.0, 2.0, 2.0, 20.0),
        ("BBB", "2024-03-02T01:00:00", "2024-02-29", 3.0, 3.0, 3.0, 3.0, 30.0),
    ]
    bronze = snapshots.land_fetches(fetch_rows(spark, rows)).collect()
    fetches = sorted((r["ingested_at"], r["date"].day) for r in bronze)
    assert fetches == [
        ("2024-03-01T21:30:00.250000", 28),
        ("2024-03-01T21:30:00.250000", 28),
        ("2024-03-02T01:00:00", 29),
    ]


def test_first_row_of_a_snapshot_wins_and_null_date_is_one_key(spark):
    rows = [
        ("CCC", "2024-01-02T10:00:00", "2024-01-01", 1.0, 1.0, 1.0, 5.0, 1.0),
        ("CCC", "2024-01-02T10:00:00", "2024-01-01", 1.0, 1.0, 1.0, 4.0, 1.0),
        ("CCC", "2024-01-02T10:00:00", None, 1.0, 1.0, 1.0, 7.0, 1.0),
        ("CCC", "2024-01-02T10:00:00", None, 1.0, 1.0, 1.0, 6.0, 1.0),
    ]
    deduped = snapshots.dedupe_snapshots(snapshots.land_fetches(fetch_rows(spark, rows))).collect()
    closes = sorted((r["date"] is None, r["close"]) for r in deduped)
    assert closes == [(False, 5.0), (True, 7.0)]


def test_moving_average_warm_up(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("LONG", start + dt.timedelta(days=2 * i), float(i)) for i in range(1, 101)]
    rows += [("SHORT", start + dt.timedelta(days=i), float(i)) for i in range(1, 7)]
    df = spark.createDataFrame(rows, "ticker STRING, date TIMESTAMP_NTZ, close DOUBLE")
    got = {(r["ticker"], int(r["close"])): r for r in series.moving_averages(df).collect()}
    for n in (7, 30, 90):
        for i in range(1, 101):
            value = got[("LONG", i)][f"ma_{n}"]
            if i < n:
                assert value is None
            else:
                assert value == pytest.approx(i - (n - 1) / 2)
    assert got[("LONG", 7)]["ma_7"] == pytest.approx(4.0)
    assert got[("LONG", 30)]["ma_30"] == pytest.approx(15.5)
    assert got[("LONG", 90)]["ma_90"] == pytest.approx(45.5)
    assert all(got[("SHORT", i)][f"ma_{n}"] is None for i in range(1, 7) for n in (7, 30, 90))


def test_ranking_infinite_first_and_ties_by_ticker(spark):
    bars = [(t, dt.datetime(2024, 5, 2), o, 20.0, 0.0, c, 1, None) for t, o, c in
            [("A", 0.0, 5.0), ("B", 10.0, 12.0), ("D", 10.0, 11.0), ("C", 10.0, 11.0), ("E", 10.0, 9.0)]]
    df = spark.createDataFrame(bars, "ticker STRING, date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, "
                                     "close DOUBLE, volume BIGINT, daily_return DOUBLE")
    top = monthly.top_performers(monthly.monthly_summary(df), n=3).collect()
    assert sorted(r["ticker"] for r in top) == ["A", "B", "C"]
    assert [r["monthly_return"] for r in top if r["ticker"] == "A"] == [math.inf]
    assert monthly.top_performers(monthly.monthly_summary(df), n=0).count() == 0
    with pytest.raises(ValueError):
        monthly.top_performers(monthly.monthly_summary(df), n=-1)


def test_names_and_time_zones(spark):
    df = spark.createDataFrame(
        [("2024-01-31T19:30:00-05:00", 1.0, "X"), ("2024-03-01 10:00:00", 2.0, "X")],
        "Datetime STRING, `Adj Close` DOUBLE, ticker STRING",
    )
    instants = df.withColumn("Datetime", F.to_timestamp("Datetime"))
    out = clean.resolve_time_column(clean.normalize_columns(instants))
    assert out.columns == ["date", "adj_close", "ticker"]
    # The session zone does not change the conversion of instants.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = out.select("date", F.col("date").cast("string").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0]["date"] == dt.datetime(2024, 2, 1, 0, 30)
    naive = clean.resolve_time_column(clean.normalize_columns(
        spark.createDataFrame([("2024-03-01T10:00:00",)], "Date STRING"))).first()["date"]
    assert naive == dt.datetime(2024, 3, 1, 10, 0)
    bad = clean.resolve_time_column(spark.createDataFrame([("not a time",)], "date STRING"))
    with pytest.raises(Exception):
        bad.collect()
    with pytest.raises(ValueError):
        clean.normalize_columns(spark.createDataFrame([(1, 2)], "`A b` INT, `a B` INT"))
    with pytest.raises(ValueError, match="close"):
        clean.prepare_bronze(spark.createDataFrame([(None, "T")], "date TIMESTAMP_NTZ, ticker STRING"))


def _returns(spark, by_ticker):
    rows = [(t, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), r) for t, rs in by_ticker.items() for i, r in enumerate(rs)]
    return spark.createDataFrame(rows, "ticker STRING, date TIMESTAMP_NTZ, daily_return DOUBLE")


def test_histogram_edges_and_empty_bins(spark):
    df = _returns(spark, {"P": [0.0, 0.01, 0.02, 0.03, 0.04]})
    got = sorted((r["bin"], r["n"]) for r in reports.return_histogram(df, bins=4).collect())
    assert got == [(0, 1), (1, 1), (2, 1), (3, 2)]

    flat = _returns(spark, {"Q": [0.02, 0.02, 0.02], "ONE": [None]})
    rows = reports.return_histogram(flat, bins=40).collect()
    assert {r["ticker"] for r in rows} == {"Q"} and len(rows) == 40
    hit = [r for r in rows if r["n"]]
    assert [(r["bin"], r["n"]) for r in hit] == [(20, 3)]
    lo = min(r["lo"] for r in rows)
    hi = max(r["hi"] for r in rows)
    assert (lo, hi) == (pytest.approx(1.5), pytest.approx(2.5))


def test_histogram_counts_sum_to_returns(spark):
    values = [(-0.031 + 0.0007 * i) * (1 if i % 3 else -1.5) for i in range(200)] + [float("inf"), NAN]
    df = _returns(spark, {"R": values})
    rows = reports.return_histogram(df).collect()
    assert sum(r["n"] for r in rows) == 200
    assert max(r["hi"] for r in rows) == pytest.approx(max(v * 100 for v in values[:200]))


def _monthly_rows(spark, spec):
    rows = []
    for ticker, months in spec.items():
        for ym in months:
            rows.append((ticker, ym, 1.0, 1.1, 1.2, 0.9, 2_000_000.0, 10, 0.0, 0.0, 5, 0.1))
    return spark.createDataFrame(rows, schemas.MONTHLY)


def test_pivots_keep_inactive_rows_in_heatmap_only(spark):
    months = [f"{2023 + (m // 12)}-{m % 12 + 1:02d}" for m in range(14)]
    df = _monthly_rows(spark, {"AAA": months, "BRK.B": months[-2:], "OLD": months[:1]})
    heat = reports.return_heatmap(df).collect()
    assert len(heat) == 3 * 12
    assert all(r["return_pct"] is None for r in heat if r["ticker"] == "OLD")
    assert sorted({r["year_month"] for r in heat}) == months[-12:]
    vol = reports.volume_pivot(df).collect()
    assert {r["ticker"] for r in vol} == {"AAA", "BRK.B"} and len(vol) == 12
    assert {r["avg_volume_m"] for r in vol if r["ticker"] == "AAA"} == {2.0}
    wide = reports.wide(reports.volume_pivot(df), "year_month", "ticker", "avg_volume_m")
    assert wide.columns == ["year_month", "AAA", "BRK.B"] and wide.count() == 6


def test_reports_over_monthly(spark):
    df = _monthly_rows(spark, {t: ["2024-01", "2024-02"] for t in "ABCDEFGH"})
    assert reports.latest_month(df).first()["m"] == "2024-02"
    assert reports.latest_month(df.limit(0)).first()["m"] is None
    assert [r["ticker"] for r in reports.latest_monthly_rows(df).collect()] == list("ABCDEF")
    assert reports.recent_months(df, n=1).count() == 8
    assert [r[0] for r in reports.last_n_months(df, n=5).collect()] == ["2024-02", "2024-01"]


def test_blocked_windows_equal_whole_ticker_windows(spark, data_root):
    import os

    from pyspark.sql import Window

    from barsmith.plans import jobs

    silver = jobs.silver_prices(spark, os.path.join(data_root, "odd")).drop("daily_return").cache()
    w = Window.partitionBy("ticker").orderBy("date")
    direct = silver.withColumn("daily_return", F.col("close") / F.lag("close").over(w) - 1)
    for n in (7, 30, 90):
        frame = w.rowsBetween(1 - n, 0)
        direct = direct.withColumn(f"ma_{n}", F.when(F.count("close").over(frame) == n, F.avg("close").over(frame)))
    blocked = series.moving_averages(series.add_daily_return(silver, block_rows=2), block_rows=91)
    cols = ["ticker", "date", "daily_return", "ma_7", "ma_30", "ma_90"]
    got = {(r["ticker"], r["date"]): tuple(r)[2:] for r in blocked.select(*cols).collect()}
    want = {(r["ticker"], r["date"]): tuple(r)[2:] for r in direct.select(*cols).collect()}
    assert got.keys() == want.keys() and len(got) > 1000
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, rel=1e-12))
    with pytest.raises(ValueError):
        series.moving_averages(silver, block_rows=50)
    silver.unpersist()


def test_flatten_columns_round_trip(spark):
    from barsmith.operators.provider import flatten_columns, run_clock_tags, stamp_lineage

    # Made-up provider frame: two-level headers as one struct per field, time index last.
    nested = spark.createDataFrame(
        [((1.0, 9.0), (2.0, 8.0), 5, dt.datetime(2024, 1, 2))],
        "Open STRUCT<AAA: DOUBLE, BBB: DOUBLE>, Close STRUCT<AAA: DOUBLE, BBB: DOUBLE>, Volume INT, Date TIMESTAMP_NTZ",
    )
    flat = flatten_columns(nested, "BBB")
    assert flat.columns == ["Date", "Open", "Close", "Volume"]
    assert tuple(flat.first()) == (dt.datetime(2024, 1, 2), 9.0, 8.0, 5)
    with pytest.raises(ValueError):
        flatten_columns(nested)
    single = spark.createDataFrame([((3.0,), dt.datetime(2024, 1, 2))], "Close STRUCT<ZZZ: DOUBLE>, Date TIMESTAMP_NTZ")
    assert flatten_columns(single).first()["Close"] == 3.0
    run = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    assert run_clock_tags(run) == ("2024-05-06T07:08:09.123456", "20240506")
    stamped = stamp_lineage(flat, "BBB", run).first()
    assert (stamped["ticker"], stamped["ingested_at"]) == ("BBB", "2024-05-06T07:08:09.123456")


def test_sql_over_published_tables_matches_dataframe_version(spark, data_root):
    import os

    from barsmith.plans import jobs

    tables = os.path.join(data_root, "sf0.001")
    got = jobs.sql_query(spark, tables).collect()
    m = spark.table("monthly_summary")
    t = spark.table("top_performers").select("ticker", "year_month", F.lit(True).alias("is_leader"))
    want = (
        m.where(F.col("trading_days") >= 15)
        .join(t, ["ticker", "year_month"], "left")
        .select("ticker", "year_month", "monthly_return", "avg_daily_return", "trading_days",
                F.coalesce("is_leader", F.lit(False)).alias("is_leader"))
        .collect()
    )
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and len(got) > 0
    few = jobs.sql_query(spark, tables, "SELECT count(*) AS n FROM top_performers WHERE year_month >= :m", {"m": "2024-01"})
    assert few.first()["n"] == spark.table("top_performers").where("year_month >= '2024-01'").count()
