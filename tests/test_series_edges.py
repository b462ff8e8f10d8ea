"""Series without times, offsets in text times, narrow histograms, pruned layers and snapshot seams."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barsmith.operators import clean, reports, seams, series
from barsmith.sources import layers as store
from barsmith.sources import schemas


def _day(number):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=number)


def test_bars_without_a_time_stay_in_every_block(spark):
    rows = [("A", None, 1.0)] + [("A", _day(number), 2.0 + number) for number in range(70)]
    bars = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, close double")
    found = series.moving_averages(series.add_daily_return(bars, block_rows=2), (3,), block_rows=7).orderBy("date").collect()
    assert len(found) == 71 and found[0].daily_return is None and found[1].daily_return == 1.0
    assert [row.ma_3 for row in found[:3]] == [None, None, 2.0]


def test_infinite_close_gives_an_infinite_mean(spark):
    bars = spark.createDataFrame([("A", _day(0), 1.0), ("A", _day(1), math.inf), ("A", _day(2), 1.0)], "ticker string, date timestamp_ntz, close double")
    assert [row.ma_2 for row in series.moving_averages(bars, (2,)).orderBy("date").collect()] == [None, math.inf, math.inf]


def test_text_times_honour_their_offset(spark):
    texts = ["2024-01-31T19:30:00-05:00", "2024-01-31T19:30:00", "2024-01-31 19:30:00.5Z", "2024-01-31", None]
    found = clean.resolve_time_column(spark.createDataFrame([(text,) for text in texts], "date string")).collect()
    assert [row.date for row in found] == [dt.datetime(2024, 2, 1, 0, 30), dt.datetime(2024, 1, 31, 19, 30), dt.datetime(2024, 1, 31, 19, 30, 0, 500000), dt.datetime(2024, 1, 31), None]


def test_histogram_bins_fit_their_edges_in_a_narrow_range(spark):
    low = 0.01
    high = math.nextafter(math.nextafter(low, 1), 1)
    bars = spark.createDataFrame([("A", value) for value in (low, math.nextafter(low, 1), high)], "ticker string, daily_return double")
    values = [row.x for row in bars.select((F.col("daily_return") * 100).alias("x")).collect()]
    for row in reports.return_histogram(bars).collect():
        assert row.n == sum(row.lo <= x < row.hi or (row.bin == 39 and x == row.hi) for x in values)


def test_stored_layers_are_read_by_listed_tickers_alone(spark, scratch_dir):
    silver = spark.createDataFrame([(_day(0), 1.0, 1.0, 1.0, 1.0, 1, ticker, "2024-01-02T00:00:00", None) for ticker in ("A", "B", "C")], "date timestamp_ntz, open double, high double, low double, close double, volume long, ticker string, ingested_at string, daily_return double")
    store.restore_silver(spark, silver.select(*schemas.SILVER_COLUMNS), f"{scratch_dir}/silver")
    found = store.read_silver(spark, f"{scratch_dir}/silver", spark.createDataFrame([("B",), ("C",), ("Z",)], "ticker string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "B" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert sorted(row.ticker for row in found.collect()) == ["B", "C"]


def test_seam_between_two_adjustments(spark):
    # Made-up ticker: the snapshot of 5 January halves all earlier prices.
    silver = spark.createDataFrame([("A", _day(0), 10.0, "2024-01-02T22:00:00", None), ("A", _day(1), 11.0, "2024-01-02T22:00:00", 0.1), ("A", _day(2), 6.0, "2024-01-05T22:00:00", 6 / 11 - 1)],
                                   "ticker string, date timestamp_ntz, close double, ingested_at string, daily_return double")
    bronze = spark.createDataFrame([("A", _day(1), dt.date(2024, 1, 5), 5.5, "f", 1), ("A", _day(1), dt.date(2024, 1, 5), 9.9, "f", 2), ("A", _day(1), dt.date(2024, 1, 2), 11.0, "f", 0)],
                                   "ticker string, date timestamp_ntz, snapshot_date date, close double, source_file string, source_row long")
    row, = seams.snapshot_seam_returns(silver, bronze).collect()
    assert (row.date, row.prev_date, row.close, row.prev_close) == (_day(2), _day(1), 6.0, 11.0)
    assert row.restated_return == pytest.approx(6 / 5.5 - 1) and row.false_return == pytest.approx(6 / 11 - 6 / 5.5)
