"""Bar versions, volatility forecasts and related tickers on hand-made histories."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from frames import diff_multisets, rows_of

from barsmith.operators import clean, related, versions
from barsmith.plans import jobs
from barsmith.sources.schemas import BRONZE

DAY = dt.datetime(2024, 1, 1)
NAN = float("nan")


def _bronze(spark, closes):
    """One bar of ticker A, with one close for each daily snapshot; ``...`` stands for a snapshot without it."""
    rows = [(DAY, 1.0, NAN, None, close, 5.0, "A", f"2024-02-{n:02d}T00:00:00", dt.date(2024, 2, n), "f", n) for n, close in enumerate(closes, 1) if close is not ...]
    return spark.createDataFrame(rows, BRONZE)


def test_versions_end_only_where_values_change(spark):
    found = versions.bar_versions(_bronze(spark, [7.0, ..., 7.0, None, None, NAN, 7.0])).orderBy("version").collect()
    assert [(r.version, str(r.close), r.valid_from.day, r.valid_to and r.valid_to.day, r.snapshots) for r in found] == [
        (1, "7.0", 1, 4, 2), (2, "None", 4, 6, 2), (3, "nan", 6, 7, 1), (4, "7.0", 7, None, 1)]


def test_bars_as_known_on_a_day(spark):
    kept = versions.bar_versions(_bronze(spark, [..., 7.0, 7.0, 8.0, ..., 9.0]))
    known = [[r.close for r in versions.versions_on(kept, dt.date(2024, 2, day)).collect()] for day in (1, 2, 3, 4, 5, 6, 20)]
    assert known == [[], [7.0], [7.0], [8.0], [8.0], [9.0], [9.0]]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_silver_from_versions_equals_silver_from_snapshots(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    rebuilt = clean.silver_prices(versions.first_versions(jobs.compact_bronze(spark, tables)))
    assert diff_multisets(rows_of(rebuilt.toPandas()), rows_of(jobs.silver_prices(spark, tables).toPandas())) is None


def _returns(spark, series):
    rows = [(ticker, DAY + dt.timedelta(days=day), value) for ticker, values in series.items() for day, value in enumerate(values)]
    return spark.createDataFrame(rows, "ticker STRING, date TIMESTAMP_NTZ, daily_return DOUBLE")


@pytest.mark.parametrize("block_tickers", [1, 4, 100])
def test_related_tickers_equal_brute_force(spark, block_tickers):
    rng = np.random.default_rng(2)
    market = rng.normal(0, 0.01, 60)
    series = {f"T{n}": (market * (n % 3) + rng.normal(0, 0.01, 60)).tolist() for n in range(9)}
    series["COPY"] = series["T1"]  # ties with T1 for every partner
    series["FLAT"] = [0.1] * 60
    series["HALF"] = [0.1] * 30 + series["T2"][30:]
    series["GAPS"] = [None if day % 2 else value for day, value in enumerate(series["T5"])]
    series["FEW"] = series["T5"][:19]
    want = {}
    for a in series:
        found = []
        for b in series:
            both = [(x, y) for x, y in zip(series[a], series[b]) if x is not None and y is not None]
            if a != b and len(both) >= 20 and all(len(set(side)) > 1 for side in zip(*both)):
                found.append((-round(float(np.corrcoef(*zip(*both))[0, 1]), 9), b, len(both)))
        want |= {(a, rank): (b, days, pytest.approx(-value, abs=1e-8)) for rank, (value, b, days) in enumerate(sorted(found)[:4], 1)}
    got = related.related_tickers(_returns(spark, series), 4, 20, block_tickers).collect()
    assert {(r.ticker, r.rank): (r.other_ticker, r.days, r.correlation) for r in got} == want
    assert related.related_tickers(_returns(spark, {"A": [None]})).count() == 0
