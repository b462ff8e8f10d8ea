"""Randomised checks against brute-force Python and NumPy versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.functions.time import period_start
from barsmith.operators import reports

EPOCH = dt.datetime(1970, 1, 1)
WIDTHS = {"1m": 60, "5m": 300, "15m": 900, "90m": 5400, "1h": 3600, "1d": 86400, "5d": 432000}


def _brute_start(t: dt.datetime, token: str) -> dt.datetime:
    if token in WIDTHS:
        micros = (t - EPOCH) // dt.timedelta(microseconds=1)
        width = WIDTHS[token] * 1_000_000
        return EPOCH + dt.timedelta(microseconds=micros - micros % width)
    if token == "1wk":
        return dt.datetime.combine(t.date() - dt.timedelta(days=t.weekday()), dt.time())
    if token == "1mo":
        return dt.datetime(t.year, t.month, 1)
    return dt.datetime(t.year, 3 * ((t.month - 1) // 3) + 1, 1)


@pytest.mark.parametrize("token", [*WIDTHS, "1wk", "1mo", "3mo"])
def test_period_start_matches_brute_force(spark, token):
    rng = random.Random(hash(token) & 0xFFFF)
    times = [EPOCH + dt.timedelta(microseconds=rng.randrange(-10**15, 2 * 10**15)) for _ in range(300)]
    times += [dt.datetime(2024, 11, 3, 6, 0), dt.datetime(2024, 12, 31, 23, 59, 59, 999999), dt.datetime(1969, 12, 31, 23, 0)]
    df = spark.createDataFrame([(t,) for t in times], "t TIMESTAMP_NTZ")
    got = [r["s"] for r in df.select(period_start(F.col("t"), token).alias("s")).collect()]
    assert got == [_brute_start(t, token) for t in times]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = {}
    for k, size in enumerate([1, 2, 7, 50, 400]):
        values = np.round(rng.normal(0, 0.02, size), 6 if k % 2 else 12)
        if k == 2:
            values[:] = values[0]
        ticker = f"T{k}"
        rows += [(ticker, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
        counts, _ = np.histogram(values * 100, bins=40)
        expected[ticker] = list(counts)
    df = spark.createDataFrame(rows, "ticker STRING, date TIMESTAMP_NTZ, daily_return DOUBLE")
    got = {}
    for r in reports.return_histogram(df).collect():
        got.setdefault(r["ticker"], [0] * 40)[r["bin"]] = r["n"]
    assert got == expected
