"""Trading rules on hand-made prices."""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith.operators import backtests

DAY = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_positions_open_close_and_stop_at_a_new_basis(spark, block_rows):
    # Averages over 1 and 2 rows: a row is on if its close is above the one before it.
    closes = {"A": [1, 2, 3, 2, 2, 5, 4, 6, 7], "B": [1, 2, 4, 8], "C": [3, 2, 1]}
    rows = [(t, DAY + dt.timedelta(days=n), float(c), (DAY if t != "B" or n < 2 else DAY + dt.timedelta(days=9)).date()) for t, of in closes.items() for n, c in enumerate(of)]
    prices = spark.createDataFrame(rows, "ticker STRING, date TIMESTAMP_NTZ, close DOUBLE, basis_date DATE")
    found = backtests.crossover_positions(prices, 1, 2, block_rows).collect()
    day = lambda date: None if date is None else (date - DAY).days
    assert sorted((r.ticker, day(r.entry_date), day(r.exit_date) or 0, r.bars, r.entry_close, r.exit_close, r.position_return) for r in found) == [
        ("A", 1, 3, 2, 2.0, 2.0, 0.0), ("A", 5, 6, 1, 5.0, 4.0, 4 / 5 - 1), ("A", 7, 0, 2, 6.0, 7.0, 7 / 6 - 1),
        ("B", 1, 0, 1, 2.0, 2.0, 0.0), ("B", 3, 0, 1, 8.0, 8.0, 0.0)]


def test_leaders_are_held_through_the_next_month(spark):
    gains = {"A": [0.5, -0.5, 0.0], "B": [0.1, 0.2, None], "C": [-0.1, 0.4, 0.3]}
    rows = []
    for ticker, months in gains.items():
        for month, gain in enumerate(months, 1):
            if gain is not None:
                rows += [(ticker, dt.datetime(2024, month, 5), 10.0, 0.0, DAY.date()), (ticker, dt.datetime(2024, month, 6), 10.0 * (1 + gain), gain, DAY.date())]
    # Two bases in one month: the whole month takes no part.
    rows += [("D", dt.datetime(2024, 1, 5), 1.0, None, DAY.date()), ("D", dt.datetime(2024, 1, 6), 99.0, None, dt.date(2024, 2, 1))]
    prices = spark.createDataFrame([(t, d, 10.0, c, c, c, 1, r, b) for t, d, c, r, b in rows],
                                   "ticker STRING, date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, daily_return DOUBLE, basis_date DATE")
    found = {r.year_month: (r.held, r.leaders_return, r.market_return, r.leaders_growth, r.market_growth) for r in backtests.leaders_backtest(prices, 1).collect()}
    assert set(found) == {"2024-02", "2024-03"}
    assert found["2024-02"] == pytest.approx((1, -0.5, 0.1 / 3, 0.5, 1 + 0.1 / 3))
    assert found["2024-03"] == pytest.approx((1, 0.3, 0.15, 0.65, (1 + 0.1 / 3) * 1.15))
