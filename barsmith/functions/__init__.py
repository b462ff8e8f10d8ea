"""Column expressions shared by the operators."""

from barsmith.functions.time import (
    INTERVALS,
    PERIODS,
    day_start,
    floor_to_micros,
    iso_text_to_ntz,
    lookback_bounds,
    month_start,
    period_start,
    quarter_start,
    utc_date,
    utc_wall_clock,
    week_start,
    year_month,
)
from barsmith.functions.values import (
    is_finite,
    is_present,
    millions,
    nan_to_null,
    percent,
    period_return,
    simple_return,
)

__all__ = [
    "INTERVALS",
    "PERIODS",
    "day_start",
    "floor_to_micros",
    "is_finite",
    "is_present",
    "iso_text_to_ntz",
    "lookback_bounds",
    "millions",
    "month_start",
    "nan_to_null",
    "percent",
    "period_return",
    "period_start",
    "quarter_start",
    "simple_return",
    "utc_date",
    "utc_wall_clock",
    "week_start",
    "year_month",
]
