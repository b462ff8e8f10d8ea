"""Time expressions for bar data.

Bar times are stored as ``TIMESTAMP_NTZ`` holding UTC wall-clock time. Provider instants
(``TIMESTAMP``) are converted through epoch microseconds, so the result never depends on the
session time zone. Period starts are computed arithmetically on the wall clock, which keeps
them inside whole-stage code generation and makes every width align to the UTC epoch.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds to a ``TIMESTAMP_NTZ`` wall-clock value (UTC)."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def ntz_to_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``TIMESTAMP_NTZ`` wall-clock value."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(ts))


def utc_wall_clock(instant: Column | str) -> Column:
    """A ``TIMESTAMP`` instant as UTC wall-clock ``TIMESTAMP_NTZ``, whatever the session zone.

    An instant of 2024-11-01 00:30 UTC becomes ``2024-11-01 00:30:00``; NULL stays NULL.
    """
    return micros_to_ntz(F.unix_micros(_col(instant)))


def iso_text_to_ntz(text: Column | str) -> Column:
    """ISO-8601 text without offset (``YYYY-MM-DDTHH:MM:SS[.ffffff]``) as ``TIMESTAMP_NTZ``.

    Under ANSI mode, text that is not a valid time raises instead of turning into NULL.
    """
    return _col(text).cast("timestamp_ntz")


# A time of day followed by an offset from UTC.
_OFFSET = r":\d{2}(\.\d+)? ?(Z|[+-]\d{2}(:?\d{2})?)$"


def time_text_to_ntz(text: Column | str) -> Column:
    """Time text as UTC wall-clock time, whether or not it has an offset from UTC.

    Text with an offset names an instant; without one it is UTC wall-clock time already. Under ANSI
    mode, text that is not a valid time raises.
    """
    c = _col(text)
    instant = F.when(c.rlike(_OFFSET), c).cast("timestamp")
    return F.coalesce(utc_wall_clock(instant), iso_text_to_ntz(F.when(~c.rlike(_OFFSET), c)))


def micros_of_day(ts: Column | str) -> Column:
    """Microseconds between midnight and a wall-clock time."""
    return F.pmod(ntz_to_micros(ts), F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a wall-clock ``TIMESTAMP_NTZ``."""
    return _col(ts).cast("date")


def floor_to_micros(ts: Column | str, width_micros: int) -> Column:
    """Start of the fixed-width period holding ``ts``; periods are counted from the UTC epoch."""
    m = ntz_to_micros(ts)
    return micros_to_ntz(m - F.pmod(m, F.lit(width_micros)))


def day_start(ts: Column | str) -> Column:
    """Midnight of the UTC day holding ``ts``."""
    return utc_date(ts).cast("timestamp_ntz")


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 of the week holding ``ts`` (weeks run Monday to Monday)."""
    d = utc_date(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7, so days since Monday = (dayofweek + 5) % 7.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month holding ``ts``, at 00:00."""
    c = _col(ts)
    return F.make_date(F.year(c), F.month(c), F.lit(1)).cast("timestamp_ntz")


def quarter_start(ts: Column | str) -> Column:
    """First day of the calendar quarter holding ``ts`` (1 Jan, 1 Apr, 1 Jul, 1 Oct), at 00:00."""
    c = _col(ts)
    first_month = (F.quarter(c) - F.lit(1)) * F.lit(3) + F.lit(1)
    return F.make_date(F.year(c), first_month, F.lit(1)).cast("timestamp_ntz")


def year_month(ts: Column | str) -> Column:
    """Calendar month of a wall-clock time as ``yyyy-MM`` text; NULL for a NULL time."""
    c = _col(ts)
    return F.concat(
        F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(c).cast("string"), 2, "0")
    )


# Bar widths the provider accepts, as the interval tokens users configure. Fixed widths are in
# microseconds; the calendar widths (week, month, quarter) use the period functions above.
_FIXED_WIDTHS = {
    "1m": MICROS_PER_MINUTE,
    "2m": 2 * MICROS_PER_MINUTE,
    "5m": 5 * MICROS_PER_MINUTE,
    "15m": 15 * MICROS_PER_MINUTE,
    "30m": 30 * MICROS_PER_MINUTE,
    "60m": MICROS_PER_HOUR,
    "90m": 90 * MICROS_PER_MINUTE,
    "1h": MICROS_PER_HOUR,
    "1d": MICROS_PER_DAY,
    "5d": 5 * MICROS_PER_DAY,
}
_CALENDAR_WIDTHS = {"1wk": week_start, "1mo": month_start, "3mo": quarter_start}
INTERVALS = tuple(_FIXED_WIDTHS) + tuple(_CALENDAR_WIDTHS)


def period_start(ts: Column | str, interval: str) -> Column:
    """Start of the bar of width ``interval`` holding ``ts``; unknown tokens raise ``ValueError``.

    Fixed widths are aligned to 1970-01-01 00:00 UTC (so ``90m`` bars start at 00:00, 01:30, ...
    and ``5d`` bars every fifth day from the epoch); ``1wk`` starts on Monday, ``1mo`` on the first
    of the month and ``3mo`` on the first day of the calendar quarter. Bars are labelled by start.
    """
    if interval in _FIXED_WIDTHS:
        width = _FIXED_WIDTHS[interval]
        return day_start(ts) if width == MICROS_PER_DAY else floor_to_micros(ts, width)
    if interval in _CALENDAR_WIDTHS:
        return _CALENDAR_WIDTHS[interval](ts)
    raise ValueError(f"unknown bar interval {interval!r}; expected one of {', '.join(INTERVALS)}")


# Look-back periods users configure: calendar amounts counted back from the as-of time.
_LOOKBACK_UNITS = {"d": "DAY", "mo": "MONTH", "y": "YEAR"}
PERIODS = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")


def lookback_bounds(period: str, as_of: _dt.datetime) -> tuple[Column | None, bool, Column]:
    """``(lower, lower_inclusive, upper)`` bounds of a look-back window ending at ``as_of``.

    ``ytd`` starts at the first instant of ``as_of``'s year, inclusive; ``max`` has no lower bound;
    the other periods start one calendar amount before ``as_of``, exclusive. The bounds are
    constant expressions, so Catalyst folds them and pushes the filter into the Parquet scan.
    """
    if period not in PERIODS:
        raise ValueError(f"unknown look-back period {period!r}; expected one of {', '.join(PERIODS)}")
    upper = _ntz_literal(as_of)
    if period == "max":
        return None, True, upper
    if period == "ytd":
        return _ntz_literal(_dt.datetime(as_of.year, 1, 1)), True, upper
    amount, unit = re.fullmatch(r"(\d+)(d|mo|y)", period).groups()
    lower = F.timestamp_add(_LOOKBACK_UNITS[unit], F.lit(-int(amount)), upper)
    return lower, False, upper


def _ntz_literal(value: _dt.datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")
