"""Value expressions: missing values, finiteness, returns and unit scaling.

Providers mark a missing price with NaN as well as NULL. Spark orders NaN above +Infinity and
treats ``NaN > 0`` as true, so every check here treats NaN explicitly as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN (never NULL itself)."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_finite(c: Column | str) -> Column:
    """True for a number that is not NULL, NaN or infinite."""
    x = _col(c)
    return is_present(x) & (F.abs(x) != F.lit(INF))


def simple_return(current: Column | str, previous: Column | str) -> Column:
    """``current / previous - 1``, the fractional change from ``previous`` (0.1 is 10%)."""
    return _col(current) / _col(previous) - F.lit(1.0)


def period_return(open_: Column | str, close: Column | str) -> Column:
    """``(close - open) / open`` on the period's own open; +Infinity when ``open`` is 0.

    ANSI mode would raise on the division by zero and ``try_divide`` would give NULL (ranking
    last), so the zero open is its own branch and ranks first, as the ranking jobs expect.
    """
    o, c = _col(open_), _col(close)
    return F.when(o == F.lit(0.0), F.lit(INF)).otherwise((c - o) / o)


def percent(c: Column | str) -> Column:
    """A fraction as a percentage."""
    return _col(c) * F.lit(100.0)


def millions(c: Column | str) -> Column:
    """A count in millions."""
    return _col(c) / F.lit(1_000_000.0)
