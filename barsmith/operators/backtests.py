"""How simple trading rules would have done, on prices of one adjustment basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import year_month
from barsmith.functions.values import simple_return
from barsmith.operators.monthly import monthly_summary, top_performers
from barsmith.operators.series import BLOCK_ROWS, moving_averages, series_positions, trailing

ABOVE = 1e-9  # how far the fast average has to stand above the slow one, so that rounding is no signal


def whole_months(prices: DataFrame) -> DataFrame:
    """Rows of those months of a ticker that lie on one adjustment basis."""
    month = Window.partitionBy("ticker", year_month("date"))
    one = prices.withColumn("_one", F.min("basis_date").over(month) == F.max("basis_date").over(month))
    return one.where("_one").drop("_one")


def leaders_backtest(prices: DataFrame, n: int = 3) -> DataFrame:
    """Each month's ``n`` best tickers, held through the following month, against all tickers equally.

    ``prices`` are rebased prices, stored, as they are read twice. A ticker gains the product of its
    daily returns in a month. ``held`` counts last month's leaders that have a gain in this one; the
    returns are plain means, and ``leaders_growth`` and ``market_growth`` their products so far, a
    missing return counting as none. Months right after one without leaders are left out.
    """
    rows = whole_months(prices)
    gains = rows.where("daily_return is not null").groupBy("ticker", year_month("date").alias("year_month")).agg((F.product(F.col("daily_return") + 1) - 1).alias("gain"))
    following = year_month(F.add_months(F.concat("year_month", F.lit("-01")).cast("date"), 1))
    leaders = top_performers(monthly_summary(rows), n).select("ticker", following.alias("year_month"))
    marked = gains.join(leaders.withColumn("_led", F.lit(True)), ["ticker", "year_month"], "left")
    led = F.when(F.col("_led"), F.col("gain"))
    months = marked.groupBy("year_month").agg(F.count(led).alias("held"), F.avg(led).alias("leaders_return"), F.avg("gain").alias("market_return"))
    months = months.join(leaders.select("year_month").distinct(), "year_month", "left_semi")
    # One row for each calendar month, so one task can put them in order.
    so_far = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = {f"{side}_growth": F.product(F.coalesce(f"{side}_return", F.lit(0.0)) + 1).over(so_far) for side in ("leaders", "market")}
    return months.withColumns(growth)


def crossover_positions(prices: DataFrame, fast: int = 30, slow: int = 90, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every unbroken stretch in which a ticker's fast moving average stood above its slow one, with its gain.

    Averages and stretches never reach over a change of adjustment basis. A position is left at the first
    row after the stretch; if the series ends first, it is still open: ``exit_date`` is null and
    ``exit_close`` the last close. ``prices`` are rebased prices, stored, as they are read several times.
    """
    # A ticker's rows of one basis are a series of their own.
    series = prices.select(F.struct("ticker", "basis_date").alias("ticker"), "date", "close")
    averages = moving_averages(series, (fast, slow), block_rows=block_rows)
    on = F.coalesce(F.col(f"ma_{fast}") / F.col(f"ma_{slow}") - 1 > ABOVE, F.lit(False))
    placed = series_positions(averages.select("ticker", "date", "close", on.alias("on")))
    switched = trailing(placed.withColumnRenamed("_pos", "place"), {"was_on": lambda w: F.coalesce(F.lag("on").over(w), F.lit(False))}, halo=1, block_rows=block_rows).where("on != was_on")
    # Entries and exits take turns, so an entry's exit is the next switch of its series.
    after = Window.partitionBy("ticker").orderBy("date")
    switched = switched.withColumns({f"exit_{name}": F.lead(name).over(after) for name in ("date", "close", "place")}).where("on")
    last = series.groupBy("ticker").agg(F.max_by("close", "date").alias("last_close"), F.count("*").alias("rows"))
    exit_close = F.coalesce("exit_close", "last_close")
    return switched.join(last, "ticker").select(
        "ticker.ticker", F.col("date").alias("entry_date"), "exit_date", (F.coalesce("exit_place", "rows") - F.col("place")).alias("bars"),
        F.col("close").alias("entry_close"), exit_close.alias("exit_close"), simple_return(exit_close, F.col("close")).alias("position_return"))
