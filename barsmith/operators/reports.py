"""Reports and chart datasets over the gold tables.

Each function returns a DataFrame; nothing is drawn or printed and nothing passes through the
driver. Matrices are produced in long form (one row per cell), which scales to any number of
tickers; :func:`wide` pivots a long matrix when a chart wants columns (its column headers are the
only values it brings to the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.values import is_finite, millions, percent
from barsmith.sources.schemas import TABLE_COUNTS


def latest_prices(enriched: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` newest bars over all tickers (newest first, ties by ticker).

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each task keeps ``limit``
    rows, so there is no full sort.
    """
    cols = ["ticker", "date", "close", "ma_7", "ma_30", "daily_return"]
    return enriched.select(*cols).orderBy(F.col("date").desc(), F.col("ticker").asc()).limit(limit)


def latest_monthly_rows(monthly: DataFrame, limit: int = 6) -> DataFrame:
    """The ``limit`` newest monthly rows (by ``year_month``, ties by ticker): rows, not months."""
    return monthly.orderBy(F.col("year_month").desc(), F.col("ticker").asc()).limit(limit)


def latest_month(monthly: DataFrame) -> DataFrame:
    """One row ``m``: the greatest ``year_month`` (text order of ``yyyy-MM`` is time order); NULL if empty."""
    return monthly.agg(F.max("year_month").alias("m"))


def latest_month_leaders(top: DataFrame, monthly: DataFrame) -> DataFrame:
    """``ticker, year_month, monthly_return`` of the leaders in the latest month of ``monthly``.

    The latest month is a one-row aggregate; joining on it broadcasts exactly one row.
    """
    m = F.broadcast(latest_month(monthly))
    leaders = top.join(m, top["year_month"] == m["m"], "left_semi")
    return leaders.select("ticker", "year_month", "monthly_return")


def last_n_months(monthly: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` greatest distinct ``year_month`` values present in the data (all, if fewer)."""
    months = monthly.select("year_month").where(F.col("year_month").isNotNull()).distinct()
    return months.orderBy(F.col("year_month").desc()).limit(n)


def recent_months(monthly: DataFrame, n: int = 6) -> DataFrame:
    """Monthly rows whose ``year_month`` is among the ``n`` latest months present.

    The month list has at most ``n`` rows, so the semi join broadcasts a bounded side.
    """
    months = F.broadcast(last_n_months(monthly, n))
    return monthly.join(months, on="year_month", how="left_semi").select(*monthly.columns)


def distinct_tickers(bars: DataFrame) -> DataFrame:
    """Distinct tickers with at least one row, ascending (case kept)."""
    return bars.select("ticker").distinct().orderBy("ticker")


def price_trend(enriched: DataFrame, ordered: bool = False) -> DataFrame:
    """Each ticker's close and 30-bar moving average over time.

    With ``ordered`` the rows come sorted by ticker, then date, as a chart draws them; that is a
    global sort, so it is off by default and left to whoever displays a slice of the data.
    """
    trend = enriched.select("ticker", "date", "close", "ma_30")
    return trend.orderBy("ticker", "date") if ordered else trend


def non_null_returns(bars: DataFrame) -> DataFrame:
    """``ticker, date, daily_return`` of every bar that has a return (each ticker's first bar has none)."""
    return bars.where(F.col("daily_return").isNotNull()).select("ticker", "date", "daily_return")


def _month_set(values: DataFrame, n: int) -> DataFrame:
    """One row holding ``_months``: the ``n`` latest months present, ascending, as an array.

    Taken from the same projected frame as the matrix values, so both branches share one
    computation of their input (Spark reuses the identical shuffle).
    """
    months = last_n_months(values, n)
    return months.agg(F.sort_array(F.collect_list("year_month")).alias("_months")).withColumn("_one", F.lit(1))


def _cells(values: DataFrame, months: DataFrame, out: str, only_active: bool) -> DataFrame:
    """Long-form ticker-by-month matrix: for each ticker, one row per month of ``months``.

    ``months`` is the one-row frame of :func:`_month_set`; it is attached to every value row by a
    broadcast join on a constant key (exactly one row is broadcast). A ticker's values in those
    months are gathered into a map of at most ``n`` entries (a partial aggregate, so no ticker
    collects more than that), then the month list is exploded; a month without a value gives NULL.
    With ``only_active``, tickers without any value in those months are left out.
    """
    tagged = values.withColumn("_one", F.lit(1)).join(F.broadcast(months), "_one")
    in_months = F.array_contains("_months", F.col("year_month"))
    per_ticker = tagged.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.when(in_months, F.struct(F.col("year_month"), F.col("_v"))))).alias("_cells"),
        F.first("_months").alias("_months"),
        F.max(in_months.cast("int")).alias("_active"),
    )
    if only_active:
        per_ticker = per_ticker.where(F.col("_active") == 1)
    cells = per_ticker.select("ticker", "_cells", F.explode("_months").alias("year_month"))
    return cells.select("ticker", "year_month", F.try_element_at("_cells", F.col("year_month")).alias(out))


def return_heatmap(monthly: DataFrame, n: int = 12) -> DataFrame:
    """Ticker-by-month matrix of ``monthly_return`` in percent over the latest ``n`` months, long form.

    Every ticker of ``monthly`` has a row for each month, so a ticker inactive in those months
    keeps an all-NULL row in the pivoted chart. +Infinity stays +Infinity.
    """
    values = monthly.select("ticker", "year_month", percent("monthly_return").alias("_v"))
    return _cells(values, _month_set(values, n), "return_pct", only_active=False)


def volume_pivot(monthly: DataFrame, n: int = 6) -> DataFrame:
    """Month-by-ticker matrix of ``avg_volume`` in millions over the latest ``n`` months, long form.

    Only tickers with a row in those months appear; each of them gets every month.
    """
    values = monthly.select("ticker", "year_month", millions("avg_volume").alias("_v"))
    cells = _cells(values, _month_set(values, n), "avg_volume_m", only_active=True)
    return cells.select("year_month", "ticker", "avg_volume_m")


def wide(long: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Pivot a long-form matrix: one row per ``row`` value, one column per ``column`` value (sorted)."""
    values = sorted(r[0] for r in long.select(column).distinct().collect())
    return long.groupBy(row).pivot(column, values).agg(F.first(value)).orderBy(row)


def return_histogram(bars: DataFrame, bins: int = 40) -> DataFrame:
    """Per-ticker histogram of returns in percent: ``bins`` equal bins over each ticker's own range.

    ``x = daily_return * 100``; non-finite values are dropped. With ``lo``/``hi`` the ticker's
    minimum and maximum (``lo - 0.5``/``hi + 0.5`` when equal) and
    ``edge(i) = lo + i * ((hi - lo) / bins)``, bin ``i`` holds ``edge(i) <= x < edge(i + 1)`` and
    the last bin also holds ``hi``. Empty bins are included; tickers without returns give no rows.

    Ranges and counts are partial aggregates, so a ticker with many returns is counted in every
    task before any shuffle; the empty bins come from exploding ``0 .. bins - 1`` per ticker
    against a map of at most ``bins`` counts.
    """
    if bins < 1:
        raise ValueError(f"bins must be positive, got {bins}")
    x = percent("daily_return")
    xs = bars.select("ticker", x.alias("x")).where(is_finite("x"))
    # Each ticker's range is a partial aggregate (one row per ticker), joined back on ticker: no
    # task ever holds a whole ticker's returns.
    ranges = xs.groupBy("ticker").agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0"))
    ranged = xs.join(ranges, "ticker").withColumns(
        {
            "_lo": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")),
            "_hi": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")),
        }
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    step = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= F.lit(bins), hi).otherwise(lo + i * step)

    # The bin is the number of inner edges at or below the value, so it fits the edges exactly however narrow the range.
    below = F.filter(F.sequence(F.lit(1), F.lit(bins - 1)), lambda i: edge(i) <= F.col("x")) if bins > 1 else F.array()
    binned = ranged.withColumn("_b", F.size(below))
    counts = binned.groupBy("ticker", "_lo", "_hi", "_b").agg(F.count("*").alias("_n"))
    per_ticker = counts.groupBy("ticker", "_lo", "_hi").agg(
        F.map_from_entries(F.collect_list(F.struct("_b", "_n"))).alias("_counts")
    )
    out = per_ticker.select("ticker", "_lo", "_hi", "_counts", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    b = F.col("bin")
    return out.select(
        F.col("ticker"),
        b.alias("bin"),
        edge(b).alias("lo"),
        edge(b + 1).alias("hi"),
        F.coalesce(F.try_element_at("_counts", b), F.lit(0)).cast("long").alias("n"),
    )


def table_row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table, computed lazily as one union of counts."""
    if not tables:
        return spark.createDataFrame([], TABLE_COUNTS)
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
