"""Per-ticker series operators: trailing windows (returns, moving averages) and look-back windows.

Trailing windows are evaluated without ever gathering a whole ticker into one task, so a ticker
holding a large share of all bars does not become one giant sort:

1. Each bar gets its position in the ticker's series. Bars are grouped by ticker and calendar
   month (a month holds a bounded number of bars of any fixed width); the per-month counts are a
   small table whose running sums give each month's first position, and a row number inside the
   month completes the position.
2. Positions are cut into blocks of ``block_rows`` bars. The last ``halo`` bars of each block are
   also copied into the next block, so every bar sees the ``halo`` bars before it. Windows run per
   ``(ticker, block)`` and only each bar's own copy is kept.

The result is exactly that of a window over the whole ticker ordered by time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions.time import lookback_bounds
from barsmith.functions.values import is_present, simple_return

MA_WINDOWS = (7, 30, 90)
BLOCK_ROWS = 1_000_000


def series_positions(df: DataFrame, order: str = "date") -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in its ticker's series ordered by ``order``.

    ``order`` must be unique within a ticker (silver bars are unique per ticker and time). The
    input is read twice (rows and per-month counts); pass a stored table or a checkpointed frame
    when it is expensive to compute.
    """
    # Bars without a time come first, as in any ascending order, in a month of their own.
    month = F.coalesce((F.year(order) * F.lit(12) + F.month(order)).cast("int"), F.lit(-1))
    rows = df.withColumn("_bucket", month)
    ranked = rows.withColumn("_rn", F.row_number().over(Window.partitionBy("ticker", "_bucket").orderBy(order)))
    # Counts come from the ranked rows, which are already clustered by ticker and month, so they
    # need no shuffle of their own; the result has one row per ticker and month, small even for a
    # ticker with decades of bars, and is joined back (broadcast when small enough).
    counts = ranked.groupBy("ticker", "_bucket").agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy("ticker").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("ticker", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = ranked.join(starts, ["ticker", "_bucket"])
    return placed.withColumn("_pos", F.col("_start") + F.col("_rn") - F.lit(1)).drop("_bucket", "_rn", "_start")


def trailing(
    df: DataFrame,
    columns: dict[str, Callable[[WindowSpec], Column]],
    halo: int,
    order: str = "date",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns over each ticker's series that look back at most ``halo`` rows.

    ``columns`` maps a new column name to a function of the window specification (partitioned by
    ticker block, ordered by series position); frames must not reach further back than ``halo``
    rows or forward at all.
    """
    if halo < 0 or block_rows <= halo:
        raise ValueError(f"need 0 <= halo < block_rows, got halo={halo}, block_rows={block_rows}")
    placed = series_positions(df, order)
    block = F.floor(F.col("_pos") / F.lit(block_rows)).cast("long")
    offset = F.col("_pos") - block * F.lit(block_rows)
    targets = F.when(offset >= F.lit(block_rows - halo), F.array(block, block + F.lit(1))).otherwise(F.array(block))
    copies = placed.withColumn("_home", block).withColumn("_block", F.explode(targets))
    w = Window.partitionBy("ticker", "_block").orderBy("_pos")
    computed = copies.withColumns({name: fn(w) for name, fn in columns.items()})
    kept = computed.where(F.col("_block") == F.col("_home"))
    return kept.select(*[c for c in df.columns if c not in columns], *columns)


def add_daily_return(df: DataFrame, order: str = "date", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``daily_return = close / previous close - 1`` per ticker; NULL on each ticker's first bar.

    The previous bar is the latest earlier row of the same ticker, across gaps and month ends.
    """
    cols = {"daily_return": lambda w: simple_return(F.col("close"), F.lag("close").over(w))}
    return trailing(df, cols, halo=1, order=order, block_rows=block_rows)


def _moving_average_columns(windows: tuple[int, ...]) -> dict[str, Callable[[WindowSpec], Column]]:
    x = F.when(is_present("close"), F.col("close"))
    cols = {}
    for n in windows:
        if n < 1:
            raise ValueError(f"moving-average window must be positive, got {n}")

        def ma(w: WindowSpec, n: int = n) -> Column:
            frame = w.rowsBetween(1 - n, Window.currentRow)
            return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))

        cols[f"ma_{n}"] = ma
    return cols


def moving_averages(
    df: DataFrame, windows: tuple[int, ...] = MA_WINDOWS, order: str = "date", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``ma_<n>``: mean close of the current bar and the ``n - 1`` bars before it, per ticker.

    Windows count rows, not calendar days, across gaps and month ends. ``ma_n`` is NULL until the
    ticker has ``n`` bars; a NULL or NaN close counts as missing, so a window holding one is NULL
    too, while an infinite close gives an infinite mean. All means share one window specification and are evaluated in one Window operator.
    """
    cols = _moving_average_columns(windows)
    return trailing(df, cols, halo=max(windows) - 1, order=order, block_rows=block_rows)


def returns_and_moving_averages(
    df: DataFrame, windows: tuple[int, ...] = MA_WINDOWS, order: str = "date", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """:func:`add_daily_return` and :func:`moving_averages` in one pass over each series."""
    cols = {"daily_return": lambda w: simple_return(F.col("close"), F.lag("close").over(w))}
    cols.update(_moving_average_columns(windows))
    return trailing(df, cols, halo=max(1, max(windows) - 1), order=order, block_rows=block_rows)


def sort_bars(df: DataFrame, display: bool = False, order: str = "date") -> DataFrame:
    """Bars ordered by ticker, then time.

    For storage, rows are only sorted inside each partition (no shuffle), which keeps Parquet row
    groups tight for time filters. ``display`` asks for one global order, as a report prints it.
    """
    return df.orderBy("ticker", order) if display else df.sortWithinPartitions("ticker", order)


def union_tickers(frames: list[DataFrame]) -> DataFrame:
    """Stack per-ticker (or per-source) frames of the same table by column name."""
    if not frames:
        raise ValueError("no frames to stack")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def lookback(df: DataFrame, period: str, as_of: _dt.datetime, column: str = "date") -> DataFrame:
    """Rows whose ``column`` lies in the look-back window of ``period`` ending at ``as_of``.

    ``period`` is one of ``1d, 5d, 1mo, 3mo, 6mo, 1y, 2y, 5y, 10y, ytd, max``: calendar amounts
    back from ``as_of`` (lower bound exclusive), ``ytd`` from the start of ``as_of``'s year
    (inclusive), ``max`` without a lower bound; the upper bound ``as_of`` is inclusive. Values are
    not recomputed, so apply this after returns and moving averages, never before.
    """
    return df.where(_in_lookback(period, as_of, column))


def _in_lookback(period: str, as_of: _dt.datetime, column: str) -> Column:
    lower, inclusive, upper = lookback_bounds(period, as_of)
    c = F.col(column)
    if lower is None:
        return c <= upper
    return (c <= upper) & ((c >= lower) if inclusive else (c > lower))


def lookback_periods(df: DataFrame, periods: tuple[str, ...], as_of: _dt.datetime, column: str = "date") -> DataFrame:
    """Each row once for every look-back window that holds it, named by ``period`` (see :func:`lookback`).

    The series is read once, however many windows are asked for.
    """
    held = F.array_compact(F.array(*(F.when(_in_lookback(p, as_of, column), F.lit(p)) for p in periods)))
    return df.select(F.explode(held).alias("period"), *df.columns)
