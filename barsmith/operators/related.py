"""Tickers whose daily returns move alike.

Every ticker is compared with every other one, but not by joining their rows: tickers are dealt into
blocks, and each pair of blocks meets in one task that finds all its correlations by matrix products.
A ticker's returns are sent once for each block, and only its best partners leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TICKERS = 128
_PLACES = 9  # correlations that are equal to so many decimal places are ties
_FLAT = 1e-9  # share of a variance below which rounding could decide


def _correlations(returns: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Days that each two columns share, and the correlation of their returns on these; NaN if one is flat."""
    days = shared.T @ shared
    with np.errstate(divide="ignore", invalid="ignore"):
        own, squares = returns.T @ shared, (returns * returns).T @ shared
        spread = squares - own * own / days
        found = (returns.T @ returns - own * own.T / days) / np.sqrt(spread * spread.T)
    unsure = ~(spread > _FLAT * squares)
    for a, b in zip(*np.nonzero(np.triu((unsure | unsure.T) & (days > 0), 1)), strict=True):
        both = (shared[:, a] > 0) & (shared[:, b] > 0)
        one, other = returns[both, a], returns[both, b]
        found[a, b] = found[b, a] = np.nan if np.ptp(one) == 0 or np.ptp(other) == 0 else np.corrcoef(one, other)[0, 1]
    return days, found


def _best_partners(n: int, min_days: int):
    schema = pa.schema([("ticker", pa.string()), ("other_ticker", pa.string()), ("days", pa.int64()), ("correlation", pa.float64())])

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("ticker")
        names, blocks = group["ticker"].to_pylist(), group["block"].to_numpy()
        dates = [np.asarray(x) for x in group["dates"].to_pylist()]
        calendar = np.unique(np.concatenate(dates))
        returns, shared = np.zeros((2, len(calendar), len(names)))
        for at, (when, values) in enumerate(zip(dates, group["returns"].to_pylist(), strict=True)):
            places = np.searchsorted(calendar, when)
            returns[places, at], shared[places, at] = values, 1
        days, found = _correlations(returns, shared)
        # Two blocks only compare their tickers with each other's; those of one block meet in its own group.
        counts = (days >= min_days) & np.isfinite(found) & ((blocks[:, None] != blocks) | (group["low"][0] == group["high"][0]))
        np.fill_diagonal(counts, False)
        rows = []
        for at, name in enumerate(names):
            others = np.nonzero(counts[at])[0]
            best = others[np.argsort(-found[at, others].round(_PLACES), kind="stable")[:n]]
            rows += [{"ticker": name, "other_ticker": names[other], "days": int(days[at, other]), "correlation": float(found[at, other])} for other in best]
        return pa.Table.from_pylist(rows, schema)

    return compare


def related_tickers(prices: DataFrame, n: int = 10, min_days: int = 250, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """For each ticker the ``n`` others with the greatest correlation of daily returns, ranked from 1.

    ``prices`` are rebased daily prices, stored, as they are read twice. Pairs that share fewer than ``min_days`` days with a return,
    or in which one ticker's returns never differ on them, do not count. Correlations equal to nine decimal places are
    ordered by ``other_ticker``. One row holds a ticker's whole daily history, some 25,000 numbers for a century.
    """
    known = prices.where("daily_return is not null").select("ticker", F.unix_micros(F.col("date").cast("timestamp")).alias("date"), "daily_return")
    blocks = -(-max(1, known.select("ticker").distinct().count()) // block_tickers)
    packed = known.groupBy("ticker").agg(F.collect_list(F.struct("date", "daily_return")).alias("rows"))
    packed = packed.select("ticker", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).alias("block"), F.col("rows.date").alias("dates"), F.col("rows.daily_return").alias("returns"))
    sent = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = sent.drop("other").groupBy("low", "high").applyInArrow(_best_partners(n, min_days), "ticker string, other_ticker string, days long, correlation double")
    order = Window.partitionBy("ticker").orderBy(F.desc(F.round("correlation", _PLACES)), "other_ticker")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("ticker", "rank", "other_ticker", "days", "correlation")
