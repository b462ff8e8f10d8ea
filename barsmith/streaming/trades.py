"""One-minute (or any width) OHLCV bars from a live trade feed, kept correct under late and redelivered prints.

The feed arrives in ``received_at`` order. :class:`TradeBars` handles each micro-batch through
``foreachBatch`` and keeps its state as tables below one folder:

- ``seen/id_range=<r>/batch=<n>/``: the id of every trade first seen in batch ``n``, valid or not.
  A copy delivered again counts for nothing, however much later it comes and whatever time it
  bears. Feed ids follow each other, so a batch reads only the few ranges its ids lie in.
- ``copies/hour=<h>/batch=<n>/``: the counted copy of every trade first seen in batch ``n``.
  Once no later trade can reach a day, its copies are removed by the run that wrote them.
- ``bars/day=<d>/batch=<n>/``: new versions of the bars that batch ``n`` touched, each recomputed
  from all counted copies of its period. The current bars are the latest version per bar.
- ``final/day=<d>/``: every few batches, days wholly before the watermark (no later trade can
  reach them) are folded into one final version each, so reading the current bars only scans
  version files of the days after the last fold.
- ``progress/batch=<n>/``: the newest trade time seen up to batch ``n`` and the first day whose
  bars are not folded yet.

A trade whose ``received_at`` is more than ``lateness`` after its ``ts`` is left out. Since the
feed arrives in order and a print never arrives before it executes, every counted trade is at
most ``lateness`` older than the newest trade time seen before its batch; bars older than that
watermark never change again, and copies older than it are never read. Each batch overwrites only partitions named after its own
batch id, so a batch replayed after a failure rewrites the same files and nothing is counted twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.time import MICROS_PER_HOUR, ntz_to_micros, period_start, utc_wall_clock
from barsmith.operators.resample import trade_bars
from barsmith.operators.trades import TRADE_COLUMNS, dedupe_trades
from barsmith.session import ensure_checkpoint_dir
from barsmith.sources import layers as store
from barsmith.sources.schemas import TRADE_BAR_COLUMNS

COPIES = (
    "trade_id BIGINT, ticker STRING, ts TIMESTAMP, price DOUBLE, size BIGINT, received_at TIMESTAMP, "
    "date TIMESTAMP_NTZ, valid BOOLEAN, hour BIGINT, batch BIGINT"
)
SEEN = "trade_id BIGINT, id_range BIGINT, batch BIGINT"
IDS_PER_RANGE = 1 << 24
BAR_VERSIONS = (
    "ticker STRING, date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, trades BIGINT, day DATE, batch BIGINT"
)
FINAL_BARS = (
    "ticker STRING, date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, trades BIGINT, day DATE"
)
PROGRESS = "newest TIMESTAMP_NTZ, open_from DATE, batch BIGINT"
_EPOCH = _dt.datetime(1970, 1, 1)


def _hour(col) -> F.Column:
    m = ntz_to_micros(col)
    return ((m - F.pmod(m, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("long")


def _hours_since_epoch(t: _dt.datetime) -> int:
    """Whole UTC hours from the epoch to a naive UTC wall-clock time (floor)."""
    return int((t.replace(tzinfo=None) - _EPOCH) // _dt.timedelta(hours=1))


class TradeBars:
    """``foreachBatch`` handler that maintains OHLCV bars of width ``interval`` from trade prints."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str = "1m",
        lateness: _dt.timedelta = _dt.timedelta(hours=24),
        fold_every: int = 10,
    ):
        if interval not in ("1m", "2m", "5m", "15m", "30m", "60m", "90m", "1h", "1d"):
            raise ValueError(f"trade bars need a width of at most one day, got {interval!r}")
        self.spark = spark
        self.root = root
        self.interval = interval
        self.lateness = lateness
        self.fold_every = fold_every
        self._written: set[tuple[int, int]] = set()  # hours and batches of the copies this run stored

    @property
    def seen_path(self) -> str:
        return f"{self.root}/seen"

    @property
    def copies_path(self) -> str:
        return f"{self.root}/copies"

    @property
    def bars_path(self) -> str:
        return f"{self.root}/bars"

    @property
    def final_path(self) -> str:
        return f"{self.root}/final"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/progress"

    def _read(self, path: str, ddl: str) -> DataFrame:
        if not store.path_exists(self.spark, path):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(path)

    def _overwrite(self, df: DataFrame, path: str, partitions: list[str]) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        ensure_checkpoint_dir(spark)
        earlier = self._read(self.progress_path, PROGRESS).where(F.col("batch") < batch_id)
        newest, open_from = earlier.agg(F.max("newest"), F.max("open_from")).first()
        lateness_us = int(self.lateness.total_seconds() * 1_000_000)

        prints = batch.select(*TRADE_COLUMNS).where(
            F.unix_micros("received_at") - F.unix_micros("ts") <= F.lit(lateness_us)
        )
        firsts = dedupe_trades(prints).withColumn("date", utc_wall_clock("ts"))
        firsts = firsts.withColumns(
            {
                "valid": (F.col("price") > 0) & F.col("size").isNotNull() & (F.col("size") >= 0),
                "hour": _hour(F.col("date")),
                "id_range": F.floor(F.col("trade_id") / IDS_PER_RANGE),
                "batch": F.lit(batch_id).cast("long"),
            }
        )
        firsts = firsts.checkpoint(eager=True)
        ranges = [row[0] for row in firsts.select("id_range").distinct().collect()]
        seen = self._read(self.seen_path, SEEN).where((F.col("batch") < batch_id) & F.col("id_range").isin(ranges))
        new = firsts.join(seen.select("trade_id"), "trade_id", "left_anti").checkpoint(eager=True)
        self._overwrite(new.select("trade_id", "id_range", "batch").hint("rebalance", "id_range"), self.seen_path, ["id_range", "batch"])
        new = new.drop("id_range")
        self._overwrite(new.hint("rebalance", "hour"), self.copies_path, ["hour", "batch"])
        self._written |= {(row[0], batch_id) for row in new.select("hour").distinct().collect()}

        touched = (
            new.where("valid")
            .select("ticker", period_start("date", self.interval).alias("period"))
            .distinct()
            .checkpoint(eager=True)
        )
        first_period = touched.agg(F.min("period")).first()[0]
        if first_period is not None:
            # Every copy of a touched bar lies at or after the earliest touched period start, so
            # only the hours from there on are read.
            counted = (
                self._read(self.copies_path, COPIES)
                .where((F.col("batch") <= batch_id) & F.col("valid") & (F.col("hour") >= _hours_since_epoch(first_period)))
                .withColumn("period", period_start("date", self.interval))
                .join(touched, ["ticker", "period"], "left_semi")
            )
            bars = trade_bars(counted, self.interval).withColumns(
                {"day": F.col("date").cast("date"), "batch": F.lit(batch_id).cast("long")}
            )
            self._overwrite(bars, self.bars_path, ["day", "batch"])

        batch_newest = new.agg(F.max("date")).first()[0]
        overall = max([t for t in (newest, batch_newest) if t is not None], default=None)
        if overall is not None and self.fold_every and batch_id % self.fold_every == self.fold_every - 1:
            open_from = self._fold(batch_id, open_from, (overall - self.lateness).date())
        progress = spark.createDataFrame([(overall, open_from, batch_id)], PROGRESS)
        self._overwrite(progress, self.progress_path, ["batch"])
        if newest is not None:
            self._drop_closed((newest - self.lateness).replace(hour=0, minute=0, second=0, microsecond=0))

    def _drop_closed(self, before: _dt.datetime) -> None:
        """Remove the copies this run stored for days that neither a later trade nor a replayed batch can reach."""
        closed = {(hour, batch) for hour, batch in self._written if hour < _hours_since_epoch(before)}
        for hour, batch in closed:
            store.remove_folder(self.spark, f"{self.copies_path}/hour={hour}/batch={batch}")
        self._written -= closed

    def _versions(self, batch_id: int | None, open_from: _dt.date | None) -> DataFrame:
        versions = self._read(self.bars_path, BAR_VERSIONS)
        if batch_id is not None:
            versions = versions.where(F.col("batch") <= batch_id)
        if open_from is not None:
            versions = versions.where(F.col("day") >= F.lit(open_from))
        return versions

    def _fold(self, batch_id: int, open_from: _dt.date | None, closed_before: _dt.date) -> _dt.date | None:
        """Fold the days in ``[open_from, closed_before)`` into the final bars; returns the new open day.

        No trade counted later can fall before the watermark's day, so those days are final.
        Each day is written whole by dynamic overwrite, so repeating a fold gives the same files.
        """
        if open_from is not None and closed_before <= open_from:
            return open_from
        versions = self._versions(batch_id, open_from).where(F.col("day") < F.lit(closed_before))
        w = Window.partitionBy("ticker", "date").orderBy(F.col("batch").desc())
        latest = versions.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v", "batch")
        self._overwrite(latest, self.final_path, ["day"])
        return closed_before

    def current_bars(self) -> DataFrame:
        """The latest version of every bar: one row per ``(ticker, date)``.

        Folded days come from the final bars; only the days after the last fold are read from
        the version files (pruned by the ``day`` partition).
        """
        open_from = self._read(self.progress_path, PROGRESS).agg(F.max("open_from")).first()[0]
        w = Window.partitionBy("ticker", "date").orderBy(F.col("batch").desc())
        versions = self._versions(None, open_from)
        latest = versions.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1)
        recent = latest.select(*TRADE_BAR_COLUMNS)
        if open_from is None:
            return recent
        final = self._read(self.final_path, FINAL_BARS).where(F.col("day") < F.lit(open_from))
        return final.select(*TRADE_BAR_COLUMNS).unionByName(recent)
