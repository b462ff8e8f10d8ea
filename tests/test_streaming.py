"""Streaming jobs converge to the batch jobs whatever the arrival order, batch size or restarts.

The landed tables are split into several files (whole fetches per file, or trades in arrival
order) in a new temporary folder, and streamed one file per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
from frames import diff_multisets, duckdb_views, rows_of

from barsmith.plans import jobs
from barsmith.plans.duckdb_sql import INGEST_DAILY_BARS_SQL, STREAMING_TRADE_BARS_1M_SQL
from barsmith.sources import landed, schemas
from barsmith.sources import layers as store
from barsmith.sources.layers import Layers
from barsmith.streaming import jobs as streaming
from barsmith.streaming.snapshots import SnapshotRefresh, read_landed, read_monthly
from barsmith.streaming.sources import stream_table
from barsmith.streaming.trades import TradeBars


def _split_fetches(tables: str, out_dir: str, seed: int, per_file: int = 3) -> list[str]:
    """Write the daily fetches as files of whole fetches, in shuffled fetch order."""
    table = pq.read_table(os.path.join(tables, "daily_fetches.parquet"))
    keys = sorted({(t, i) for t, i in zip(table["ticker"].to_pylist(), table["ingested_at"].to_pylist())})
    random.Random(seed).shuffle(keys)
    paths = []
    for n in range(0, len(keys), per_file):
        chunk = keys[n : n + per_file]
        mask = None
        for t, i in chunk:
            m = pc.and_(pc.equal(table["ticker"], t), pc.equal(table["ingested_at"], i))
            mask = m if mask is None else pc.or_(mask, m)
        path = os.path.join(out_dir, f"part-{n // per_file:05d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def _multiset(df):
    return rows_of(df.toPandas())


def test_streaming_silver_and_monthly_converge_out_of_order(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    source = os.path.join(scratch_dir, "landing")
    os.makedirs(source)
    _split_fetches(tables, source, seed=7)
    layers = Layers(os.path.join(scratch_dir, "layers"))
    monthly_path = os.path.join(scratch_dir, "layers", "monthly")
    streaming.land_daily_stream(spark, source, layers, monthly_path=monthly_path, max_files_per_trigger=2)
    assert diff_multisets(_multiset(store.read_silver(spark, layers.silver)), _multiset(jobs.silver_prices(spark, tables))) is None
    assert diff_multisets(_multiset(read_monthly(spark, monthly_path)), _multiset(jobs.monthly_summary(spark, tables))) is None


def test_streaming_bronze_restarts_without_loss_or_duplicates(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    staged = os.path.join(scratch_dir, "staged")
    source = os.path.join(scratch_dir, "landing")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split_fetches(tables, staged, seed=11, per_file=4)
    layers = Layers(os.path.join(scratch_dir, "layers"))
    watch = jobs._watchlist(spark, tables).select("ticker").distinct()
    half = len(files) // 2
    for path in files[:half]:
        os.link(path, os.path.join(source, os.path.basename(path)))
    streaming.land_daily_stream(spark, source, layers, tickers=watch, max_files_per_trigger=1)
    # The stream stops; more fetches land; the same checkpoint picks up from where it stopped.
    for path in files[half:]:
        os.link(path, os.path.join(source, os.path.basename(path)))
    streaming.land_daily_stream(spark, source, layers, tickers=watch, max_files_per_trigger=3)
    got = read_landed(spark, layers.bronze).select(*schemas.BRONZE_COLUMNS)
    want = duckdb_views(tables).execute(INGEST_DAILY_BARS_SQL).df()
    assert diff_multisets(_multiset(got), rows_of(want)) is None


def test_replayed_batch_changes_nothing(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    layers = Layers(scratch_dir)
    batch = landed.read_daily_fetches(spark, tables)
    handler = SnapshotRefresh(spark, layers.bronze, silver_path=layers.silver)
    handler(batch, 0)
    first = _multiset(store.read_silver(spark, layers.silver))
    bronze_rows = read_landed(spark, layers.bronze).count()
    handler(batch, 0)
    assert read_landed(spark, layers.bronze).count() == bronze_rows
    assert diff_multisets(_multiset(store.read_silver(spark, layers.silver)), first) is None


def test_streaming_trade_bars_match_batch_over_kept_trades(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(tables, "trades.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    source = os.path.join(scratch_dir, "feed")
    os.makedirs(source)
    step = max(1, table.num_rows // 6)
    for n, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(source, f"part-{n:05d}.parquet"))
    root = os.path.join(scratch_dir, "bars")
    # Fold final days every second batch so that folded and open days are both exercised.
    bars = TradeBars(spark, root, "1m", fold_every=2)
    stream = stream_table(spark, source, schemas.TRADES, max_files_per_trigger=1, position=False)
    streaming.drain(stream, bars, os.path.join(root, "_checkpoint"))
    want = rows_of(duckdb_views(tables).execute(STREAMING_TRADE_BARS_1M_SQL).df())
    assert diff_multisets(_multiset(bars.current_bars()), want) is None
    assert spark.read.parquet(os.path.join(root, "final")).count() > 0


def test_trade_delivered_again_a_day_later_counts_once_and_closed_state_goes(spark, scratch_dir):
    def trade(number: int, ts: dt.datetime, after: dt.timedelta = dt.timedelta(seconds=1)) -> tuple:
        return number, "AAAA", ts, 10.0, 5, ts + after

    start = dt.datetime(2024, 12, 2, 10, 30)
    days = [[trade(day, start + dt.timedelta(days=day))] for day in range(8)]
    days[1].append(trade(0, start + dt.timedelta(hours=25)))  # the first trade again, with another time
    schema = "trade_id long, ticker string, ts timestamp, price double, size long, received_at timestamp"
    bars = TradeBars(spark, scratch_dir, "1m")
    for number, rows in enumerate(days):
        if number == 5:
            bars = TradeBars(spark, scratch_dir, "1m")  # a restart, which replays the last batch
            bars(spark.createDataFrame(days[4], schema), 4)
        bars(spark.createDataFrame(rows, schema), number)
    found = bars.current_bars().select("date", "trades").collect()
    assert sorted(found) == [(start + dt.timedelta(days=day), 1) for day in range(8)]
    hours = {row[0] for row in spark.read.parquet(bars.copies_path).select("hour").distinct().collect()}
    assert not {int((start + dt.timedelta(days=4)).replace(tzinfo=dt.timezone.utc).timestamp() // 3600)} & {int(hour) for hour in hours}


def test_job_resumes_in_its_folder(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    first = _multiset(streaming.streaming_trade_bars_1m(spark, tables, scratch_dir))
    assert first and diff_multisets(_multiset(streaming.streaming_trade_bars_1m(spark, tables, scratch_dir)), first) is None
    assert len([x for x in os.listdir(os.path.join(scratch_dir, "progress")) if x.startswith("batch=")]) == 1
