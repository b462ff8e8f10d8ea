"""Storage behaviour of the bronze, silver and gold layers and of the staged refresh.

Every case writes into its own new temporary folder. Tickers and prices are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.plans import medallion
from barsmith.sources import layers as store
from barsmith.sources import schemas
from barsmith.sources.layers import Layers


def _fetches(spark, rows):
    data = [(dt.datetime.fromisoformat(d) if d else None, o, o, o, c, v, t, ing) for t, ing, d, o, c, v in rows]
    df = spark.createDataFrame(data, schemas.DAILY_FETCHES)
    return df.withColumns({"source_file": F.lit("f"), "source_row": F.monotonically_increasing_id()})


def _watch(spark, tickers):
    return spark.createDataFrame([(t, "core", dt.datetime(2024, 1, 1)) for t in tickers], schemas.WATCHLIST)


def _silver_rows(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(d), 1.0, 1.0, 1.0, c, 5, t, "2020-01-01T00:00:00", None) for t, d, c in rows],
        schemas.SILVER,
    )


def test_same_day_second_write_replaces_first_and_other_days_stay(spark, scratch_dir):
    layers = Layers(scratch_dir)
    watch = _watch(spark, ["0700", "ZZZ"])
    first = _fetches(spark, [("0700", "2024-05-01T10:00:00", "2024-04-30", 1.0, 1.0, 10.0),
                             ("0700", "2024-04-30T10:00:00", "2024-04-29", 1.0, 1.0, 10.0)])
    medallion.ingest_stage(spark, first, watch, layers.bronze)
    second = _fetches(spark, [("0700", "2024-05-01T18:00:00", "2024-04-30", 2.0, 2.0, 20.0)])
    medallion.ingest_stage(spark, second, watch, layers.bronze)
    rows = store.read_bronze(spark, layers.bronze).collect()
    assert sorted((r["snapshot_date"].isoformat(), r["close"]) for r in rows) == [("2024-04-30", 1.0), ("2024-05-01", 2.0)]
    assert {r["ticker"] for r in rows} == {"0700"}
    # Rerunning the same landing changes nothing.
    medallion.ingest_stage(spark, second, watch, layers.bronze)
    assert store.read_bronze(spark, layers.bronze).count() == 2


def test_silver_refresh_replaces_processed_tickers_only(spark, scratch_dir):
    layers = Layers(scratch_dir)
    prior = _silver_rows(spark, [("KEEP", "2023-01-02", 5.0), ("GONE", "2023-01-02", 5.0), ("NEW", "2023-01-02", 9.0)])
    store.restore_silver(spark, prior, layers.silver)
    watch = _watch(spark, ["KEEP", "GONE", "NEW", "0700"])
    fetches = _fetches(spark, [
        # Every bar of GONE is invalid: its silver becomes empty.
        ("GONE", "2024-01-05T10:00:00", "2024-01-04", 1.0, 0.0, 1.0),
        # NEW is rebuilt from its own fetches; the older snapshot wins for the shared bar.
        ("NEW", "2024-01-05T10:00:00", "2024-01-04", 1.0, 3.0, 1.0),
        ("NEW", "2024-01-06T10:00:00", "2024-01-04", 1.0, 4.0, 1.0),
        ("NEW", "2024-01-06T10:00:00", "2024-01-05", 1.0, 6.0, 1.0),
        ("0700", "2024-01-06T10:00:00", "2024-01-05", 1.0, 6.0, 1.0),
        # Not on the watchlist: never landed.
        ("OFF", "2024-01-06T10:00:00", "2024-01-05", 1.0, 6.0, 1.0),
    ])
    medallion.run_refresh(spark, layers, fetches, watch, stages=("silver", "ingest"))
    silver = store.read_silver(spark, layers.silver).collect()
    by_ticker = {}
    for r in silver:
        by_ticker.setdefault(r["ticker"], []).append((r["date"].date().isoformat(), r["close"], r["daily_return"]))
    assert set(by_ticker) == {"KEEP", "NEW", "0700"}
    assert by_ticker["KEEP"] == [("2023-01-02", 5.0, None)]
    assert sorted(by_ticker["NEW"]) == [("2024-01-04", 3.0, None), ("2024-01-05", 6.0, 1.0)]
    assert isinstance(by_ticker["0700"][0][1], float)


def test_gold_untouched_without_silver_and_missing_gold_is_skipped(spark, scratch_dir):
    layers = Layers(scratch_dir)
    watch = _watch(spark, ["AAA"])
    store.restore_silver(spark, _silver_rows(spark, [("AAA", "2024-01-02", 1.0), ("AAA", "2024-01-03", 2.0)]), layers.silver)
    assert medallion.gold_stage(spark, layers, watch)
    counts = {r["table_name"]: r["row_count"] for r in medallion.gold_counts(spark, layers).collect()}
    assert counts == {"enriched_prices": 2, "monthly_summary": 1, "top_performers": 1}
    # No listed ticker has silver: gold stays as it was.
    assert not medallion.gold_stage(spark, layers, _watch(spark, ["NONE"]))
    assert store.read_gold(spark, layers, "enriched_prices").count() == 2

    other = Layers(scratch_dir + "/other")
    store.write_gold(store.read_gold(spark, layers, "monthly_summary"), other.gold("monthly_summary"))
    published = {r["table_name"]: r["row_count"] for r in medallion.publish_stage(spark, other).collect()}
    assert published == {"monthly_summary": 1}
    got = spark.sql("SELECT ticker FROM monthly_summary WHERE trading_days >= :n", args={"n": 2}).collect()
    assert [r["ticker"] for r in got] == ["AAA"]


def test_full_refresh_is_repeatable(spark, scratch_dir):
    layers = Layers(scratch_dir)
    watch = _watch(spark, ["AAA", "BBB"])
    rows = []
    for i in range(40):
        d = (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat()
        rows.append(("AAA", "2024-02-15T10:00:00", d, 10.0 + i, 10.5 + i, 100.0))
        rows.append(("BBB", "2024-02-15T10:00:00", d, 20.0 - i / 10, 20.0 - i / 20, 50.0))
    fetches = _fetches(spark, rows)
    first = sorted(medallion.run_refresh(spark, layers, fetches, watch).collect())
    again = sorted(medallion.run_refresh(spark, layers, fetches, watch).collect())
    assert first == again
    counts = dict(first)
    assert counts["bronze"] == 80 and counts["silver"] == 80 and counts["enriched_prices"] == 80
    assert counts["monthly_summary"] == 4 and counts["top_performers"] == 4


def test_emptied_ticker_with_quote_in_symbol_is_cleared(spark, scratch_dir):
    layers = Layers(scratch_dir)
    odd = "X'Y.B"
    store.restore_silver(spark, _silver_rows(spark, [(odd, "2023-01-02", 5.0), ("KEEP", "2023-01-02", 5.0)]), layers.silver)
    watch = _watch(spark, [odd])
    # Its only fetched bar has a negative volume, so cleaning leaves nothing.
    fetches = _fetches(spark, [(odd, "2024-01-05T10:00:00", "2024-01-04", 1.0, 2.0, -1.0)])
    medallion.run_refresh(spark, layers, fetches, watch, stages=("ingest", "silver"))
    assert sorted(r["ticker"] for r in store.read_silver(spark, layers.silver).collect()) == ["KEEP"]


def test_publishing_never_drops_a_table_with_data_of_its_own(spark, scratch_dir):
    layers = Layers(scratch_dir)
    store.write_gold(spark.createDataFrame([], schemas.MONTHLY), layers.gold("top_performers"))
    spark.sql("CREATE DATABASE IF NOT EXISTS own_tables")
    spark.sql("CREATE TABLE own_tables.top_performers AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="data of its own"):
        store.publish_tables(spark, layers, "own_tables")
    assert spark.table("own_tables.top_performers").count() == 1


def test_gold_write_that_stops_early_leaves_the_table_readable(spark, scratch_dir):
    layers = Layers(scratch_dir)
    path = layers.gold("monthly_summary")
    row = spark.createDataFrame([("AAA",)], "ticker STRING")
    # A table stored without versions, as by other tools, counts as the oldest version.
    row.write.parquet(path)
    assert [r["ticker"] for r in store.read_gold(spark, layers, "monthly_summary").collect()] == ["AAA"]
    failing = spark.range(8, numPartitions=8).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise("BBB").alias("ticker"))
    with pytest.raises(Exception, match="stopped"):
        store.write_gold(failing, path)
    assert [r["ticker"] for r in store.read_gold(spark, layers, "monthly_summary").collect()] == ["AAA"]
    before = store.read_gold(spark, layers, "monthly_summary")
    store.write_gold(before.select(F.concat("ticker", F.lit("2")).alias("ticker")), path)
    assert [r["ticker"] for r in store.read_gold(spark, layers, "monthly_summary").collect()] == ["AAA2"]
    assert [r["ticker"] for r in before.collect()] == ["AAA"]  # a reader of the old version goes on
