"""Declared schemas of the landed tables and of every stored layer.

Jobs always read with a declared schema: no inference pass over the files, a stable column order,
and partition columns keep their declared type (ticker ``0700`` stays the text ``0700``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES = {
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
    "DOUBLE": DoubleType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
}


def ddl(text: str) -> StructType:
    """A flat schema from ``"name TYPE, ..."`` text, built without a running session."""
    fields = []
    for part in text.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind.upper()], True))
    return StructType(fields)


# Raw daily bars as fetched: provider column names, one row per bar per fetch.
DAILY_FETCHES = ddl(
    "Date TIMESTAMP_NTZ, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume DOUBLE, "
    "ticker STRING, ingested_at STRING"
)

# Raw 5-minute bars as fetched; the bar time is an instant.
INTRADAY_FETCHES = ddl(
    "Datetime TIMESTAMP, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume DOUBLE, "
    "ticker STRING, ingested_at STRING"
)

# Raw trade prints from a consolidated feed, in arrival order.
TRADES = ddl(
    "trade_id BIGINT, ticker STRING, ts TIMESTAMP, price DOUBLE, size BIGINT, venue STRING, "
    "conditions STRING, received_at TIMESTAMP"
)

# Configured ticker lists.
WATCHLIST = ddl("ticker STRING, list_name STRING, added_at TIMESTAMP_NTZ")

# Bronze: landed rows with lowercase names and their snapshot day. ``source_file`` and
# ``source_row`` say where the landed row came from; they give "first in the table" an explicit
# meaning for deduplication and make re-landing the same input idempotent.
BRONZE_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker", "ingested_at", "snapshot_date"]
BRONZE = ddl(
    "date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "ticker STRING, ingested_at STRING, snapshot_date DATE, source_file STRING, source_row BIGINT"
)
BRONZE_PARTITIONS = ["snapshot_date", "ticker"]

# Silver: one clean bar per (ticker, date) with its return against the previous bar.
SILVER_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker", "ingested_at", "daily_return"]
SILVER = ddl(
    "date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "ticker STRING, ingested_at STRING, daily_return DOUBLE"
)

# Gold.
ENRICHED_COLUMNS = SILVER_COLUMNS + ["ma_7", "ma_30", "ma_90"]
ENRICHED = ddl(
    "date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "ticker STRING, ingested_at STRING, daily_return DOUBLE, ma_7 DOUBLE, ma_30 DOUBLE, ma_90 DOUBLE"
)
MONTHLY_COLUMNS = [
    "ticker",
    "year_month",
    "open",
    "close",
    "high",
    "low",
    "avg_volume",
    "total_volume",
    "avg_daily_return",
    "volatility",
    "trading_days",
    "monthly_return",
]
MONTHLY = ddl(
    "ticker STRING, year_month STRING, open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE, "
    "avg_volume DOUBLE, total_volume BIGINT, avg_daily_return DOUBLE, volatility DOUBLE, "
    "trading_days BIGINT, monthly_return DOUBLE"
)
GOLD_TABLES = {"enriched_prices": ENRICHED, "monthly_summary": MONTHLY, "top_performers": MONTHLY}

# Resampled bars (from finer bars) and bars rolled up from trade prints.
RESAMPLED_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "bars"]
TRADE_BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "trades"]
TRADE_BARS = ddl(
    "ticker STRING, date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, trades BIGINT"
)

# Row counts of stored or published tables.
TABLE_COUNTS = ddl("table_name STRING, row_count BIGINT")
