"""Readers for landed tables (what the provider and the trade feed deliver).

Every reader declares its schema and, where row order carries meaning (a fetch lists its bars in
provider order), adds the row's position in the landed files: ``source_file`` and ``source_row``
from Spark's hidden ``_metadata`` column. Positions are per file, so they stay correct however
Spark splits files into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.sources import schemas
from barsmith.session import table_path


def with_position(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``source_row``: where each row sits in the files read."""
    return df.withColumns(
        {"source_file": F.col("_metadata.file_path"), "source_row": F.col("_metadata.row_index")}
    )


def read_table(spark: SparkSession, path: str, schema: StructType, position: bool = False) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, optionally with row positions."""
    df = spark.read.schema(schema).parquet(path)
    return with_position(df) if position else df


def read_daily_fetches(spark: SparkSession, tables_dir: str, position: bool = True) -> DataFrame:
    """Landed daily fetches (``daily_fetches``)."""
    return read_table(spark, table_path(tables_dir, "daily_fetches"), schemas.DAILY_FETCHES, position)


def read_intraday_fetches(spark: SparkSession, tables_dir: str, position: bool = True) -> DataFrame:
    """Landed 5-minute fetches (``intraday_fetches``)."""
    return read_table(spark, table_path(tables_dir, "intraday_fetches"), schemas.INTRADAY_FETCHES, position)


def read_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trade prints (``trades``)."""
    return read_table(spark, table_path(tables_dir, "trades"), schemas.TRADES)


def read_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured ticker lists (``watchlist``)."""
    return read_table(spark, table_path(tables_dir, "watchlist"), schemas.WATCHLIST)


def read_silver_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored silver table (for example the silver left by an earlier run)."""
    return read_table(spark, path, schemas.SILVER)
