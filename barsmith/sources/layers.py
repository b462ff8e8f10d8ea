"""Storage layers: bronze snapshots, silver bars and gold tables as Parquet, plus SQL publishing.

Layout below one root folder:

- ``bronze/snapshot_date=<day>/ticker=<symbol>/``: landed daily fetches, one fetch per ticker and
  UTC day. Rewriting a ticker's day replaces only that partition (dynamic partition overwrite).
- ``intraday_bronze/...``: the same for 5-minute fetches, kept apart from daily bronze.
- ``silver/ticker=<symbol>/``: clean bars. A refresh replaces exactly the partitions of the
  tickers it processed, including those that end up empty, and leaves every other ticker alone.
- ``gold/<table>.versions/<n>/``: ``enriched_prices``, ``monthly_summary``, ``top_performers``. Each
  refresh writes a new version; readers take the newest complete one. Old versions stay.

Every read declares its schema, so partition values are never type-inferred (``0700`` stays
text). All writes go through Spark's commit protocol, so a lost executor only retries its tasks
and a stopped run can simply be rerun: each step rewrites the same partitions from the layer
before it.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.sources import schemas

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layers:
    """Paths of the layers below one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def intraday_bronze(self) -> str:
        return f"{self.root}/intraday_bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def intraday_silver(self) -> str:
        return f"{self.root}/intraday_silver"

    def gold(self, name: str) -> str:
        if name not in schemas.GOLD_TABLES:
            raise ValueError(f"unknown gold table {name!r}")
        return f"{self.root}/gold/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _dynamic_overwrite(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def only_tickers(stored: DataFrame, tickers: DataFrame) -> DataFrame:
    """Stored rows of ``tickers``, with the ticker names as literals so that only their partitions are read.

    The list is brought to the driver, which lists one folder for each of these tickers anyway.
    """
    names = [row["ticker"] for row in tickers.select("ticker").distinct().collect() if row["ticker"] is not None]
    return stored.where(F.col("ticker").isin(names))


# -- bronze ---------------------------------------------------------------------------------


def write_bronze(bronze: DataFrame, path: str, batch: int | None = None) -> None:
    """Write landed snapshots, replacing only the ``(snapshot_date, ticker)`` partitions present.

    A second fetch of a ticker on the same UTC day therefore replaces that day's snapshot, and
    other days and tickers stay untouched. Rows are clustered by the partition columns first, so
    each partition folder is written by one task: one file per ticker and day, not one per task.
    A partition holds one fetch, so no task gets more than one fetch's rows per folder.

    With a ``batch`` number, each partition has a folder for every batch, and only folders of the
    same number are replaced.
    """
    rows = bronze.select(*[f.name for f in schemas.BRONZE.fields]).repartition(*schemas.BRONZE_PARTITIONS)
    if batch is None:
        _dynamic_overwrite(rows, path, schemas.BRONZE_PARTITIONS)
    else:
        _dynamic_overwrite(rows.withColumn("batch", F.lit(batch)), path, [*schemas.BRONZE_PARTITIONS, "batch"])


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """All stored snapshots (with ``source_file``/``source_row``); empty if nothing was landed."""
    return _read(spark, path, schemas.BRONZE)


# -- silver ---------------------------------------------------------------------------------


def replace_ticker_partitions(
    spark: SparkSession, rows: DataFrame, path: str, processed: DataFrame, schema: StructType
) -> None:
    """Replace the ``ticker=`` partitions of every ``processed`` ticker with its ``rows``.

    One write does it all: every processed ticker also gets a row without values, so that the folder of
    a ticker that has no rows left is replaced too. Readers leave those rows out. Tickers not
    processed are never touched. Large tickers are split over several tasks and files.
    """
    emptied = [F.col(f.name) if f.name == "ticker" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    replaced = rows.select(*[f.name for f in schema.fields]).unionByName(processed.select("ticker").distinct().select(*emptied))
    _dynamic_overwrite(replaced.hint("rebalance", "ticker"), path, ["ticker"])


def write_silver(spark: SparkSession, silver: DataFrame, path: str, processed: DataFrame) -> None:
    """Replace the silver of every ``processed`` ticker with its rows in ``silver``.

    A processed ticker whose cleaning left no rows ends with no silver; other tickers' silver is
    left untouched.
    """
    replace_ticker_partitions(spark, silver, path, processed, schemas.SILVER)


def read_silver(spark: SparkSession, path: str, tickers: DataFrame | None = None) -> DataFrame:
    """Stored silver, optionally only for ``tickers`` (reading their partitions alone)."""
    silver = _read(spark, path, schemas.SILVER).where("close is not null")
    if tickers is not None:
        silver = only_tickers(silver, tickers)
    return silver.select(*schemas.SILVER_COLUMNS)


def restore_silver(spark: SparkSession, silver: DataFrame, path: str) -> None:
    """Store an existing silver table (for example one kept from an earlier run) as the silver layer."""
    cols = [f.name for f in schemas.SILVER.fields]
    _dynamic_overwrite(silver.select(*cols).hint("rebalance", "ticker"), path, ["ticker"])


# -- gold -----------------------------------------------------------------------------------


def _gold_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions of a gold table, complete or not, newest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.versions")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return sorted((int(name) for name in names if re.fullmatch(r"\d+", name)), reverse=True)


def gold_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of a gold table's newest complete version; a table stored without versions is its own oldest one."""
    folders = [*(f"{path}.versions/{number}" for number in _gold_versions(spark, path)), path]
    return next((folder for folder in folders if path_exists(spark, f"{folder}/_SUCCESS")), None)


def write_gold(df: DataFrame, path: str) -> None:
    """Replace a gold table whole, at once, when all of it is written.

    Until then, and if the write stops early, readers see the version before. One run writes at a time.
    """
    number = max(_gold_versions(df.sparkSession, path), default=0) + 1
    # Spark adds the marker that readers look for as the last file.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{path}.versions/{number}")


def read_gold(spark: SparkSession, layers: Layers, name: str) -> DataFrame:
    """A stored gold table; empty if it was never written."""
    schema, folder = schemas.GOLD_TABLES[name], gold_folder(spark, layers.gold(name))
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


def publish_tables(spark: SparkSession, layers: Layers, database: str | None = None) -> dict[str, DataFrame]:
    """Create or replace one SQL table per stored gold table, under the table's own name.

    A missing gold table is skipped, leaving any older SQL table of that name in place. Tables
    are external: replacing one drops only its catalog entry, never the gold files. A table of that
    name which holds data of its own is not ours, and fails; publish into another ``database`` then.
    A published table shows the version that it was made from until tables are published again.
    Returns the published tables by name; query them with ``spark.sql(text, args=...)``.
    """
    published = {}
    for name, schema in schemas.GOLD_TABLES.items():
        path = gold_folder(spark, layers.gold(name))
        if path is None:
            log.warning("gold table %s is missing; keeping any published table of that name", name)
            continue
        qualified = f"{database}.{name}" if database else name
        if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType == "MANAGED":
            raise ValueError(f"{qualified} holds data of its own; publish the gold tables into another database")
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)
        published[name] = spark.table(qualified)
    return published
