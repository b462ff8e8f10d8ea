"""Tables kept by calendar month whose changes become visible all at once.

Layout below one root folder:

- ``<table>/run=<run>/month=<yyyy-MM>/``: the months that a run wrote anew.
- ``versions/<n>.json``: for every table and month, the run that wrote it; ``n`` counts finished runs.

A run writes its months into folders of its own and adds the list last. Readers follow the newest
list, so they see all changes of a run or none, and a run that stops early leaves nothing but folders
that no list names. Earlier versions stay readable; nothing is ever overwritten or removed. One run
writes at a time.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTables:
    """Reads and writes the tables below ``root``; ``schemas`` names them and their columns."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]) -> None:
        self.spark, self.root, self.schemas = spark, root, schemas

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """Number of the newest complete version, 0 before the first."""
        folder, files = self._path("")
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        return max((int(name.removesuffix(".json")) for name in names if re.fullmatch(r"\d+\.json", name)), default=0)

    def months(self) -> dict[str, dict[str, str]]:
        """For each table, the run that wrote each month."""
        if not (version := self.version()):
            return {name: {} for name in self.schemas}
        path, _ = self._path(f"{version}.json")
        return json.loads(self.spark.read.text(path.toString(), wholetext=True).first()[0])

    def _read(self, table: str, held: dict[str, str]) -> DataFrame:
        if not held:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*(f"{self.root}/{table}/run={run}/month={month}" for month, run in sorted(held.items())))

    def read(self, table: str, months: list[str] | None = None) -> DataFrame:
        """A table as of the newest version, or only some of its months."""
        return self._read(table, {month: run for month, run in self.months()[table].items() if months is None or month in months})

    @staticmethod
    def new_run() -> str:
        """A name for the folders of one run, which no earlier run has used."""
        return uuid.uuid4().hex[:12]

    def write(self, table: str, rows: DataFrame, month: Column, run: str) -> DataFrame:
        """Write whole months of a table, unseen by readers until the commit; returns them, read back.

        Large months are split over several tasks and files, small ones share a task.
        """
        columns = [field.name for field in self.schemas[table].fields]
        path = f"{self.root}/{table}/run={run}"
        rows.select(*columns, month.alias("month")).hint("rebalance", "month").write.partitionBy("month").parquet(path)
        return self.spark.read.schema(self.schemas[table]).parquet(path)

    def commit(self, run: str, written: dict[str, list[str]]) -> None:
        """Show a run's months to readers; ``written`` lists them for each table."""
        version = self.version() + 1
        held = {name: of | dict.fromkeys(written.get(name, ()), run) for name, of in self.months().items()}
        unfinished, files = self._path(f"{run}.unfinished")
        stream = files.create(unfinished, False)
        stream.write(bytearray(json.dumps(held).encode()))
        stream.close()
        if not files.rename(unfinished, self._path(f"{version}.json")[0]):
            raise RuntimeError(f"version {version} of {self.root} exists already; another run wrote at the same time")
