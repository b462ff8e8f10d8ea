"""Streaming sources over landed tables."""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsmith.sources.landed import with_position


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern that matches exactly ``<tables_dir>/<name>.parquet``.

    The streaming file source needs a folder or a pattern; a pattern accepts a table stored as a
    single file as well as one stored as a folder of files.
    """
    return f"{_glob.escape(tables_dir)}/{_glob.escape(name)}.parque[t]"


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None, position: bool = True
) -> DataFrame:
    """Read files arriving at ``path`` (a folder or pattern) as a stream, with a declared schema.

    With ``position`` the rows carry ``source_file``/``source_row``, which identify each landed row
    exactly; the sinks use them to make replayed micro-batches idempotent.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    return with_position(df) if position else df
