"""Small helpers the operators share: stored steps, whole rows carried along, and hash buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor never repeats the steps before it, and later steps that
    read the result several times do not compute it again.
    """
    spark = frame.sparkSession
    path = work_dir(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def whole_rows(frame: DataFrame) -> DataFrame:
    """Every column of ``frame`` in one struct column ``row``, so that names never clash."""
    return frame.select(F.struct(*(F.col(f"`{name}`") for name in frame.columns)).alias("row"))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def buckets_for(total: int, per_bucket: int) -> int:
    """How many hash buckets keep about ``per_bucket`` of ``total`` entries each."""
    return max(1, -(-int(total) // per_bucket))


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of ``keys`` in each bucket, in their given order."""
    bucket = keys % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(keys[part[0]] % np.uint64(buckets)), part


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
