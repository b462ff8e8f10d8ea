"""Bronze kept as one Parquet file per ticker and snapshot day: ``<root>/<T>/<T>_<YYYYMMDD>.parquet``.

This is the layout a per-ticker downloader leaves behind. The reader takes all files in one scan
with a declared schema and recovers the snapshot day from the file name, so such a folder can be
fed to the silver job directly. Folders whose files differ in how they store times and volumes, or
in their columns, are read by :func:`read_mixed_snapshots`, each file by its own types. Frames that were read
apart are stacked with :func:`union_snapshots`.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType, TimestampType

from barsmith.functions.time import micros_to_ntz, time_text_to_ntz, utc_wall_clock
from barsmith.sources import schemas
from barsmith.sources.landed import with_position

# Snapshot file names: the ticker, an underscore and the snapshot day as YYYYMMDD.
SNAPSHOT_FILE = r"^(.*)_([0-9]{8})\.parquet$"


def read_snapshot_files(spark: SparkSession, root: str, schema: StructType = schemas.DAILY_FETCHES) -> DataFrame:
    """Every snapshot file below ``root`` as fetch rows with ``snapshot_date``, ``source_file``, ``source_row``.

    ``snapshot_date`` comes from the file name's ``YYYYMMDD`` tag (a file rewritten on the same day
    keeps one snapshot per ticker and day by construction). Files whose names do not follow the
    layout are skipped. Rows keep the file's own order through ``source_row``.

    Files whose times are in nanoseconds, as pandas writes them, need a ``schema`` that declares
    ``Date`` or ``Datetime`` as ``BIGINT``. Such times become UTC wall-clock time, cut to
    microseconds. The session setting that lets Spark read them is switched on for this.
    """
    nanos = [f.name for f in schema.fields if f.name in ("Date", "Datetime") and f.dataType == LongType()]
    if nanos:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(root)
    name = F.col("_metadata.file_name")
    tag = F.regexp_extract(name, SNAPSHOT_FILE, 2)
    out = with_position(df)
    for time in nanos:
        # Whole numbers throughout: a double cannot hold nanoseconds since 1970 exactly.
        out = out.withColumn(time, micros_to_ntz(F.expr(f"({time} - pmod({time}, 1000)) div 1000")))
    out = out.withColumn("snapshot_date", F.to_date(F.nullif(tag, F.lit("")), "yyyyMMdd"))
    return out.where(F.col("snapshot_date").isNotNull())


_TIMES = ("Date", "Datetime")
_NUMBERS = ("Open", "High", "Low", "Close", "Volume")
_TEXTS = ("ticker", "ingested_at")


def _unified(extra: tuple[str, ...]):
    """Rows of whole Parquet files, whatever types a file has: times as text or as microseconds since 1970."""
    names = [*_NUMBERS, *extra]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows = pq.read_table(io.BytesIO(content.as_buffer()))
                nothing = pa.nulls(len(rows))
                time = next((rows[name] for name in _TIMES if name in rows.column_names), None)
                if time is None:
                    raise ValueError(f"{path} has no column {' or '.join(_TIMES)}")
                text = pa.types.is_string(time.type) or pa.types.is_large_string(time.type)
                micros = nothing if text else time.cast(pa.timestamp("us", time.type.tz) if pa.types.is_timestamp(time.type) else pa.timestamp("us"), safe=False).cast(pa.int64())
                column = lambda name, kind: (rows[name] if name in rows.column_names else nothing).cast(kind)
                table = pa.table({
                    "time_text": (time if text else nothing).cast(pa.string()), "time_micros": micros.cast(pa.int64()),
                    **{name: column(name, pa.float64()) for name in names}, **{name: column(name, pa.string()) for name in _TEXTS},
                    "source_file": pa.array([path] * len(rows), pa.string()), "source_row": pc.cast(pa.array(range(len(rows))), pa.int64())})
                yield from table.to_batches()

    columns = ["time_text string", "time_micros long", *(f"`{name}` double" for name in names), *(f"{name} string" for name in _TEXTS), "source_file string", "source_row long"]
    return read, ", ".join(columns)


def read_mixed_snapshots(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every Parquet file below ``root`` as fetch rows, each read by its own stored types.

    A file's times may be text, with or without an offset from UTC, or timestamps of any unit, and its
    numbers integers or floating-point; none of that changes a row. Times become UTC wall-clock time, cut
    to microseconds, in a column ``Date``; time text that can't be read fails. ``extra`` names further
    numeric columns to carry along, null where a file lacks them. Files are read whole by the task
    that gets them, as a file holds one fetch; ``source_file`` and ``source_row`` keep their order.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    read, schema = _unified(extra)
    rows = files.select("path", "content").mapInArrow(read, schema)
    date = F.coalesce(micros_to_ntz(F.col("time_micros")), time_text_to_ntz("time_text"))
    return rows.select(date.alias("Date"), *(F.col(f"`{name}`") for name in (*_NUMBERS, *extra)), *_TEXTS, "source_file", "source_row")


_WIDER = {IntegerType(): DoubleType(), LongType(): DoubleType()}


def union_snapshots(frames: list[DataFrame]) -> DataFrame:
    """Stack snapshot frames by column name, filling absent columns with NULL.

    Integer price or volume columns are widened to double (so a snapshot with whole-number volume
    stacks with one holding NaN), and instant times become UTC wall-clock ``TIMESTAMP_NTZ``.
    """
    if not frames:
        raise ValueError("no snapshot frames to stack")

    def widen(df: DataFrame) -> DataFrame:
        cols = []
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            if field.dataType in _WIDER and field.name.lower() in {"open", "high", "low", "close", "volume"}:
                c = c.cast(_WIDER[field.dataType])
            elif isinstance(field.dataType, TimestampType):
                c = utc_wall_clock(c)
            cols.append(c.alias(field.name))
        return df.select(*cols)

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [widen(f) for f in frames])
