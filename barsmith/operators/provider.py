"""Shaping provider output into fetch rows: flat columns, lineage stamps, run-clock tags."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIME_COLUMNS = ("Date", "Datetime")


def flatten_columns(df: DataFrame, ticker: str | None = None) -> DataFrame:
    """Flat, named columns from a provider frame with two-level headers and a time index.

    A two-level header such as ``("Close", "AAPL")`` arrives as a struct column ``Close`` with a
    field per symbol; it becomes the plain column ``Close`` holding the field for ``ticker`` (or
    the only field, when ``ticker`` is not given). Flat columns pass unchanged. The time index
    (``Date`` or ``Datetime``) becomes the first column.
    """
    cols: list[tuple[str, object]] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            names = field.dataType.fieldNames()
            if ticker is not None and ticker in names:
                pick = ticker
            elif len(names) == 1:
                pick = names[0]
            else:
                raise ValueError(f"column {field.name!r} has several symbols {names}; pass ticker=")
            cols.append((field.name, F.col(field.name).getField(pick).alias(field.name)))
        else:
            cols.append((field.name, F.col(field.name)))
    time_first = sorted(cols, key=lambda nc: 0 if nc[0] in TIME_COLUMNS else 1)
    return df.select(*[c for _, c in time_first])


def run_clock_tags(run_time: _dt.datetime | None = None) -> tuple[str, str]:
    """``(ingested_at, snapshot tag)`` of one run: UTC ISO text and ``YYYYMMDD``, from one clock read."""
    t = run_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return t.isoformat(), t.strftime("%Y%m%d")


def stamp_lineage(df: DataFrame, ticker: str, run_time: _dt.datetime | None = None) -> DataFrame:
    """Add the constant ``ticker`` and ``ingested_at`` columns a fetch row carries."""
    ingested_at, _ = run_clock_tags(run_time)
    return df.withColumns({"ticker": F.lit(ticker), "ingested_at": F.lit(ingested_at)})
