"""Bronze to silver: column normalisation, validation, cleaning and bar-to-bar returns.

The order of steps matters and is fixed: deduplicate snapshots first, then clean, then compute
returns against the previous *surviving* bar. Cleaning first would let a valid newer row replace
an invalid older one, which is not what the silver layer means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.time import time_text_to_ntz, utc_wall_clock
from barsmith.functions.values import is_present
from barsmith.operators.series import MA_WINDOWS, add_daily_return, returns_and_moving_averages
from barsmith.operators.snapshots import dedupe_snapshots
from barsmith.session import ensure_checkpoint_dir
from barsmith.sources.schemas import SILVER_COLUMNS

OHLCV = ["open", "high", "low", "close", "volume"]
REQUIRED = ["ticker", "date", *OHLCV]
# Bookkeeping columns of bronze that do not continue into silver.
BRONZE_ONLY = {"snapshot_date", "source_file", "source_row"}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn each space into ``_`` (``Adj Close`` -> ``adj_close``).

    Nothing else changes. Two names that become equal raise, since one would hide the other.
    """
    names = [c.lower().replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def resolve_time_column(df: DataFrame) -> DataFrame:
    """Name the bar time ``date``: ``date`` if present, otherwise ``datetime``.

    An instant (``TIMESTAMP``) becomes UTC wall-clock time and ISO text is parsed, so ``date`` is
    always ``TIMESTAMP_NTZ``. When both columns exist, ``date`` wins and ``datetime`` fills its
    NULLs.
    """
    types = dict(df.dtypes)

    def as_ntz(name: str) -> Column:
        kind = types[name]
        if kind == "timestamp":
            return utc_wall_clock(name)
        if kind == "string":
            return time_text_to_ntz(name)
        return F.col(name).cast("timestamp_ntz")

    if "date" in types and "datetime" in types:
        return df.withColumn("date", F.coalesce(as_ntz("date"), as_ntz("datetime"))).drop("datetime")
    if "date" in types:
        return df.withColumn("date", as_ntz("date"))
    if "datetime" in types:
        return df.withColumn("datetime", as_ntz("datetime")).withColumnRenamed("datetime", "date")
    return df


def require_columns(df: DataFrame, required: list[str] = REQUIRED) -> DataFrame:
    """Fail early, naming the missing columns, when ``ticker``, the time or an OHLCV column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"bars lack required columns: {', '.join(missing)}")
    return df


def rejection_reason() -> Column:
    """Why cleaning drops a row, or NULL when the row is kept.

    ``no_date`` for a NULL time; ``missing`` when any OHLCV value is NULL or NaN; ``invalid`` when
    ``close <= 0`` or ``volume < 0``. Zero volume is valid; open, high and low are not range-checked.
    """
    all_present = F.lit(True)
    for c in OHLCV:
        all_present = all_present & is_present(c)
    return (
        F.when(F.col("date").isNull(), F.lit("no_date"))
        .when(~all_present, F.lit("missing"))
        .when((F.col("close") <= 0) | (F.col("volume") < 0), F.lit("invalid"))
    )


def clean_bars(df: DataFrame) -> DataFrame:
    """Rows with a time, all five OHLCV values present, ``close > 0`` and ``volume >= 0``.

    Volume becomes an integer only after the NaN rows are gone. Rows without a ticker are dropped.
    """
    kept = df.where(rejection_reason().isNull() & F.col("ticker").isNotNull())
    return kept.withColumn("volume", F.col("volume").cast("long"))


def prepare_bronze(df: DataFrame) -> DataFrame:
    """Normalise names, resolve the time column and check the required columns of bronze-like input."""
    return require_columns(resolve_time_column(normalize_columns(df)))


def clean_prices(bronze: DataFrame, checkpoint: bool = False) -> DataFrame:
    """Bronze snapshots to clean bars without returns: deduplicate, then clean.

    With ``checkpoint``, the bars are written once to the session's checkpoint folder (reliable
    storage, lineage cut), so the series evaluation, which reads its input twice, does not
    deduplicate twice.
    """
    bars = clean_bars(dedupe_snapshots(prepare_bronze(bronze)))
    if not checkpoint:
        return bars
    ensure_checkpoint_dir(bars.sparkSession)
    return bars.checkpoint(eager=True)


def silver_columns(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver columns in their declared order, then ``extra`` and any other non-bookkeeping columns."""
    rest = [c for c in df.columns if c not in SILVER_COLUMNS and c not in BRONZE_ONLY and c not in extra]
    return df.select(*SILVER_COLUMNS, *extra, *rest)


def silver_prices(bronze: DataFrame) -> DataFrame:
    """Bronze snapshots to silver bars: deduplicate, clean, add returns.

    Output columns are the silver columns in their declared order, followed by any extra columns
    the input carried (bronze bookkeeping columns are dropped). One row per ``(ticker, date)``.
    """
    return silver_columns(add_daily_return(clean_prices(bronze, checkpoint=True)))


def enriched_prices(bronze: DataFrame, windows: tuple[int, ...] = MA_WINDOWS) -> DataFrame:
    """Bronze snapshots straight to silver bars with moving averages, in one pass over each series."""
    enriched = returns_and_moving_averages(clean_prices(bronze, checkpoint=True), windows)
    return silver_columns(enriched, tuple(f"ma_{n}" for n in windows))


def rejected_bars(bronze: DataFrame) -> DataFrame:
    """Deduplicated bronze rows that cleaning removes, each with its ``reason``.

    Every deduplicated row is either in :func:`silver_prices` or here; rows that lost
    deduplication to an older snapshot are in neither.
    """
    deduped = dedupe_snapshots(prepare_bronze(bronze))
    return deduped.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
