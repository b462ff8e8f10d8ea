"""barsmith: Spark-native jobs for market price bars (open, high, low, close, volume).

The package turns overlapping raw provider fetches into a bronze layer of dated snapshots,
deduplicates and cleans them into silver bars with returns, derives moving averages, monthly
summaries and monthly leaders (gold), publishes the gold tables to Spark SQL and shapes
chart-ready datasets. Every job is a lazy DataFrame plan over one table of all tickers;
``ticker`` is a partitioning key, never a driver-side loop.

Layout:

- ``functions``: column expressions (UTC wall-clock time, periods, NaN handling, returns).
- ``sources``: declared schemas, landed-table readers and the bronze/silver/gold layer sinks.
- ``operators``: DataFrame -> DataFrame operators (snapshots, cleaning, series, monthly, resampling,
  trades, reports).
- ``plans``: composite jobs (medallion stages) and the ``(spark, tables_dir)`` query functions.
- ``streaming``: Structured Streaming versions of landing, silver, monthly summary and trade bars.
"""

from barsmith.session import configure_session, get_session, work_dir

__all__ = ["configure_session", "get_session", "work_dir"]
