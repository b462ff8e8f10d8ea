"""Every job against its independent DuckDB statement, on the small scale and on the odd tables.

The odd tables hold NULL and NaN prices, repeated rows and repeated keys within one fetch.
"""

from __future__ import annotations

import os

import pytest
from frames import diff_multisets, duckdb_views, rows_of

from barsmith.plans import jobs
from barsmith.plans.duckdb_sql import DUCKDB_SQL
from barsmith.streaming import jobs as streaming_jobs

DATASETS = ["sf0.001", "odd"]
STREAMING = {n for n in DUCKDB_SQL if n.startswith("streaming_")}


def _job(name):
    return getattr(streaming_jobs, name) if name in STREAMING else getattr(jobs, name)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_job_matches_duckdb_sql(spark, data_root, dataset, name):
    tables = os.path.join(data_root, dataset)
    want = rows_of(duckdb_views(tables).execute(DUCKDB_SQL[name]).df())
    got = rows_of(_job(name)(spark, tables).toPandas())
    problem = diff_multisets(got, want)
    assert problem is None, f"{name} on {dataset}: {problem}"


@pytest.mark.parametrize("name", ["silver_prices", "monthly_summary", "trade_bars_1m", "return_histogram"])
def test_job_matches_duckdb_sql_sf001(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.01")
    want = rows_of(duckdb_views(tables).execute(DUCKDB_SQL[name]).df())
    got = rows_of(_job(name)(spark, tables).toPandas())
    assert diff_multisets(got, want) is None
