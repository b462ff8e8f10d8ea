"""The jobs over whole tables: every document, page or vector comes back, also from odd and from empty tables."""

import os

import numpy as np
import pytest

from barsmith.llm import frames, jobs

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
ROWS = {"page_main_text": "pages", "archived_pages": "pages", "benchmark_matches": "documents", "document_quality": "documents", "leaked_credentials": "documents",
        "similar_documents": "documents", "text_likelihood": "documents", "documents_without_repeated_lines": "documents", "encoded_and_decoded": "documents"}


@pytest.mark.parametrize("name", [*ROWS, "nearest_vectors", "packed_sequences", "filter_interactions"])
def test_empty_tables_give_no_rows(spark, data_root, empty_tables, name):
    assert getattr(jobs, name)(spark, empty_tables).isEmpty()


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", ["page_main_text", "benchmark_matches", "leaked_credentials", "encoded_and_decoded"])
def test_every_row_of_odd_tables_comes_back(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    key = "page_id" if ROWS[name] == "pages" else "doc_id"
    ids = lambda frame: sorted(row[0] for row in frame.select(key).collect())
    assert ids(getattr(jobs, name)(spark, tables)) == ids(spark.read.parquet(f"{tables}/{ROWS[name]}.parquet"))


def test_buckets_hold_every_position_once_and_in_order():
    keys = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    for buckets in (1, 7, 10**9):
        parts = list(frames.by_bucket(keys, buckets))
        assert sorted(at for _, part in parts for at in part) == list(range(500)) and [number for number, _ in parts] == sorted({int(key) % buckets for key in keys})
        assert all(int(keys[at]) % buckets == number and list(part) == sorted(part) for number, part in parts for at in part)
    assert list(frames.by_bucket(keys[:0], 5)) == []
