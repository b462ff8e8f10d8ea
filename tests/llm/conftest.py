"""Small tables with odd rows, made up for these tests."""

import pytest

SCHEMA = "doc_id long, text string, row string, matches int"  # the last two clash with names that operators use


@pytest.fixture(scope="session")
def frame(spark):
    def build(rows, schema=SCHEMA):
        return spark.createDataFrame([(*row, "x", 1) if schema == SCHEMA else row for row in rows], schema)

    return build


@pytest.fixture(scope="session")
def words():
    """Distinct made-up words, so that texts only share what a test repeats."""
    return lambda first, count: " ".join(f"w{number}q" for number in range(first, first + count))
