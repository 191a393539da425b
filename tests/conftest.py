"""Shared fixtures: one local Spark session, the test-data folder, DuckDB."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers started by Spark import the package from here too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (ROOT, os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[4]").appName("basketry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="basketry-test-")


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in ("purchase_lines", "movie_reviews", "run_requests", "review_dates"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    from decimal import Decimal

    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows):
    got = rows_of(df.collect())
    exp = rows_of(expected_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp, (sorted(set(got) - set(exp), key=repr)[:3],
                        sorted(set(exp) - set(got), key=repr)[:3])
