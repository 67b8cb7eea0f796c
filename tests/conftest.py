"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

COLLECTIONS = ["review_corpus", "rated_reviews", "polar_reviews", "holdout_reviews", "pending_reviews"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="revsift-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("revsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_views(folder: str):
    con = duckdb.connect()
    for name in COLLECTIONS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_mid(sf_mid):
    con = duck_views(sf_mid)
    yield con
    con.close()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root):
    """A folder of collections and DuckDB views over it: the mid-size tables, and a copy
    with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, request.param)
    con = duck_views(folder)
    yield folder, con
    con.close()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="revsift-case-")
