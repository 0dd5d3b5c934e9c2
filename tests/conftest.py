"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views for cross-checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerloom.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ledgerloom-test-ckpt-")
    session = build_session(
        "ledgerloom-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.sql.session.timeZone": "UTC", "spark.checkpoint.dir": ckpt,
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb

    def connect(data_dir: str):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in ("customer_feed", "txn_feed", "feed_lines", "dashboard_views", "account_statements"):
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con

    return connect
