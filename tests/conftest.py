"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from subscription_warehouse.schemas import RAW_SCHEMAS
from subscription_warehouse.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="sw-tests-")
    session = build_session("local[8]", "subscription-warehouse-tests", 8,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{location}/{table}.parquet')")
    return con
