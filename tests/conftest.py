"""Shared fixtures: one local Spark session with its own scratch warehouse, the test-data
folders, and a DuckDB connection over a folder's raw extracts."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from almacen.session import build_session
from almacen.sources.schemas import RAW_TABLES


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="almacen-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    # A fresh checkpoint folder for this test session: each extract folder gets its own
    # warehouse under it, so tables of different folders or earlier runs never mix.
    session = build_session(
        "local[*]",
        app_name="almacen-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw extract of ``raw_dir`` as a view under its table name."""
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{raw_dir}/{table}.parquet')")
    return con


def normalise(value):
    """Compare decimals, doubles and integers by value, NaN as missing."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def _order(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (a multiset comparison)."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_order)
