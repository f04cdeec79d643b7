"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with NULLs, repeated rows and repeated
keys); it has no default.
"""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from originlens.session import RECOMMENDED_CONF
from originlens.sources.schemas import SOURCE_SCHEMAS


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch = tmp_path_factory.mktemp("spark")
    builder = SparkSession.builder.master("local[4]").appName("originlens-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table under ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SOURCE_SCHEMAS:
        path = f"{base_dir.rstrip('/')}/{table}.parquet"
        if os.path.exists(path):
            glob = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{glob}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalised_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_rows, sql_rows) -> None:
    """Multisets of rows are equal (floats to 1e-9 relative, order ignored)."""
    left, right = normalised_rows(spark_rows), normalised_rows(sql_rows)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
