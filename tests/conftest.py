"""Shared fixtures: a local Spark session and the landed test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tradestream.session import RECOMMENDED_CONF
from tradestream.sources.tables import TRADE_TABLES, table_path


def data_root(scale: str = "sf0.01") -> str:
    """A folder of landed tables: ``sf0.001``, ``sf0.01``, ``sf0.1``, or ``odd`` (nulls, repeats)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tradestream-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tradestream-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


def duck_over(folder: str):
    """A DuckDB connection with the landed tables of ``folder`` as views named after them."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TRADE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_over(root)


def normalize(value):
    """Comparable form of a cell: timestamps as UTC epoch microseconds, arrays as tuples."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def _sort_key(row):
    """Order rows by their exact cells; floats by a coarse rounding that survives summation order."""
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def rows_of_spark(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_duck(con, sql):
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def same_cell(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_cell(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for a, b in zip(spark_rows, duck_rows):
        assert same_cell(a, b), (a, b)
