"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB connection with the tables registered as views under their names."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ridelake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-test-"))
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ridelake-case-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
    "TIMESTAMP": "timestamp", "TIMESTAMP WITH TIME ZONE": "timestamp", "BOOLEAN": "boolean",
    "FLOAT": "float", "SMALLINT": "smallint", "BLOB": "binary",
}


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """Compare a query's rows (order ignored), column names and types with DuckDB."""
    con = duck(folder)
    types = [DUCK_TO_SPARK.get(str(t), str(t).lower()) for t in con.sql(sql).types]
    assert [t for _, t in df.dtypes] == types
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert df.columns == names
    got = as_bag(df.collect())
    want = as_bag(expected)
    assert len(got) == len(want)
    assert got == want
