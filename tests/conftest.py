"""Shared fixtures: one local Spark session, the sample data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from orderlens.session import build_session
from orderlens.sources.tables import TABLE_NAMES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    extra = {}
    scratch = tempfile.mkdtemp(prefix="orderlens-tests-")
    # Tests run on one machine, so a local scratch folder stands in for the shared folder.
    extra["spark.checkpoint.dir"] = scratch
    extra["spark.driver.memory"] = "8g"
    session = build_session("local[4]", app_name="orderlens-tests", shuffle_partitions=8, extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return ("n", float(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return ("nan",)
        return ("n", float(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, dict):
        return ("s", tuple(_norm(v) for v in value.values()))
    if isinstance(value, (list, tuple)):
        return ("a", tuple(_norm(v) for v in value))
    if hasattr(value, "asDict"):
        return ("s", tuple(_norm(v) for v in value))
    return ("x", str(value))


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "n" and b and b[0] == "n":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def assert_same_rows(spark_rows, oracle_rows, ordered: bool = False):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in oracle_rows]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left = sorted(left, key=repr)
        right = sorted(right, key=repr)
    for i, (a, b) in enumerate(zip(left, right)):
        assert _close(a, b), f"row {i}: {a} != {b}"
