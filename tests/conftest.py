"""Shared fixtures: one local Spark session, table folders and a DuckDB
comparison helper.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from quarry.session import build_session

TABLES = ["trips", "taxi_zones", "races", "racers", "teams", "race_results", "lap_times", "countries",
          "case_reports", "hospital_admissions", "listings", "incidents", "events", "pages", "customer",
          "supplier", "part", "orders", "lineitem", "nation", "region"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # the work folder is spark.checkpoint.dir when the defaults set it, else a fresh local folder
    yield build_session("local[4]", "quarry-tests", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


def duck(root: str, sql: str):
    """Run ``sql`` in DuckDB over every Parquet table of ``root``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return str(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf, cols, digits):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, dict, str)) and _isnull(x)) else x, digits)
                         for x in rec))
    return out


def _isnull(x) -> bool:
    try:
        import pandas as pd
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def assert_same_rows(sdf, expected_pdf, digits: int = 9, ignore=()):
    """Spark result and DuckDB result hold the same multiset of rows
    (floats compared to ``digits`` significant digits)."""
    cols = [c for c in sdf.columns if c not in ignore]
    got = sdf.select(*cols).toPandas()
    assert list(expected_pdf.columns[:len(cols)]) == cols or set(cols) <= set(expected_pdf.columns), \
        (cols, list(expected_pdf.columns))
    a = sorted(rows_of(got, cols, digits), key=repr)
    b = sorted(rows_of(expected_pdf, cols, digits), key=repr)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
