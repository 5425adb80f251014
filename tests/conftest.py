"""Shared fixtures: one local Spark session and DuckDB over the project tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("stations", "weather_feed", "trap_catches", "score_requests")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trapcast-test-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("trapcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch + "/checkpoints")
    session.conf.set("trapcast.output.dir", scratch + "/out")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(sql: str, base: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the project tables of ``base`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts == ts.normalize():
            return ts.strftime("%Y-%m-%d")
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, float):
        return float(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9, ordered: bool = False) -> None:
    """Both frames hold the same multiset of rows (floats within tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)} expected"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"row {i} {c}: {va} != {ve}"
                else:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), f"row {i} {c}: {va} != {ve}\n{ra}\n{re_}"
            else:
                assert va == ve, f"row {i} {c}: {va!r} != {ve!r}\n{ra}\n{re_}"


def check_against_sql(df, sql: str, base: str, **kw) -> None:
    assert_same_rows(df.toPandas(), duck(sql, base), **kw)
