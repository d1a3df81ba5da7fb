"""Shared fixtures: one local session per test run, the table folders
(from the TEST_DATA_DIR environment variable) and a DuckDB comparison
helper."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest

from loopcount.session import local_session

TABLES = ["reading_lines", "site_points", "lane_layouts", "detector_lanes", "volume_features", "load_log"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(
        cores=8, shuffle_partitions=8, app="loopcount-tests",
        checkpoint_dir=str(tmp_path_factory.mktemp("ckpt")),
        warehouse_dir=str(tmp_path_factory.mktemp("warehouse")),
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(base) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if type(v).__name__ == "Decimal":
        return float(f"{float(v):.9g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)


def assert_same_rows(df, con, sql):
    cols = df.columns
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
