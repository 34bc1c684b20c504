"""Shared fixtures: a local Spark session, the input folders, DuckDB views."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "tracks",
    "catalog_lines",
    "artist_stats",
    "artist_genres",
    "genre_stats",
    "year_stats",
    "track_meta",
    "seed_requests",
    "served_tracks",
    "embeddings",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cadenza-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests run locally, so a local folder may stand in for the shared one
    # when the session names none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cadenza-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per input table, timestamps in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql: str) -> None:
    got = normalise(spark_rows(spark_df))
    want = normalise(duck_rows(con, sql))
    assert len(got) == len(want), f"{len(got)} rows, the SQL gives {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
