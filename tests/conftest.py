"""Shared fixtures: one local Spark session, the test-data folders, a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest

from gradeline.session import build_session

TABLES = ("class_names", "search_space", "flower_samples", "image_objects", "training_runs",
          "run_events", "batch_losses", "checkpoint_meta", "checkpoint_tensors", "search_trials")


def data_dir(name: str) -> str:
    """A folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="gradeline-tests",
                      checkpoint_dir=tempfile.mkdtemp(prefix="gradeline-test-ckpt-"))
    yield s
    s.stop()


def duck(root: str):
    """A DuckDB connection with one view per table of ``root``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, digits=6):
    """The Spark result and the SQL result hold the same rows (rounded floats)."""
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert _close(a, b), (a, b)


def _close(a, b, tol=1e-6):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(a), abs(b))
    return a == b
