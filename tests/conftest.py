"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from jobfeed.session import build_session

OWN_TABLES = ["vacancy_records", "search_requests", "snapshot_lines", "rate_documents", "search_responses"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="jobfeed-test-ckpt-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_root(tmp_path) -> str:
    return str(tmp_path)


class Rows(list):
    """Sorted result rows that compare equal when floats agree to a relative 1e-9.

    Sums of doubles depend on the order rows are added in, so two correct
    engines (or two partitionings) may differ in the last bits.
    """

    def __eq__(self, other):
        if not isinstance(other, list) or len(self) != len(other):
            return False
        return all(_close(a, b) for a, b in zip(self, other))

    def __ne__(self, other):
        return not self == other


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(value):
    """A comparable form of a result value."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def rows_of(df) -> Rows:
    return Rows(sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key))


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], Rows]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in OWN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Rows(sorted((tuple(normalise(v) for v in r) for r in cur.fetchall()), key=sort_key))
