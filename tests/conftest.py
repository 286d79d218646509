"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from estrato.session import build_session
from estrato.sources.tables import SOURCE_TABLES, table_path


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="estrato-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="estrato-tests-"))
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


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="estrato-test-")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_path(source_dir, t)}'")
    return con


def _key(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else f"{v:.3f}"
    return repr(v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_match(got, exp, ordered: bool = False) -> tuple[bool, str]:
    """Whether two row lists are equal (as multisets unless ``ordered``), floats compared with a
    relative tolerance of 1e-9 since sums may be added up in another order."""
    a, b = [tuple(r) for r in got], [tuple(r) for r in exp]
    if not ordered:
        a = sorted(a, key=lambda r: tuple(_key(v) for v in r))
        b = sorted(b, key=lambda r: tuple(_key(v) for v in r))
    if len(a) != len(b):
        return False, f"{len(a)} vs {len(b)} rows; first rows {a[:3]} / {b[:3]}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: {ra} vs {rb}"
    return True, ""


def assert_same_rows(df, con, sql, ordered: bool = False):
    """The DataFrame's rows equal the SQL result's rows."""
    ok, why = rows_match(df.collect(), con.execute(sql).fetchall(), ordered)
    assert ok, why
