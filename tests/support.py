"""Helpers for tests: the data folder, DuckDB views over it and tolerant row comparison."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb


def data_root() -> str:
    """Folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` (and ``odd``), from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A table set below the data root; tests of a set that is not there are skipped."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        import pytest

        pytest.skip(f"no table set {name} under {data_root()}")
    return path


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect(":memory:")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _coarse(value):
    """A bucket for ordering rows: floats rounded, everything else as text."""
    if isinstance(value, float):
        return (1, round(value, 4))
    if value is None:
        return (0, "")
    return (2, str(value))


def _close(a, b, rel=1e-7, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (date, datetime)) or isinstance(b, (date, datetime)):
        return str(a) == str(b)
    return a == b


def rows_match(actual: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    """Whether two row lists hold the same multiset of rows, floats compared with a tolerance."""
    if len(actual) != len(expected):
        return False, f"row count {len(actual)} != {len(expected)}"
    a = sorted(([_norm(v) for v in r] for r in actual), key=lambda r: [_coarse(v) for v in r])
    e = sorted(([_norm(v) for v in r] for r in expected), key=lambda r: [_coarse(v) for v in r])
    for i, (ra, re) in enumerate(zip(a, e)):
        if len(ra) != len(re) or not all(_close(x, y) for x, y in zip(ra, re)):
            return False, f"row {i}: {ra} != {re}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def assert_same(df, con, sql: str) -> None:
    ok, why = rows_match(spark_rows(df), sql_rows(con, sql))
    assert ok, why


def assert_rows(df, expected: list[tuple]) -> None:
    ok, why = rows_match(spark_rows(df), expected)
    assert ok, why


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)
