"""Shared fixtures: a local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from souk.sources.tables import MARKETPLACE_TABLES, table_path


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def table_roots() -> list[str]:
    roots = [str(data_dir() / "sf0.001")]
    if (data_dir() / "odd").is_dir():
        roots.append(str(data_dir() / "odd"))
    return roots


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("souk-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.15g}")
    if isinstance(value, dt.timedelta):
        return (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values (floats to 9 digits)."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    def key(row):
        return tuple(
            (v is None, str(type(v)), float(f"{v:.6g}") if isinstance(v, float) else (v if v is not None else 0))
            for v in row
        )

    return sorted(out, key=key)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in MARKETPLACE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_rows_equal(got_rows, want_rows) -> None:
    """Same multiset of rows; floats equal to a relative 1e-7."""
    got = normalized(got_rows)
    want = normalized(want_rows)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), (g, w)


def assert_same_rows(df, root: str, sql: str) -> None:
    names, expected = duckdb_rows(root, sql)
    assert df.columns == names
    assert_rows_equal(df.collect(), expected)
