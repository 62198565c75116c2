"""Shared fixtures: one local Spark session and the DuckDB comparison helper.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from modtrace.session import RECOMMENDED_CONF

TABLES = ["assembly_runs", "fp_tests", "mod_tests", "work_orders", "workshops",
          "error_codes", "module_serials", "serial_checks", "equipment",
          "equipment_delta"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("modtrace-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="modtrace-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def medium():
    return sf_dir("0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def explain_text(df, mode: str = "formatted") -> str:
    """The printed physical plan of ``df``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def assert_same_bag(df, sql: str, folder: str, con=None) -> int:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    con = con or duck(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = bag(rel.fetchall())
    assert df.columns == names, (df.columns, names)
    got = bag(df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
    return sum(got.values())
