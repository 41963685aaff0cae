"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Folder holding the tables of one scale, taken from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]")
               .appName("contrail-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="contrail-test-"))
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="contrail-warehouse-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``base`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con


def rows_equal(spark_df, duck_rows, cols, tol=1e-9) -> None:
    """Compare a Spark result with DuckDB rows as multisets, doubles within ``tol``."""
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]

    def norm(row):
        out = []
        for v in row:
            if isinstance(v, float):
                out.append(round(v, 6))
            elif isinstance(v, list):
                out.append(tuple(v))
            else:
                out.append(v)
        return tuple(out)

    key = lambda r: tuple((x is None, str(x)) for x in norm(r))
    g = sorted(got, key=key)
    e = sorted([tuple(r) for r in duck_rows], key=key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y or (hasattr(x, '__iter__') and list(x) == list(y)), (a, b)
