"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

import os
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
ROOT = Path(__file__).resolve().parent.parent
SQL_DIR = ROOT / "bazaar" / "plans" / "sql"
TABLES = ("raw_orders", "raw_payments", "raw_customers", "order_csv_lines")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("bazaar-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Python workers import the library too.
    session.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([str(ROOT), *filter(None, [os.environ.get("PYTHONPATH")])])
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{DATA_DIR}/sf0.001"


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_rows(folder: str, name: str):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    return duck(folder).sql(sql).to_arrow_table().to_pylist()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", Decimal(str(v)).normalize())
    return ("o", v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, columns=None, ordered=False):
    """Compare two lists of dicts as multisets (or in order) on ``columns``."""
    cols = columns or list(expected[0].keys() if expected else (actual[0].keys() if actual else []))
    a = [tuple(_norm(r[c]) for c in cols) for r in actual]
    e = [tuple(_norm(r[c]) for c in cols) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"mismatch:\n actual   {x}\n expected {y}"
