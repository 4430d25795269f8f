"""Shared fixtures: one local Spark session and the folder holding the test tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parent.parent
sys.path.insert(0, str(ROOT))

SQL_DIR = ROOT / "rentwise" / "plans" / "sql"
TABLES = ["landed_files", "ingest_requests", "raw_consents", "raw_rental_index", "raw_mortgage_rates",
          "listing_snapshots"]


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("rentwise-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalize(value):
    """Make Spark and DuckDB values comparable (floats to 6 places, aware timestamps to naive UTC)."""
    if isinstance(value, float):
        return "nan" if value != value else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def rows_of(rows) -> list[tuple]:
    out = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
