"""Reading the input tables by name, and the declared layouts of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most files of a table that one micro-batch of a stream takes.
FILES_PER_BATCH = 64

# Declared column layouts of the three raw warehouse tables (name, Spark type).
RAW_CONSENTS_COLUMNS = [
    ("period", "string"), ("houses", "string"), ("apartments", "string"),
    ("retirement_units", "string"), ("townhouses", "string"), ("all_dwellings", "string"),
    ("floor_area", "string"), ("value", "string"),
]
RAW_RENTAL_COLUMNS = [
    ("region", "string"), ("annual_change", "string"), ("period", "date"),
    ("rental_price_index", "double"),
]
RAW_RATES_COLUMNS = [
    ("date", "date"), ("term", "string"), ("rate_pct", "string"), ("series", "string"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds table ``name``: the folder to watch, and the file name to pick there.

    A table stored as a folder of parts is watched itself; one stored as a
    single file is picked out of ``data_dir``.
    """
    root, file = data_dir.rstrip("/"), f"{name}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{file}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (f"{root}/{file}", None) if fs.getFileStatus(path).isDirectory() else (root, file)


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Align ``df`` to a declared layout by column name.

    Listed columns that exist are cast to the declared type; absent ones become
    typed NULLs; other columns are dropped.  Matching ignores case, as the
    warehouse does for unquoted names.
    """
    present = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(f"`{present[name]}`").cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in columns
    ])
