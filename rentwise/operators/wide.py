"""Operators for sheets that already arrive as wide DataFrames (one column per month or term).

The cell-table path (:mod:`rentwise.operators.sheets`) handles raw workbooks;
these functions do the same shaping for data that is already tabular, for
example a CSV export of a sheet.  Header names are metadata, so renaming
happens on the driver; everything that touches rows stays in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    """Quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows with no value in any column."""
    return df.dropna(how="all")


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove columns with no value in any row (one aggregate pass; only the counts reach the driver)."""
    counts = df.agg(*[F.count(F.col(_q(c))).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return df.select(*[F.col(_q(c)) for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0])


def snake_header(name: str) -> str:
    """Strip, lower-case and join white-space runs with '_', keeping punctuation ('Floor area(2)(3)' -> 'floor_area(2)(3)')."""
    return re.sub(r"\s+", "_", name.strip().lower())


def clean_headers(df: DataFrame, style: str = "snake") -> DataFrame:
    """Rename columns: ``snake`` (consents sheets), ``strip`` (rental sheets) or ``upper`` (warehouse loads)."""
    rename = {"snake": snake_header, "strip": str.strip, "upper": str.upper}[style]
    return df.toDF(*[rename(c) for c in df.columns])


def rename_key_column(df: DataFrame, key: str) -> DataFrame:
    """Rename the first column (the one left after dropping empty columns) to ``key``."""
    return df.withColumnRenamed(df.columns[0], key)


def unpivot_columns(df: DataFrame, ids: Sequence[str], variable: str, value: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Turn every non-id column into ``(variable, value)`` rows, dropping empty values.

    Values are cast to text first so columns of mixed types unpivot together,
    and names are quoted so dotted series codes work.
    """
    values = [c for c in (columns or df.columns) if c not in ids]
    cast = df.select(*[F.col(_q(c)) for c in ids], *[F.col(_q(c)).cast("string").alias(c) for c in values])
    long = cast.unpivot([_q(c) for c in ids], [_q(c) for c in values], variable, value)
    return long.where(F.col(value).isNotNull())
