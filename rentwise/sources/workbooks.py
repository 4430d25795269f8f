"""Workbook scan: landed file bytes -> one row per non-empty cell, decoded on executors.

Spark has no spreadsheet reader, so this is the one place the library runs
Python on executors: an Arrow-batched ``mapInArrow`` over ``(path, content)``
that calls the stdlib-only decoder in :mod:`rentwise.sources.xlsx`.  A
workbook cannot be split, so decoding scales with the number of files.  Their
bytes are small next to the work of decoding them, so files are first dealt out
to all cores, however few parts the table is stored in.
Everything downstream of the cell table is plain DataFrame work.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rentwise.session import materialize
from rentwise.sources import xlsx

# Python workers may not have this package installed; ship the decoder by value.
cloudpickle.register_pickle_by_value(xlsx)

DECODED_SCHEMA = StructType([
    StructField("path", StringType()), StructField("sheet", StringType()),
    StructField("sheet_idx", IntegerType()), StructField("row_idx", IntegerType()),
    StructField("col_idx", IntegerType()), StructField("kind", StringType()),
    StructField("text", StringType()), StructField("error", StringType()),
])
# Several tasks per core even out workbooks of different sizes.
TASKS_PER_CORE = 4
CELL_COLUMNS = ["path", "sheet", "sheet_idx", "row_idx", "col_idx", "kind", "text"]


def decode_workbooks(landed: DataFrame) -> DataFrame:
    """Decode every landed file; readable files give cells, others one row with ``error`` set.

    ``landed`` needs ``path`` and ``content``.
    """
    tasks = TASKS_PER_CORE * landed.sparkSession.sparkContext.defaultParallelism
    return landed.select("path", "content").repartition(tasks, "path").mapInArrow(xlsx.decode_arrow_batches, DECODED_SCHEMA)


def decoded_once(landed: DataFrame) -> DataFrame:
    """Decode the landed files once and keep the result in the shared checkpoint folder."""
    return materialize(decode_workbooks(landed))


def scan_workbooks(decoded: DataFrame) -> DataFrame:
    """Cells of readable workbooks (empty sheets appear as one row with NULL position)."""
    return decoded.where(F.col("error").isNull()).select(*CELL_COLUMNS)


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """Files that are not readable workbooks, with the reason."""
    return decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
