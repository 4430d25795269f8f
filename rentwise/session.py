"""Session helpers: where jobs keep their stored tables and checkpoints.

Stored outputs (the mart, raw tables, snapshots, quarantine and streaming
state) live under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables, making sure checkpoints go there too."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="rentwise-")
        root = _LOCAL_ROOTS[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one kind of stored output, e.g. ``job_folder(spark, "tables", "mart")``."""
    return "/".join([shared_root(spark), "rentwise", *parts])


def new_version() -> str:
    """A sortable, unique version id for a table build."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}-{rest:09d}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` once as Parquet in the shared folder and reading it back.

    Used where one expensive input (decoded workbooks, shaped cells) feeds
    several outputs: it is computed in a single pass, later stages read only
    the columns they need, and a lost executor re-reads files instead of
    recomputing the stage.
    """
    spark = df.sparkSession
    path = job_folder(spark, "stages", new_version())
    df.write.parquet(path)
    return spark.read.parquet(path)


def publish_table(df: DataFrame, name: str, sort_by: list | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a new version of table ``name`` and return the stored rows.

    Each build writes a fresh version folder; a failed write never touches the
    previous version, and readers take the newest complete version
    (:func:`read_published`).  Rebuilding from the same input stores the same
    rows, never twice the rows.
    """
    spark = df.sparkSession
    path = f"{job_folder(spark, 'tables', name)}/version={new_version()}"
    out = df
    if sort_by:
        out = out.sort(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # an empty partitioned table has no file to tell its columns


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def read_published(spark: SparkSession, name: str, schema: str | None = None) -> DataFrame | None:
    """Read the newest complete version of a published table, in this or a later session; None if there is none.

    A partitioned table that may be empty needs its ``schema``.
    """
    jpath, fs = _fs(spark, job_folder(spark, "tables", name))
    if not fs.exists(jpath):
        return None
    versions = sorted(
        s.getPath().toString() for s in fs.listStatus(jpath)
        if s.isDirectory() and s.getPath().getName().startswith("version=")
        and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(versions[-1])
