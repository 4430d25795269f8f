"""Continuous ingest of landed workbooks: clean each new file once, survive restarts.

Landed files are read with Structured Streaming (``maxFilesPerTrigger``
bounds each micro-batch).  ``foreachBatch`` decodes only the batch's files,
appends the cleaned rows of each family, quarantines unreadable files with
their reason and records one status row per file.  Outputs are appended with
the batch id, and readers keep the newest attempt per batch, so a batch that
is replayed after a failure never doubles rows; the checkpoint's offset and
commit logs make a restart resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators import sheets as H
from rentwise.plans.workbooks import Workbooks
from rentwise.session import job_folder, new_version, path_exists
from rentwise.sources.tables import FILES_PER_BATCH, read_table, stream_source

STATUS_SCHEMA = "path string, family string, status string, row_count bigint, batch_id bigint, attempt string"


class LandingIngest:
    """Stored outputs of the landing stream under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def _append(self, df: DataFrame, part: str) -> None:
        df.write.mode("append").partitionBy("batch_id").parquet(self._path(part))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Decode and clean the files of one micro-batch."""
        attempt = new_version()
        wb = Workbooks(batch.select("path", "content"))
        counts = (wb.consents_cells.groupBy("path").agg(F.count_distinct("row_idx").alias("row_count"))
                  .unionByName(wb.rental_rows.groupBy("path").agg(F.count(F.lit(1)).alias("row_count")))
                  .unionByName(wb.rate_rows.groupBy("path").agg(F.count(F.lit(1)).alias("row_count"))))
        tag = [F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt")]
        status = (wb.decoded.groupBy("path").agg(F.max(F.col("error").isNotNull()).alias("unreadable"))
                  .join(wb.sheets.select("path", F.lit(True).alias("has_sheet")), "path", "left")
                  .join(counts, "path", "left")
                  .withColumn("family", H.file_family(F.col("path"))))
        state = (F.when(F.col("family").isNull(), "ignored")
                 .when(F.col("unreadable"), "unreadable")
                 .when(F.col("has_sheet").isNull(), "no_sheet")
                 .otherwise("cleaned"))
        status = status.select(
            "path", "family", state.alias("status"),
            F.when(state == "cleaned", F.coalesce(F.col("row_count"), F.lit(0))).cast("bigint").alias("row_count"),
            *tag)
        self._append(H.clean_consents(wb.body, wb.kept).select("*", *tag), "consents")
        self._append(wb.rental_rows.select("*", *tag), "rental")
        self._append(wb.rate_rows.select("*", *tag), "rates")
        self._append(wb.unreadable.select("*", *tag), "quarantine")
        self._append(status, "status")

    def read(self, part: str, schema: str | None = None) -> DataFrame:
        """Rows of one output, keeping only the newest attempt of each batch."""
        if schema is not None and not path_exists(self.spark, self._path(part)):  # no batch has run yet
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(self._path(part))
        newest = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        return df.join(newest, ["batch_id", "attempt"])

    def status(self) -> DataFrame:
        """One row per landed file: its family, status and cleaned row count."""
        return self.read("status", STATUS_SCHEMA).select("path", "family", "status", "row_count")


def run_landing_stream(spark: SparkSession, source: str, folder: str, schema,
                       max_files: int | None = None, file_filter: str | None = None) -> LandingIngest:
    """Run (or resume) the landing stream over the parquet files in folder ``source`` until caught up."""
    state = LandingIngest(spark, folder)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    query = (reader.parquet(source).writeStream.foreachBatch(state.apply)
             .option("checkpointLocation", f"{folder.rstrip('/')}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state


def landing_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every landed file through a fresh ingest state and return the status per file."""
    schema = read_table(spark, data_dir, "landed_files").schema
    folder = job_folder(spark, "streams", "landing", new_version())
    source, file = stream_source(spark, data_dir, "landed_files")
    return run_landing_stream(spark, source, folder, schema, max_files=FILES_PER_BATCH, file_filter=file).status()
