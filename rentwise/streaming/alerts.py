"""Alerts for requested releases that don't land within a day.

Requests and landing files arrive as two streams, each with its own checkpoint.
What they bring is appended to a store: requests as they are, files as the first
landing time of each folder and name that a request could choose.  A request is
decided once, when its time is up and both streams have passed that time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import last_segment
from rentwise.session import job_folder, new_version, path_exists
from rentwise.sources import releases as R
from rentwise.sources.tables import FILES_PER_BATCH, stream_source

REQUESTS = "request_id long, landing_dir string, source string, as_of date, requested_at timestamp"
LANDINGS = "path string, modification_time timestamp"
ALERTS = "request_id long, landing_dir string, source string, due_at timestamp, landed_at timestamp, overdue boolean"
# How long after a request its file may land.
PATIENCE = dt.timedelta(hours=24)


def first_landings(files: DataFrame) -> DataFrame:
    """When a file first landed in each ``folder`` under a ``name`` that requests look for: a release's file name, or a rate source."""
    name = last_segment(F.col("path"))
    served = F.filter(F.array(*[F.when(name.contains(file.removesuffix("-monthly.xlsx")) & name.endswith(".xlsx"), source) for source, file in R.RATE_FILES.items()]),
                      lambda s: s.isNotNull())
    names = files.select("path", "modification_time", F.explode(F.concat(F.array(name), served)).alias("serves"))
    return R.files_by_folder(names).groupBy("folder", F.col("serves").alias("name")).agg(F.min("modification_time").alias("landed_at"))


def decisions(requests: DataFrame, landings: DataFrame) -> DataFrame:
    """Whether each request was served in time.  As only the first landing counts, no file is compared with more than its folder and name."""
    wanted = requests.select("request_id", "landing_dir", "source", (F.col("requested_at") + F.lit(PATIENCE)).alias("due_at"), F.regexp_replace("landing_dir", "/+$", "").alias("folder"))
    names = R.release_candidates(requests).select("request_id", F.col("file_name").alias("name")).unionByName(
        requests.where(F.col("source").isin(list(R.RATE_FILES))).select("request_id", F.col("source").alias("name")))
    first = wanted.select("request_id", "folder").join(names, "request_id").join(landings, ["folder", "name"]).groupBy("request_id").agg(F.min("landed_at").alias("first"))
    landed = F.when(F.col("first") <= F.col("due_at"), F.col("first"))
    return wanted.join(first, "request_id", "left").select("request_id", "landing_dir", "source", "due_at", landed.alias("landed_at"), landed.isNull().alias("overdue"))


class ReleaseWatch:
    """Watches two streams and keeps what they brought, and the alerts raised so far, in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _stored(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def alerts(self) -> DataFrame:
        """The requests decided so far, each once."""
        return self._stored("alerts", ALERTS).drop("version")

    def read_streams(self, requests: tuple[str, str | None], landed: tuple[str, str | None]) -> None:
        """Take in what has arrived since the last call; each stream is a folder and the file names to read there.

        A batch that is taken in again after a failure changes nothing: repeated
        requests are decided once, and repeated files have the same first landing.
        """
        for name, schema, (source, file) in (("requests", REQUESTS, requests), ("landings", LANDINGS, landed)):
            reader = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
            stream = (reader.option("pathGlobFilter", file) if file else reader).parquet(source)
            stream.writeStream.foreachBatch(lambda batch, _, name=name: self.add(name, batch)).option(
                "checkpointLocation", f"{self.folder}/_checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()

    def add(self, name: str, batch: DataFrame) -> None:
        """Append one batch of ``requests`` or ``landings``."""
        if name == "landings":
            first_landings(batch).withColumn("reached", F.lit(batch.agg(F.max("modification_time")).first()[0]).cast("timestamp")).write.mode("append").parquet(f"{self.folder}/{name}")
        else:
            batch.write.mode("append").parquet(f"{self.folder}/{name}")

    def decide(self, until: dt.datetime | None = None) -> DataFrame:
        """Decide the requests that were due before ``until`` and aren't decided yet (by default, before the time that both streams have reached)."""
        requests = self._stored("requests", REQUESTS).dropDuplicates(["request_id"])
        landings = self._stored("landings", "folder string, name string, landed_at timestamp, reached timestamp")
        if until is None:
            reached = [requests.agg(F.max("requested_at")).first()[0], landings.agg(F.max("reached")).first()[0]]
            until = min(reached) if all(reached) else None
        open_ = requests.where(F.col("requested_at") + F.lit(PATIENCE) < F.lit(until).cast("timestamp")).join(self.alerts().select("request_id"), "request_id", "left_anti")
        first = landings.groupBy("folder", "name").agg(F.min("landed_at").alias("landed_at"))
        decisions(open_, first).write.parquet(f"{self.folder}/alerts/version={new_version()}")
        return self.alerts()


def release_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requested sources landed within a day, once the time of all requests is up."""
    watch = ReleaseWatch(spark, job_folder(spark, "state", "release_alerts", new_version()))
    watch.read_streams(stream_source(spark, data_dir, "ingest_requests"), stream_source(spark, data_dir, "landed_files"))
    return watch.decide(until=dt.datetime(9999, 1, 1))
