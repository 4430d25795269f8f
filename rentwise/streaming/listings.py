"""Streaming weekly listing activity per region, exact under late and repeated rows.

The feed is read with Structured Streaming; each micro-batch is folded into
stored state by ``foreachBatch``:

* ``rows``: what counts of the snapshot rows (see :func:`counted_columns`),
  appended and partitioned by the month of their week, so a batch only reads
  back the weeks it touches;
* ``first_seen``: each listing's earliest fetch in every batch that had it;
  the earliest of all decides the week it counts as new in;
* ``weekly``: the result per region and week, a new version of every
  affected week (readers take the newest).

Every step is a union followed by a de-duplication or a minimum, so
re-running a batch after a failure gives the same state (the checkpoint's
batch log makes the stream itself restartable).  Late rows, however late,
land in their own week and still count; nothing is dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import utc_date
from rentwise.session import job_folder, new_version
from rentwise.sources.tables import FILES_PER_BATCH, read_table, stream_source


def week_start(ts) -> Column:
    """The Monday (UTC date) that starts the week of a timestamp."""
    d = utc_date(ts)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def counted_columns(snapshots: DataFrame) -> DataFrame:
    """The columns that weekly results need, and a hash of all others in ``rest``.

    Rows equal in every column stay equal, and others differ: rows of one
    listing, fetch time, region and price are told apart by the hash.  So titles
    and descriptions are neither shuffled nor stored.  Whether a value is null is
    hashed too, as hashing passes over nulls.
    """
    used = ["listing_id", "fetched_at", "region", "asking_price"]
    others = [F.col(f"`{c}`") for c in snapshots.columns if c not in used]
    rest = F.xxhash64(*others, *[c.isNull() for c in others]) if others else F.lit(0).cast("long")
    return snapshots.select(*used, rest.alias("rest"), week_start(F.col("fetched_at")).alias("week_start"))


class WeeklyListings:
    """Stored state of the weekly listing activity, advanced one batch at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _read(self, part: str) -> DataFrame | None:
        jpath, fs = self._fs(self._path(part))
        return self.spark.read.parquet(self._path(part)) if fs.exists(jpath) else None

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of snapshot rows into the state and the weekly result."""
        rows = counted_columns(batch).persist()
        try:
            self._apply(rows, batch_id)
        finally:
            rows.unpersist()

    def _apply(self, rows: DataFrame, batch_id: int) -> None:
        spark = self.spark
        weeks = rows.select("week_start").distinct()
        batch_first = rows.groupBy("listing_id").agg(F.min("fetched_at").alias("first_seen"))

        # Listings whose first week moves earlier change that old week too.  What an unfinished run of
        # this same batch stored is left out, so that a replay finds the same weeks.
        seen = self._read("first_seen")
        affected = weeks
        if seen is not None:
            earlier = seen.where(F.col("batch_id") != batch_id).join(
                batch_first.select("listing_id", F.col("first_seen").alias("now")), "listing_id")
            moved = earlier.groupBy("listing_id", "now").agg(F.min("first_seen").alias("old")).where("now < old")
            affected = weeks.unionByName(moved.select(week_start(F.col("old")).alias("week_start"))).distinct()
        affected = affected.persist()
        touched = [r[0] for r in affected.collect()]
        batch_first.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(self._path("first_seen"))

        # Rows of the touched weeks: those stored by earlier batches plus this batch.  Rows are only
        # ever appended; equal rows (also from a replayed batch) count once because of the de-duplication.
        # The touched weeks are few (bounded by the calendar span of one batch); filtering on them by
        # value prunes the stored rows to their month partitions before any shuffle.
        months = sorted({d.replace(day=1) for d in touched})
        week_rows = rows
        stored = self._read("rows")
        if stored is not None:
            earlier = stored.where(F.col("week_month").isin(months) & F.col("week_start").isin(touched))
            week_rows = week_rows.unionByName(earlier.drop("week_month"))
        # Equal rows share a listing, so one shuffle by listing serves the de-duplication and the join below.
        week_rows = week_rows.repartition("listing_id").dropDuplicates()

        # Few files per week: a batch spanning many weeks writes one file per week, a batch of a
        # few weeks still spreads each week over several tasks.
        tasks = spark.sparkContext.defaultParallelism
        spread = max(1, -(-tasks // max(1, len(touched))))
        salt = F.pmod(F.xxhash64("listing_id"), F.lit(spread))
        rows.withColumn("week_month", F.trunc("week_start", "month")).repartition(tasks, "week_start", salt) \
            .write.mode("append").partitionBy("week_month").parquet(self._path("rows"))

        first = self._read("first_seen").groupBy("listing_id").agg(F.min("first_seen").alias("first_seen"))
        tagged = week_rows.join(first, "listing_id", "left").withColumn(
            "is_new", week_start(F.col("first_seen")) == F.col("week_start"))
        weekly = tagged.groupBy("region", "week_start").agg(
            F.count_distinct("listing_id").alias("listings"),
            F.count_distinct(F.when(F.col("is_new"), F.col("listing_id"))).alias("new_listings"),
            F.avg("asking_price").alias("avg_asking_price"))
        # Each rewrite of a week is a new version of that week; readers take the newest.
        version = new_version()
        stamped = affected.select("week_start", F.lit(version).alias("version")).join(weekly, "week_start", "left")
        stamped.withColumn("week_month", F.trunc("week_start", "month")).repartition("week_month") \
            .write.mode("append").partitionBy("week_month").parquet(self._path("weekly"))
        affected.unpersist()

    def result(self) -> DataFrame:
        """The newest version of every week's rows."""
        weekly = self._read("weekly")
        if weekly is None:
            return self.spark.createDataFrame(
                [], "region string, week_start date, listings bigint, new_listings bigint, avg_asking_price double")
        newest = weekly.groupBy("week_start").agg(F.max("version").alias("version"))
        weekly = weekly.drop("week_month")
        current = weekly.join(newest, ["week_start", "version"]).where(F.col("region").isNotNull())
        return current.select("region", F.col("week_start").cast("date").alias("week_start"), "listings",
                              "new_listings", "avg_asking_price")


def run_weekly_stream(spark: SparkSession, source: str, folder: str, schema,
                      max_files: int | None = None, file_filter: str | None = None) -> DataFrame:
    """Run (or resume) the weekly stream over the parquet files in folder ``source`` until caught up."""
    state = WeeklyListings(spark, folder)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    query = (reader.parquet(source).writeStream
             .foreachBatch(state.apply)
             .option("checkpointLocation", f"{folder.rstrip('/')}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return state.result()


def listings_stream_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole listings feed through a fresh weekly state and return the weekly result."""
    schema = read_table(spark, data_dir, "listing_snapshots").schema
    folder = job_folder(spark, "streams", "listings_weekly", new_version())
    source, file = stream_source(spark, data_dir, "listing_snapshots")
    return run_weekly_stream(spark, source, folder, schema, max_files=FILES_PER_BATCH, file_filter=file)
