"""Stored tables per listing, kept up to date by merging weekly batches of the feed.

A merge appends the batch's fetches and works out anew only the listings that
occur in it, from all their fetches so far.  Readers take each listing's rows
from the newest merge that touched it, so:

* the result is the same in whatever order and batches rows arrive;
* re-applying a batch changes nothing;
* a merge writes as much as its batch touches, never the whole table;
* a failed merge leaves the earlier rows readable.

The registered jobs feed the merges from Structured Streaming, one merge per
micro-batch of arriving feed files, with a checkpoint so a restart resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.operators import listings as L
from rentwise.operators.staging import stg_listings
from rentwise.session import job_folder, new_version, path_exists
from rentwise.sources.tables import FILES_PER_BATCH, read_table, stream_source

FEED_COLUMNS = ["listing_id", "fetched_at", "region", "district", "suburb", "property_type", "bedrooms", "asking_price",
                "listed_at", "status"]


class ListingTable:
    """A stored table in ``folder`` that :meth:`derive` makes from listings' fetches, advanced by :meth:`merge`."""

    name: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession) -> ListingTable:
        """A new, empty table under the session's shared folder."""
        return cls(spark, job_folder(spark, "state", cls.name, new_version()))

    @staticmethod
    def derive(fetches: DataFrame) -> DataFrame:
        """The table's rows for the listings in ``fetches``, each row with its ``listing_id``."""
        raise NotImplementedError

    def current(self) -> DataFrame | None:
        """The newest rows of every listing, or None before the first merge."""
        path = f"{self.folder}/listings"
        if not path_exists(self.spark, path):
            return None
        newest = F.max("version").over(Window.partitionBy("listing_id"))
        return self.spark.read.parquet(path).withColumn("newest", newest).where("version = newest").drop("version", "newest")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Apply one batch of feed rows and return the new current rows."""
        version = new_version()
        added = f"{self.folder}/fetches/version={version}"
        batch.select(*FEED_COLUMNS).write.parquet(added)
        touched = self.spark.read.parquet(added).select("listing_id").distinct()
        fetches = self.spark.read.parquet(f"{self.folder}/fetches").select(*FEED_COLUMNS)
        self.derive(fetches.join(touched, "listing_id", "left_semi")).write.parquet(f"{self.folder}/listings/version={version}")
        return self.current()


class ListingState(ListingTable):
    """One current row per listing."""

    name = "listing_current_state"
    derive = staticmethod(L.listing_state)


class ListingHistory(ListingTable):
    """Each listing's periods of unchanged asking price and status."""

    name = "listing_history"

    @staticmethod
    def derive(fetches: DataFrame) -> DataFrame:
        return L.listing_periods(stg_listings(fetches))


def run_state_stream(spark: SparkSession, source: str, state: ListingTable, schema,
                     max_files: int | None = None, file_filter: str | None = None) -> DataFrame:
    """Merge every arriving file of the feed in folder ``source`` into ``state`` (restartable) until caught up."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda batch, batch_id: state.merge(batch))
             .option("checkpointLocation", f"{state.folder}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return state.current()


def _from_feed(spark: SparkSession, data_dir: str, state: ListingTable) -> DataFrame:
    schema = read_table(spark, data_dir, "listing_snapshots").schema
    source, file = stream_source(spark, data_dir, "listing_snapshots")
    return run_state_stream(spark, source, state, schema, max_files=FILES_PER_BATCH, file_filter=file)


def listing_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each arriving batch of the listings feed into a fresh stored state and return it."""
    return _from_feed(spark, data_dir, ListingState.create(spark))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each arriving batch of the listings feed into a fresh stored history and return it."""
    return _from_feed(spark, data_dir, ListingHistory.create(spark))
