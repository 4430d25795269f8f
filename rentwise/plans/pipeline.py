"""The monthly refresh as Spark jobs: snapshot sources, ingest, load raw tables, build, check.

Requests arrive per landing drop folder.  Every stage is a join over the
requests and the file listing; only the chosen files are decoded, once.  The
sequential "each drop replaces what arrived, a missing source keeps the
previous table" rule becomes a window over the drops of each landing area:
for every drop and table, the standing content comes from the latest drop at
or before it that loaded that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions import last_segment
from rentwise.operators import marts as M
from rentwise.operators import quality as Q
from rentwise.operators import sheets as H
from rentwise.operators import staging as S
from rentwise.plans.workbooks import Workbooks, chosen_rate_files, drop_day
from rentwise.session import job_folder, materialize, new_version, path_exists, publish_table, read_published
from rentwise.sources import releases as R
from rentwise.sources.tables import RAW_CONSENTS_COLUMNS, RAW_RATES_COLUMNS, RAW_RENTAL_COLUMNS, conform, read_table
from rentwise.sources.workbooks import TASKS_PER_CORE

RAW_TABLE_NAMES = {"building_consents": "BUILDING_CONSENTS", "hud_rental_index": "HUD_RENTAL_INDEX",
                   "mortgage_rates": "MORTGAGE_RATES"}


# ---------------------------------------------------------------- snapshots

SNAPSHOT_KEY = ["landing_dir", "source", "ingest_date"]
SNAPSHOT_FILE = ["path", "length", "modification_time"]
SNAPSHOTS = ("path string, length long, modification_time timestamp, content binary, request_id long, "
             "landing_dir string, source string, ingest_date date, version string")


def write_snapshots(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Keep the untouched bytes of each request's chosen file per landing folder, source and ingest date.

    Only the latest request per folder, source and date counts.  A partition
    that already holds its chosen file (same path, length and modification
    time) is left alone, so running again stores nothing twice.  Where another
    or a changed file was chosen, its bytes become the partition's new version,
    which readers then see alone; other partitions stay untouched.  Only the
    files to be stored are read in full.  Returns the current snapshot of every
    request's partition, with a SHA-256 of the stored bytes.
    """
    spark = requests.sparkSession
    chosen = R.chosen_files(requests, landed.select("path"))
    latest = R.latest_requests(chosen, ["landing_dir", "source", "as_of"]).where(F.col("path").isNotNull())
    wanted = latest.select("landing_dir", "source", F.col("as_of").alias("ingest_date"), "request_id", "path")
    wanted = materialize(wanted.join(landed.select(*SNAPSHOT_FILE), "path"))
    new = materialize(wanted.join(_newest_snapshots(spark), [*SNAPSHOT_KEY, *SNAPSHOT_FILE], "left_anti").drop("length", "modification_time"))
    if not new.isEmpty():
        rows = new.join(landed.select(*SNAPSHOT_FILE, "content"), "path").withColumn("version", F.lit(new_version()))
        # Each partition gets one small file; all cores share in making them.
        tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        rows.repartition(tasks, "path", *SNAPSHOT_KEY).write.mode("append").partitionBy(*SNAPSHOT_KEY, "version").parquet(job_folder(spark, "source_snapshots"))
    stored = current_snapshots(spark).drop("request_id")
    return wanted.select(*SNAPSHOT_KEY, "request_id").join(stored, SNAPSHOT_KEY)


def _newest_snapshots(spark: SparkSession) -> DataFrame:
    """The newest version of every snapshot partition; columns that aren't used aren't read."""
    folder = job_folder(spark, "source_snapshots")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], SNAPSHOTS)
    stored = spark.read.schema(SNAPSHOTS).option("basePath", folder).parquet(folder)
    newest = stored.groupBy(*SNAPSHOT_KEY).agg(F.max("version").alias("version"))
    return stored.join(newest, [*SNAPSHOT_KEY, "version"])


def current_snapshots(spark: SparkSession) -> DataFrame:
    """The newest stored snapshot of every landing folder, source and ingest date, and the request that brought it."""
    return _newest_snapshots(spark).select(*SNAPSHOT_KEY, "request_id", "path", "length", F.sha2("content", 256).alias("content_sha256"))


def snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untouched copies of each chosen source file per landing folder, source and ingest date."""
    return write_snapshots(read_table(spark, data_dir, "ingest_requests"), read_table(spark, data_dir, "landed_files"))


# ---------------------------------------------------------------- ingest

def _status(path_col: str, readable: str, has_sheet: str):
    return (F.when(F.col(path_col).isNull(), "missing")
            .when(F.coalesce(F.col(readable), F.lit(False)) & F.coalesce(F.col(has_sheet), F.lit(False)), "loaded")
            .otherwise("unreadable"))


def ingest_stats_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statistics request: the chosen release, its load status and cleaned row count.

    Snapshots the chosen files, stores the cleaned consents and rental rows
    with their request id, and lists missing and unreadable sources.
    """
    requests = read_table(spark, data_dir, "ingest_requests")
    landed = read_table(spark, data_dir, "landed_files")
    chosen = materialize(R.latest_release(requests, landed.select("path")))
    write_snapshots(requests, landed)
    wb = Workbooks.for_paths(spark, data_dir, chosen.where(F.col("path").isNotNull()))
    sheets = wb.summary
    counts = (wb.consents_cells.groupBy("path").agg(F.count_distinct("row_idx").alias("n"))
              .unionByName(wb.rental_rows.groupBy("path").agg(F.count(F.lit(1)).alias("n"))))
    report = (chosen.join(sheets.select("path", F.lit(True).alias("readable"), "has_consents_sheet",
                                        "has_rental_sheet"), "path", "left")
              .withColumn("has_sheet", F.when(F.col("source") == "building_consents", F.col("has_consents_sheet"))
                          .otherwise(F.col("has_rental_sheet")))
              .withColumn("status", _status("path", "readable", "has_sheet"))
              .join(counts, "path", "left"))
    result = report.select(
        "request_id", "source", "release_month", "path", "status",
        F.when(F.col("status") == "loaded", F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("row_count"))
    stored = publish_table(result, "ingest_stats_status")
    loaded = stored.where(F.col("status") == "loaded").select("request_id", "path")
    publish_table(H.clean_consents(wb.body, wb.kept).join(loaded, "path"), "ingested_consents")
    publish_table(wb.rental_rows.join(loaded, "path"), "ingested_rental")
    publish_table(stored.where(F.col("status") != "loaded"), "ingest_stats_problems")
    return stored


def ingest_rate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rate request: its workbook, load status, cleaned row count and date range.

    Stores the cleaned rate rows with their request id and lists missing and
    unreadable series.
    """
    requests = read_table(spark, data_dir, "ingest_requests")
    landed = read_table(spark, data_dir, "landed_files")
    chosen = materialize(R.resolve_rate_files(requests, landed.select("path")))
    wb = Workbooks.for_paths(spark, data_dir, chosen.where(F.col("path").isNotNull()))
    sheets = wb.summary.select("path", F.lit(True).alias("readable"), F.lit(True).alias("has_sheet"))
    stats = wb.rate_rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi"))
    report = chosen.join(sheets, "path", "left").withColumn("status", _status("path", "readable", "has_sheet")) \
        .join(stats, "path", "left")
    loaded = F.col("status") == "loaded"
    result = report.select(
        "request_id", "source", "path", "exact", "status",
        F.when(loaded, F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("row_count"),
        F.when(loaded, F.col("lo")).alias("first_date"), F.when(loaded, F.col("hi")).alias("last_date"))
    stored = publish_table(result, "ingest_rates_status")
    publish_table(wb.rate_rows.join(stored.where(loaded).select("request_id", "path"), "path"), "ingested_rates")
    publish_table(stored.where(~loaded), "ingest_rates_problems")
    return stored


# ---------------------------------------------------------------- loading the raw tables per drop

def _drops(requests: DataFrame) -> DataFrame:
    """Every landing drop folder with its landing area and load order."""
    folder = F.regexp_replace(F.col("landing_dir"), "/+$", "")
    return requests.select("landing_dir").distinct().select(
        "landing_dir",
        F.regexp_replace(folder, "/[^/]*$", "").alias("area"),
        drop_day(folder).alias("drop_day"))


def drop_loads(requests: DataFrame, landed: DataFrame,
               open_workbooks=None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """What each drop loads: per (landing_dir, table) a loaded flag, plus the rows per table.

    The rows of each table carry the ``landing_dir`` that loaded them.
    ``open_workbooks(paths)`` gives the decoded workbooks of the chosen paths
    (by default they are decoded from ``landed``).
    """
    files = landed.select("path")
    stats_latest = R.latest_requests(requests.where(F.col("source").isin(R.STATS_SOURCES)), ["landing_dir", "source"])
    # One small row per request: written once, since every table's load and the status read them.
    stats_chosen = materialize(R.latest_release(stats_latest, files).join(
        stats_latest.select("request_id", "landing_dir"), "request_id"))
    rate_chosen = materialize(chosen_rate_files(requests, files))
    wanted = stats_chosen.select("path").unionByName(rate_chosen.select("path")).where(F.col("path").isNotNull())
    if open_workbooks is None:
        wb = Workbooks(landed.join(wanted.distinct(), "path", "left_semi"))
    else:
        wb = open_workbooks(wanted)
    sheets = wb.summary

    consents_src = stats_chosen.where(F.col("source") == "building_consents").join(
        sheets.where(F.col("has_consents_sheet")).select("path"), "path")
    rental_src = stats_chosen.where(F.col("source") == "hud_rental_index").join(
        sheets.where(F.col("has_rental_sheet")).select("path"), "path")
    rate_src = rate_chosen.join(sheets.select("path"), "path")

    consents = H.prepare_consents(wb.consents_cells, wb.kept).join(consents_src.select("path", "landing_dir"), "path")
    rental = H.prepare_rental(wb.rental_rows).join(rental_src.select("path", "landing_dir"), "path")
    rates = wb.rate_rows.join(rate_src.select("path", "landing_dir"), "path").select(
        "landing_dir", "date", "term", F.col("rate_text").alias("rate_pct"), "series")
    # The rows each drop loads are written once: the status counts and every table built from them read them back.
    rows = {
        "BUILDING_CONSENTS": materialize(conform(consents, RAW_CONSENTS_COLUMNS + [("landing_dir", "string")])),
        "HUD_RENTAL_INDEX": materialize(conform(rental, RAW_RENTAL_COLUMNS + [("landing_dir", "string")])),
        "MORTGAGE_RATES": materialize(conform(rates, RAW_RATES_COLUMNS + [("landing_dir", "string")])),
    }
    sources = [("BUILDING_CONSENTS", consents_src), ("HUD_RENTAL_INDEX", rental_src), ("MORTGAGE_RATES", rate_src)]
    loaded = reduce(lambda a, b: a.unionByName(b), [
        src.select("landing_dir").distinct().select("landing_dir", F.lit(name).alias("table_name"))
        for name, src in sources])
    counts = reduce(lambda a, b: a.unionByName(b), [
        df.groupBy("landing_dir").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        for name, df in rows.items()])
    drops = _drops(requests)
    grid = drops.select("*", F.explode(F.array(*[F.lit(n) for n in RAW_TABLE_NAMES.values()])).alias("table_name"))
    status = (grid.join(loaded.withColumn("loaded", F.lit(True)), ["landing_dir", "table_name"], "left")
              .join(counts, ["landing_dir", "table_name"], "left")
              .select("landing_dir", "area", "drop_day", "table_name",
                      F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded"),
                      F.when(F.col("loaded"), F.coalesce(F.col("row_count"), F.lit(0))).cast("bigint")
                      .alias("row_count")))
    return status, rows


def standing_sources(status: DataFrame) -> DataFrame:
    """For each drop and table, the drop whose load is standing after it (NULL before the first load)."""
    order = Window.partitionBy("area", "table_name").orderBy("drop_day", "landing_dir").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return status.withColumn("source_dir", F.last(F.when(F.col("loaded"), F.col("landing_dir")), True).over(order))


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each drop's chosen releases into its area's three raw tables and report what was loaded.

    Stores, per table, the table standing in each area after its last drop
    (partitioned by area); columns follow the declared raw layouts by name,
    absent ones as typed NULLs.  A rebuild from the same inputs stores
    the same rows.
    """
    requests = read_table(spark, data_dir, "ingest_requests")
    landed = read_table(spark, data_dir, "landed_files")
    status, rows = drop_loads(requests, landed, lambda paths: Workbooks.for_paths(spark, data_dir, paths))
    status = publish_table(status, "raw_load_status")
    standing = standing_sources(status)
    last = standing.groupBy("area", "table_name").agg(
        F.max_by("source_dir", F.struct("drop_day", "landing_dir")).alias("source_dir"))
    for name, df in rows.items():
        current = df.join(last.where(F.col("table_name") == name).select("area", F.col("source_dir").alias("landing_dir")),
                          "landing_dir").drop("landing_dir")
        publish_table(current, f"raw_{name}", partition_by=["area"])
    publish_table(status.where(~F.col("loaded")), "raw_load_missing")
    return status.select("landing_dir", "table_name", "loaded", "row_count")


def build_loaded_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing area's raw tables, then build its staging views and mart from the stored tables alone."""
    load_raw_tables(spark, data_dir)
    keys = ["area"]

    def loaded(name: str, columns: list[tuple[str, str]]) -> DataFrame:
        return read_published(spark, f"raw_{name}", ", ".join(f"`{c}` {t}" for c, t in [*columns, ("area", "string")]))

    staged = {
        "stg_building_consents": S.stg_building_consents(loaded("BUILDING_CONSENTS", RAW_CONSENTS_COLUMNS), keys),
        "stg_hud_rental": S.stg_hud_rental(loaded("HUD_RENTAL_INDEX", RAW_RENTAL_COLUMNS), keys),
        "stg_mortgage_rates": S.stg_mortgage_rates(loaded("MORTGAGE_RATES", RAW_RATES_COLUMNS), keys)}
    for name, df in staged.items():
        df.createOrReplaceTempView(name)
    mart = M.mart_affordability(staged["stg_hud_rental"], staged["stg_mortgage_rates"], staged["stg_building_consents"], keys)
    return publish_table(mart.select(last_segment(F.col("area")).alias("landing_area"), *M.MART_COLUMNS), "loaded_mart_affordability")


def mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh and list the region-months that each drop added to, removed from or changed in its area's mart."""
    marts = monthly_refresh(spark, data_dir)
    in_order = Window.partitionBy("area").orderBy("drop_day", "landing_dir")
    drops = _drops(read_table(spark, data_dir, "ingest_requests"))
    return M.changed_months(marts, drops.select("landing_dir", F.lead("landing_dir").over(in_order).alias("next_dir")))


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh for every drop and return each drop's affordability mart.

    For each drop, the raw tables are those standing after its load (stale
    tables carried from earlier drops of the same area count).  The marts and
    the seventeen checks per drop are stored; the checks never filter rows.
    """
    requests = read_table(spark, data_dir, "ingest_requests")
    landed = read_table(spark, data_dir, "landed_files")
    write_snapshots(requests, landed)
    status, rows = drop_loads(requests, landed, lambda paths: Workbooks.for_paths(spark, data_dir, paths))
    standing = standing_sources(publish_table(status, "refresh_load_status")).where(F.col("source_dir").isNotNull())
    keys = ["landing_dir"]

    def standing_rows(name: str) -> DataFrame:
        link = standing.where(F.col("table_name") == name).select("landing_dir", F.col("source_dir").alias("_src"))
        return rows[name].withColumnRenamed("landing_dir", "_src").join(link, "_src").drop("_src")

    raw_consents = publish_table(standing_rows("BUILDING_CONSENTS"), "refresh_raw_BUILDING_CONSENTS")
    raw_rental = publish_table(standing_rows("HUD_RENTAL_INDEX"), "refresh_raw_HUD_RENTAL_INDEX")
    raw_rates = publish_table(standing_rows("MORTGAGE_RATES"), "refresh_raw_MORTGAGE_RATES")
    stg_consents = S.stg_building_consents(raw_consents, keys)
    stg_rental = S.stg_hud_rental(raw_rental, keys)
    stg_rates = S.stg_mortgage_rates(raw_rates, keys)
    mart = M.mart_affordability(stg_rental, stg_rates, stg_consents, keys)
    stored = publish_table(mart.sortWithinPartitions("landing_dir", *M.mart_sort()), "refresh_mart_affordability",
                           partition_by=["landing_dir"])
    drops = _drops(requests).select("landing_dir")
    publish_table(Q.model_checks(stg_consents, stg_rental, stg_rates, stored, keys=keys, scopes=drops),
                  "refresh_checks")
    return stored.select("landing_dir", *M.MART_COLUMNS)
