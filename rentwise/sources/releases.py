"""Choosing source files for each ingest request: release lookback, rate files, snapshots.

Requests name a landing folder and a source.  Statistics sources look back
2 to 9 months from the request's ``as_of`` date for a release file named by
month; rate sources look for their workbook by exact name, else a renamed
copy that contains the series stem.  All matching is joins over the file
listing (path metadata only, never the bytes), keyed by the request's folder
so no single popular file name can skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions import RELEASE_MONTH_ABBREVIATIONS, last_segment, month_name

STATS_SOURCES = ["building_consents", "hud_rental_index"]
# Rate sources and the exact workbook name each one expects.
RATE_FILES = {
    "mortgage_special_rates": "hb21-monthly.xlsx",
    "mortgage_standard_rates": "hb20-monthly.xlsx",
    "mortgage_weighted_avg": "hb30-monthly.xlsx",
}
LOOKBACK_LAGS = (2, 9)


def release_file_name(source: Column, release_month: Column) -> Column:
    """The file name a statistics release of ``release_month`` is published under."""
    year = F.lpad(F.year(release_month).cast("string"), 4, "0")
    full = F.lower(month_name(release_month))
    abbrev = F.element_at(F.array(*[F.lit(m) for m in RELEASE_MONTH_ABBREVIATIONS]), F.month(release_month))
    return (F.when(source == "building_consents", F.concat(F.lit("building-consents-issued-"), full, F.lit("-"), year,
                                                           F.lit(".xlsx")))
            .when(source == "hud_rental_index", F.concat(F.lit("HUD-RPI-Data-for-"), abbrev, F.lit("-"), year,
                                                         F.lit(".xlsx"))))


def release_candidates(requests: DataFrame) -> DataFrame:
    """One row per statistics request and lag 2..9: the release month, file name and label it looks for."""
    lo, hi = LOOKBACK_LAGS
    stats = requests.where(F.col("source").isin(STATS_SOURCES))
    lagged = stats.select("request_id", "source", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("lag"),
                          F.trunc("as_of", "month").alias("_month"))
    release_month = F.add_months(F.col("_month"), -F.col("lag"))
    return lagged.select(
        "request_id", "source", F.col("lag").cast("int").alias("lag"), release_month.alias("release_month"),
        release_file_name(F.col("source"), release_month).alias("file_name"),
        F.concat(month_name(release_month), F.lit(" "), F.lpad(F.year(release_month).cast("string"), 4, "0"))
        .alias("release_label"))


def files_by_folder(files: DataFrame) -> DataFrame:
    """Each landed path once per ancestor folder, with its file name: ``(folder, path, name, ...)``.

    A path has only a handful of ancestors, so this multiplies the listing by
    its depth and lets requests join on their exact folder.
    """
    parts = F.split(F.col("path"), "/")
    folders = F.transform(F.sequence(F.lit(2), F.size(parts) - 1),
                          lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return files.select("*", F.explode(folders).alias("folder"), last_segment(F.col("path")).alias("name"))


def _folder(col: str = "landing_dir") -> Column:
    return F.regexp_replace(F.col(col), "/+$", "")


def latest_release(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Per statistics request, the available release with the smallest lag (then smallest path)."""
    cands = release_candidates(requests).join(
        requests.select("request_id", _folder().alias("folder")), "request_id")
    # One row per folder and name, so a folder above many files doesn't make a large join key.
    listing = files_by_folder(files.select("path")).groupBy("folder", F.col("name").alias("file_name")).agg(F.min("path").alias("path"))
    hits = cands.join(listing, ["folder", "file_name"])
    best = hits.groupBy("request_id").agg(F.min(F.struct("lag", "path", "release_month")).alias("b"))
    stats = requests.where(F.col("source").isin(STATS_SOURCES)).select("request_id", "source")
    return stats.join(best, "request_id", "left").select(
        "request_id", "source", F.col("b.lag").alias("lag"), F.col("b.release_month").alias("release_month"),
        F.col("b.path").alias("path"), F.col("b.path").isNotNull().alias("found"))


def resolve_rate_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Per rate request, its workbook: the exact name first, else the smallest path containing the stem."""
    rate = requests.where(F.col("source").isin(list(RATE_FILES))).select("request_id", "source", _folder().alias("folder"))
    name = last_segment(F.col("path"))
    fits = F.array(*[
        F.struct(F.lit(source).alias("source"), (name != file).alias("fuzzy"),
                 (name.contains(file.removesuffix("-monthly.xlsx")) & name.endswith(".xlsx")).alias("fits"))
        for source, file in RATE_FILES.items()])
    listed = files.select("path", F.explode(F.filter(fits, lambda f: f["fits"])).alias("f"))
    # The best file of every folder and source, so a folder above many files doesn't make a large join key.
    best = files_by_folder(listed).groupBy("folder", F.col("f.source").alias("source")).agg(
        F.min(F.struct("f.fuzzy", "path")).alias("b"))
    return rate.join(best, ["folder", "source"], "left").select(
        "request_id", "source", F.col("b.path").alias("path"), (~F.col("b.fuzzy")).alias("exact"))


def chosen_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """The file each request chose (latest release or resolved rate workbook), NULL when none."""
    stats = latest_release(requests, files).select("request_id", "path")
    rates = resolve_rate_files(requests, files).select("request_id", "path")
    return requests.join(stats.unionByName(rates), "request_id", "left")


def latest_requests(requests: DataFrame, by: list[str]) -> DataFrame:
    """The request with the latest ``requested_at`` per group ``by`` (reruns replace earlier requests)."""
    best = requests.groupBy(*by).agg(F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    return requests.join(best.select("request_id"), "request_id")
