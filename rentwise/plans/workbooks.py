"""Jobs over the landed workbooks: scanning, sheet shaping, cleaning and release histories.

A :class:`Workbooks` context decodes the landed files once and derives the
cell-table stages lazily, so each job only computes what it returns.  The
decoded cells and the stages that several outputs reuse (data sheets, body
cells, kept columns) are written once to the shared checkpoint folder: later
stages read them instead of re-deriving them, and a lost executor re-reads
files instead of re-running the decode.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions import MONTH_NAMES, RELEASE_MONTH_ABBREVIATIONS, integer_rule, last_segment, strip_whitespace
from rentwise.operators import sheets as H
from rentwise.session import materialize, publish_table
from rentwise.sources import releases as R
from rentwise.sources.tables import read_table
from rentwise.sources.workbooks import decoded_once, scan_workbooks as scan, unreadable_files


class Workbooks:
    """Decoded landed files and the sheet-shaping stages derived from them."""

    def __init__(self, landed: DataFrame):
        self.landed = landed

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Workbooks":
        """The workbooks of ``<data_dir>/landed_files``, reusing stages already written in this session.

        Stages are reused only while the table's files are unchanged (same
        names, sizes and modification times), so a changed landing table is
        decoded again.
        """
        path = f"{data_dir.rstrip('/')}/landed_files.parquet"
        key = (spark.sparkContext.applicationId, path)
        signature = _files_signature(spark, path)
        cached = _SESSION_WORKBOOKS.get(key)
        if cached is not None and cached[0] == signature:
            return cached[1]
        wb = cls(read_table(spark, data_dir, "landed_files"))
        _SESSION_WORKBOOKS[key] = (signature, wb)
        return wb

    @classmethod
    def for_paths(cls, spark: SparkSession, data_dir: str, paths: DataFrame) -> "Workbooks":
        """The workbooks of the given paths only.

        Every shaping step works one workbook at a time, so when this session
        already decoded the whole (unchanged) landing table its stages are
        reused, filtered to ``paths``; otherwise only these files are decoded.
        """
        landed_path = f"{data_dir.rstrip('/')}/landed_files.parquet"
        cached = _SESSION_WORKBOOKS.get((spark.sparkContext.applicationId, landed_path))
        wanted = paths.select("path").distinct()
        if cached is not None and cached[0] == _files_signature(spark, landed_path) \
                and "decoded" in cached[1].__dict__:
            return _Subset(cached[1], wanted)
        landed = read_table(spark, data_dir, "landed_files")
        return cls(landed.join(wanted, "path", "left_semi"))

    @cached_property
    def decoded(self) -> DataFrame:
        return decoded_once(self.landed)

    @cached_property
    def cells(self) -> DataFrame:
        return scan(self.decoded)

    @cached_property
    def unreadable(self) -> DataFrame:
        return unreadable_files(self.decoded)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per readable workbook.  It is written, so that what follows from a path isn't worked out for every cell."""
        return materialize(H.workbook_sheets(self.cells))

    @cached_property
    def sheets(self) -> DataFrame:
        return materialize(H.data_sheets(self.cells, self.summary))

    @cached_property
    def body(self) -> DataFrame:
        return materialize(H.body_cells(self.cells, self.sheets))

    @cached_property
    def kept(self) -> DataFrame:
        return materialize(H.kept_columns(self.body))

    @cached_property
    def consents_cells(self) -> DataFrame:
        return H.clean_consents_cells(self.body, self.kept)

    @cached_property
    def rental_rows(self) -> DataFrame:
        return H.clean_rental(self.body, self.kept)

    @cached_property
    def rate_rows(self) -> DataFrame:
        return H.clean_rates(self.cells, self.body, self.kept)


class _Subset(Workbooks):
    """Stages of an already decoded set of workbooks, restricted to some paths."""

    def __init__(self, full: Workbooks, paths: DataFrame):
        super().__init__(full.landed.join(paths, "path", "left_semi"))
        self._full = full
        self._paths = paths

    def _only(self, df: DataFrame) -> DataFrame:
        return df.join(self._paths, "path", "left_semi")

    @cached_property
    def decoded(self) -> DataFrame:
        return self._only(self._full.decoded)

    @cached_property
    def summary(self) -> DataFrame:
        return self._only(self._full.summary)

    @cached_property
    def sheets(self) -> DataFrame:
        return self._only(self._full.sheets)

    @cached_property
    def body(self) -> DataFrame:
        return self._only(self._full.body)

    @cached_property
    def kept(self) -> DataFrame:
        return self._only(self._full.kept)


# Workbooks already decoded per Spark application and landing table, with the table's file signature.
_SESSION_WORKBOOKS: dict[tuple[str, str], tuple[tuple, Workbooks]] = {}


def _files_signature(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files under ``path`` (metadata only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return ()
    found = fs.listFiles(jpath, True)
    out = []
    while found.hasNext():
        st = found.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty cell of every readable landed workbook; unreadable files are listed apart."""
    wb = Workbooks.from_dir(spark, data_dir)
    publish_table(wb.unreadable, "unreadable_files")
    return wb.cells


def choose_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data sheet of each readable workbook."""
    return H.choose_sheet(Workbooks.from_dir(spark, data_dir).cells)


def detect_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row of each rate workbook's data sheet."""
    wb = Workbooks.from_dir(spark, data_dir)
    return H.detect_header(wb.cells, wb.summary)


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body cells of each data sheet with their column's header text."""
    return H.promote_header(Workbooks.from_dir(spark, data_dir).body)


def kept_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-sheet columns holding values below the header, with their order and key column."""
    return Workbooks.from_dir(spark, data_dir).kept.select("path", "family", "col_idx", "header", "position", "is_key")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned names of the kept consents and rental columns."""
    return H.normalize_headers(Workbooks.from_dir(spark, data_dir).kept)


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable terms of the rate columns from each workbook's series definitions."""
    wb = Workbooks.from_dir(spark, data_dir)
    return H.label_codes(wb.cells, wb.kept)


def parse_dates_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook cell holding a date."""
    return H.parse_dates_or_drop(Workbooks.from_dir(spark, data_dir).cells)


def parse_numbers_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook cell holding a usable number."""
    return H.parse_numbers_or_drop(Workbooks.from_dir(spark, data_dir).cells)


def clean_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept consents cells named by their cleaned headers."""
    wb = Workbooks.from_dir(spark, data_dir)
    return H.clean_consents(wb.body, wb.kept)


def clean_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental sheets unpivoted to one row per region and month."""
    return Workbooks.from_dir(spark, data_dir).rental_rows


def clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate workbooks unpivoted to one row per date and term, tagged with the series."""
    return Workbooks.from_dir(spark, data_dir).rate_rows


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three kept consents rows of each workbook."""
    return H.preview_rows(Workbooks.from_dir(spark, data_dir).consents_cells)


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, date range and terms of each cleaned workbook."""
    wb = Workbooks.from_dir(spark, data_dir)
    return H.ingest_profile(wb.sheets, wb.kept, wb.consents_cells, wb.rental_rows, wb.rate_rows)


def layout_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated and unexpected columns of every workbook, to look at before tables are replaced."""
    wb = Workbooks.from_dir(spark, data_dir)
    return H.layout_findings(wb.sheets, wb.kept, H.label_codes(wb.cells, wb.kept))


def prepare_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned consents rows in the raw consents layout."""
    wb = Workbooks.from_dir(spark, data_dir)
    return H.prepare_consents(wb.consents_cells, wb.kept)


def prepare_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rental rows with numeric index values, in the raw rental layout."""
    return H.prepare_rental(Workbooks.from_dir(spark, data_dir).rental_rows)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_requests")


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files").select("path", "modification_time", "length")


def chosen_rate_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing folder and rate source, the resolved workbook of the latest request."""
    latest = R.latest_requests(requests.where(F.col("source").isin(list(R.RATE_FILES))), ["landing_dir", "source"])
    return R.resolve_rate_files(latest, files).join(latest.select("request_id", "landing_dir"), "request_id")


def prepare_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rate series found for each landing folder, stacked in the raw mortgage-rates layout."""
    landed = read_table(spark, data_dir, "landed_files")
    chosen = chosen_rate_files(_requests(spark, data_dir), landed.select("path")).where(F.col("path").isNotNull())
    wb = Workbooks.for_paths(spark, data_dir, chosen)
    rows = wb.rate_rows.join(chosen.select("path", "landing_dir"), "path")
    return rows.select("landing_dir", "date", "term", F.col("rate_text").alias("rate_pct"), "series")


def release_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file each statistics request looks for at lags 2 to 9."""
    return R.release_candidates(_requests(spark, data_dir))


def latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed release within the lookback, per statistics request."""
    return R.latest_release(_requests(spark, data_dir), _listing(spark, data_dir))


def resolve_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook of each mortgage-rate request."""
    return R.resolve_rate_files(_requests(spark, data_dir), _listing(spark, data_dir))


# ---------------------------------------------------------------- release histories

def _release_month(name, pattern: str, months: list[str], lower: bool) -> Column:
    m = F.regexp_extract(name, pattern, 1)
    y = F.regexp_extract(name, pattern, 2)
    names = [x.lower() for x in months] if lower else months
    idx = F.array_position(F.array(*[F.lit(x) for x in names]), m)
    return F.when((m != "") & (idx > 0), F.make_date(y.cast("int"), idx.cast("int"), F.lit(1)))


def _winner(rows: DataFrame, key: list[str], order: list[str], value_aggs: dict) -> DataFrame:
    """Per key, the values of the winning file (max of ``order``) and the number of files reporting the key."""
    per_file = rows.groupBy(*key, "path", *order).agg(*[agg.alias(name) for name, agg in value_aggs.items()])
    best = per_file.groupBy(*key).agg(
        F.max(F.struct(*order, "path", *value_aggs.keys())).alias("w"),
        F.count(F.lit(1)).alias("files"))
    return best


def rental_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental index per region and month from the newest release reporting it."""
    wb = Workbooks.from_dir(spark, data_dir)
    months = "|".join(RELEASE_MONTH_ABBREVIATIONS)
    release = _release_month(last_segment(F.col("path")), rf"^HUD-RPI-Data-for-({months})-(\d{{4}})\.xlsx$",
                             RELEASE_MONTH_ABBREVIATIONS, lower=False)
    files = wb.landed.select("path", "modification_time", release.alias("release_month")).where(
        F.col("release_month").isNotNull())
    rows = H.prepare_rental(wb.rental_rows).join(files, "path").withColumn(
        "region", F.upper(strip_whitespace(F.col("region"))))
    best = _winner(rows, ["region", "period"], ["release_month", "modification_time"],
                   {"rental_price_index": F.avg("rental_price_index")})
    return best.select("region", "period", F.col("w.release_month").alias("release_month"),
                       F.col("w.path").alias("path"), F.col("w.rental_price_index").alias("rental_price_index"),
                       F.col("files").alias("releases"))


CONSENT_COUNTS = ["houses", "apartments", "retirement_units", "townhouses", "all_dwellings"]


def consent_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly consent totals from the newest consents release reporting each year."""
    rows = _consents_by_release(Workbooks.from_dir(spark, data_dir))
    best = _winner(rows, ["consent_year"], ["release_month", "modification_time"],
                   {c: F.sum(c) for c in CONSENT_COUNTS})
    return best.select("consent_year", F.col("w.release_month").alias("release_month"), F.col("w.path").alias("path"),
                       *[F.col(f"w.{c}").alias(c) for c in CONSENT_COUNTS], F.col("files").alias("releases"))


def _consents_by_release(wb: Workbooks) -> DataFrame:
    """Yearly consent totals per consents release file, with the file's release month and landing time."""
    months = "|".join(m.lower() for m in MONTH_NAMES)
    release = _release_month(last_segment(F.col("path")), rf"^building-consents-issued-({months})-(\d{{4}})\.xlsx$",
                             MONTH_NAMES, lower=True)
    files = wb.landed.select("path", "modification_time", release.alias("release_month")).where(
        F.col("release_month").isNotNull())
    prepared = H.prepare_consents(wb.consents_cells, wb.kept)
    return prepared.join(files, "path").select(
        "path", "release_month", "modification_time", integer_rule("period", "int").alias("consent_year"),
        *[integer_rule(c).alias(c) for c in CONSENT_COUNTS]).where(F.col("consent_year").between(2001, 2099))


def consent_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each year's dwellings consented changed from one consents release to the next.

    One row per consent year and release month reporting it: the total (summed
    over the rows for the year, NULLs skipped) of the release's newest file,
    the previous release's total and the revision between them.
    """
    wb = Workbooks.from_dir(spark, data_dir)
    per_file = _consents_by_release(wb).groupBy("consent_year", "path", "release_month", "modification_time").agg(
        F.sum("all_dwellings").alias("all_dwellings"))
    newest = F.max(F.struct("modification_time", "path", "all_dwellings")).alias("newest")
    per_file = per_file.groupBy("consent_year", "release_month").agg(newest).select("consent_year", "release_month", "newest.*")
    order = Window.partitionBy("consent_year").orderBy("release_month")
    previous = F.lag("all_dwellings").over(order)
    return per_file.select(
        "consent_year", "release_month", "path", "all_dwellings",
        previous.alias("previous_all_dwellings"),
        (F.col("all_dwellings") - previous).alias("revision"))


def drop_day(path) -> Column:
    """The yyyymmdd day at the end of a 'drop-<n>-<yyyymmdd>' folder name in a path."""
    day = F.regexp_extract(path, r"/drop-\d+-(\d{8})(/|$)", 1)
    return F.when(day != "", F.try_to_date(day, "yyyyMMdd"))


def rate_release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgage rates per series, term and date from the newest drop reporting them."""
    wb = Workbooks.from_dir(spark, data_dir)
    rows = wb.rate_rows.select(
        "path", "series", "term", "date", H.cell_number(F.col("rate_kind"), F.col("rate_text")).alias("rate_pct"),
    ).where(F.col("rate_pct").isNotNull())
    files = wb.landed.select("path", "modification_time", drop_day(F.col("path")).alias("drop_day"))
    best = _winner(rows.join(files, "path"), ["series", "term", "date"], ["drop_day", "modification_time"],
                   {"rate_pct": F.avg("rate_pct")})
    return best.select("series", "term", "date", F.col("w.drop_day").alias("drop_day"), F.col("w.path").alias("path"),
                       F.col("w.rate_pct").alias("rate_pct"), "files")
