"""Sheet shaping over the cell table: choose sheets, find headers, name columns, clean rows.

The cell table has one row per non-empty cell with its 0-based position, so
position-dependent spreadsheet logic becomes keyed aggregates and joins on
``(path, sheet)``: a header row is a filter, a column's header is a join on
``col_idx``, the key column is the smallest kept ``col_idx``.  One job
handles any number of workbooks with different layouts.

Workbook families follow the file name (its last path segment):

* consents: starts with ``building-consents-issued-``; sheet ``Table 1``, header row 6;
* rental: starts with ``HUD-RPI-Data-for-``; sheet ``HUD RPI``, header row 9;
* rates: any other name containing ``hb20``, ``hb21`` or ``hb30``; the sheet
  named ``Data`` else the first sheet; header row at the first ``Date`` marker, else 4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions import (
    collapse_whitespace, date_text_value, is_decimal_text, last_segment, strip_whitespace,
)
from rentwise.operators.staging import STAGED_TERMS

CONSENTS_PREFIX = "building-consents-issued-"
RENTAL_PREFIX = "HUD-RPI-Data-for-"
CONSENTS_SHEET, CONSENTS_HEADER_ROW = "Table 1", 6
RENTAL_SHEET, RENTAL_HEADER_ROW = "HUD RPI", 9
RATES_DEFAULT_HEADER_ROW = 4
DEFINITIONS_SHEET = "Series Definitions"
# Series stems in rate file names and the series each one holds.
RATE_SERIES_BY_STEM = [("hb21", "mortgage_special_rates"), ("hb20", "mortgage_standard_rates"),
                       ("hb30", "mortgage_weighted_avg")]
# Columns of the raw consents layout and the cleaned header each one is taken from.
CONSENTS_LAYOUT = [
    ("period", "period"), ("houses", "houses"), ("apartments", "apartments"),
    ("retirement_units", "retirement_village_units"), ("townhouses", "townhouses,_flats,_and_units"),
    ("all_dwellings", "all_dwellings"), ("floor_area", "floor_area(2)(3)"), ("value", "value"),
]

# Columns that a load reads from each family, besides the months of rental sheets.
EXPECTED_COLUMNS = {"consents": [source for _, source in CONSENTS_LAYOUT], "rental": ["region", "Annual Change"], "rates": STAGED_TERMS}


def file_family(path: Column) -> Column:
    """'consents', 'rental' or 'rates' by file name; NULL for anything else."""
    name = last_segment(path)
    return (F.when(name.startswith(CONSENTS_PREFIX), "consents")
            .when(name.startswith(RENTAL_PREFIX), "rental")
            .when(name.rlike("hb20|hb21|hb30"), "rates"))


def rate_series(path: Column) -> Column:
    """The rate series a file holds, from the stem in its name."""
    name = last_segment(path)
    out = None
    for stem, series in RATE_SERIES_BY_STEM:
        out = F.when(name.contains(stem), series) if out is None else out.when(name.contains(stem), series)
    return out


def cell_date(kind: Column, text: Column) -> Column:
    """The date a cell holds: a date cell, or string text in one of the fixed date forms."""
    return (F.when(kind == "date", F.to_date(F.substring(text, 1, 10)))
            .when(kind == "string", date_text_value(text)))


def cell_number(kind: Column, text: Column) -> Column:
    """The number a cell holds: a number cell, or string text that is a plain decimal number."""
    stripped = strip_whitespace(text)
    value = (F.when(kind == "number", text.try_cast("double"))
             .when((kind == "string") & is_decimal_text(stripped), stripped.try_cast("double")))
    return F.nanvl(value, F.lit(None).cast("double"))


# ---------------------------------------------------------------- sheets and headers

def workbook_sheets(cells: DataFrame) -> DataFrame:
    """One row per readable workbook: its chosen data sheet and which named sheets it has."""
    # A sheet has many cells, so each is brought down to one row first.
    summary = cells.groupBy("path", "sheet").agg(F.min("sheet_idx").alias("sheet_idx")).groupBy("path").agg(
        F.min(F.struct((F.col("sheet") != "Data").alias("not_data"), "sheet_idx", "sheet")).alias("pick"),
        F.max(F.col("sheet") == DEFINITIONS_SHEET).alias("has_definitions"),
        F.max(F.col("sheet") == CONSENTS_SHEET).alias("has_consents_sheet"),
        F.max(F.col("sheet") == RENTAL_SHEET).alias("has_rental_sheet"),
    )
    return summary.select(
        "path", F.col("pick.sheet").alias("sheet"), F.col("pick.sheet_idx").alias("sheet_idx"),
        "has_definitions", "has_consents_sheet", "has_rental_sheet", file_family(F.col("path")).alias("family"))


def choose_sheet(cells: DataFrame) -> DataFrame:
    """The sheet named exactly 'Data' if present, else the first sheet, per readable workbook."""
    return workbook_sheets(cells).select("path", "sheet", "sheet_idx", "has_definitions")


def detect_header(cells: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """Header row of each rate workbook's chosen sheet: the first row with a 'date' marker, else 4."""
    sheets = workbook_sheets(cells) if sheets is None else sheets
    rate_sheets = sheets.where(F.col("family") == "rates").select("path", "sheet")
    # A cheap substring test first, so the exact white-space-stripped comparison runs on few cells.
    candidate = F.lower(F.col("text")).contains("date")
    marker = F.lower(strip_whitespace(F.col("text"))) == "date"
    markers = cells.where(candidate).where(marker).groupBy("path", "sheet").agg(F.min("row_idx").alias("_marker"))
    return rate_sheets.join(markers, ["path", "sheet"], "left").select(
        "path", "sheet",
        F.coalesce(F.col("_marker"), F.lit(RATES_DEFAULT_HEADER_ROW)).cast("int").alias("header_row"),
        F.col("_marker").isNotNull().alias("marker_found"))


def data_sheets(cells: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """The data sheet and header row of every consents, rental and rate workbook that has one."""
    sheets = workbook_sheets(cells) if sheets is None else sheets
    consents = sheets.where((F.col("family") == "consents") & F.col("has_consents_sheet")).select(
        "path", "family", F.lit(CONSENTS_SHEET).alias("sheet"), F.lit(CONSENTS_HEADER_ROW).alias("header_row"))
    rental = sheets.where((F.col("family") == "rental") & F.col("has_rental_sheet")).select(
        "path", "family", F.lit(RENTAL_SHEET).alias("sheet"), F.lit(RENTAL_HEADER_ROW).alias("header_row"))
    rates = detect_header(cells, sheets).select("path", F.lit("rates").alias("family"), "sheet", "header_row")
    return consents.unionByName(rental).unionByName(rates)


def body_cells(cells: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """Every cell below the header row of each data sheet, with its column's header text and kind."""
    sheets = data_sheets(cells) if sheets is None else sheets
    on_sheet = cells.where(F.col("row_idx").isNotNull()).join(sheets, ["path", "sheet"])
    headers = on_sheet.where(F.col("row_idx") == F.col("header_row")).select(
        "path", "col_idx", F.col("text").alias("header"), F.col("kind").alias("header_kind"))
    body = on_sheet.where(F.col("row_idx") > F.col("header_row"))
    return body.join(headers, ["path", "col_idx"], "left").select(
        "path", "family", "sheet", "row_idx", "col_idx", "header", "header_kind", "kind", "text")


def promote_header(body: DataFrame) -> DataFrame:
    """Body cells with the header text of their column (NULL when the header cell is empty)."""
    return body.select("path", "family", "sheet", "row_idx", "col_idx", "header", "kind", "text")


def kept_columns(body: DataFrame) -> DataFrame:
    """Columns holding at least one body cell, ranked by position; position 0 is the key column."""
    cols = body.groupBy("path", "family", "col_idx").agg(
        F.max("header").alias("header"), F.max("header_kind").alias("header_kind"))
    rank = F.dense_rank().over(Window.partitionBy("path").orderBy("col_idx")) - 1
    return cols.withColumn("position", rank.cast("int")).withColumn("is_key", F.col("position") == 0)


def header_name(family: Column, header: Column, header_kind: Column, is_key: Column) -> Column:
    """Cleaned column name: the key column becomes period or region; consents headers are snake-cased."""
    text = F.when(header_kind == "date", F.substring(header, 1, 10)).otherwise(header)
    consents = F.lower(collapse_whitespace(strip_whitespace(text), "_"))
    return (F.when(is_key & (family == "consents"), "period")
            .when(is_key & (family == "rental"), "region")
            .when(family == "consents", consents)
            .when(family == "rental", strip_whitespace(text)))


def normalize_headers(kept: DataFrame) -> DataFrame:
    """Cleaned names of the kept columns of consents and rental sheets."""
    return kept.where(F.col("family").isin("consents", "rental")).select(
        "path", "family", "col_idx", "header",
        header_name(F.col("family"), F.col("header"), F.col("header_kind"), F.col("is_key")).alias("name"))


def series_definitions(cells: DataFrame) -> DataFrame:
    """Code -> label map of each workbook's 'Series Definitions' sheet (the later row wins)."""
    defs = cells.where((F.col("sheet") == DEFINITIONS_SHEET) & F.col("row_idx").isNotNull())
    head = defs.where(F.col("row_idx") == 0).groupBy("path").agg(
        F.min(F.when(F.col("text") == "Series Id", F.col("col_idx"))).alias("id_col"),
        F.min(F.when(F.col("text") == "Series", F.col("col_idx"))).alias("label_col"))
    rows = defs.where(F.col("row_idx") > 0).join(head, "path")
    codes = rows.where(F.col("col_idx") == F.col("id_col")).select(
        "path", "row_idx", strip_whitespace(F.col("text")).alias("code"))
    labels = rows.where(F.col("col_idx") == F.col("label_col")).select(
        "path", "row_idx", strip_whitespace(F.col("text")).alias("label"))
    return codes.join(labels, ["path", "row_idx"]).groupBy("path", "code").agg(
        F.max_by("label", "row_idx").alias("label"))


def label_codes(cells: DataFrame, kept: DataFrame) -> DataFrame:
    """Readable term of each non-key rate column: the defined label of its code, else the header."""
    columns = kept.where((F.col("family") == "rates") & (F.col("position") > 0))
    labels = series_definitions(cells)
    joined = columns.join(labels, (columns["path"] == labels["path"]) & (columns["header"] == labels["code"]), "left")
    return joined.select(
        columns["path"], "col_idx", F.col("header").alias("code"),
        F.coalesce(F.col("label"), F.col("header")).alias("term"), F.col("label").isNotNull().alias("mapped"))


# ---------------------------------------------------------------- cell parsing

def parse_dates_or_drop(cells: DataFrame) -> DataFrame:
    """Every cell holding a date: a date cell or date text in a fixed form."""
    value = cell_date(F.col("kind"), F.col("text"))
    return cells.where(F.col("row_idx").isNotNull()).select(
        "path", "sheet", "row_idx", "col_idx", value.alias("value")).where(F.col("value").isNotNull())


def parse_numbers_or_drop(cells: DataFrame) -> DataFrame:
    """Every cell holding a usable number: a number cell or plain decimal text (never NaN)."""
    value = cell_number(F.col("kind"), F.col("text"))
    return cells.where(F.col("row_idx").isNotNull()).select(
        "path", "sheet", "row_idx", "col_idx", value.alias("value")).where(F.col("value").isNotNull())


# ---------------------------------------------------------------- cleaning per family

def _key_cells(body: DataFrame, kept: DataFrame, family: str) -> DataFrame:
    keys = kept.where((F.col("family") == family) & F.col("is_key")).select("path", "col_idx")
    return body.where(F.col("family") == family).join(keys, ["path", "col_idx"]).select(
        "path", "row_idx", F.col("kind").alias("key_kind"), F.col("text").alias("key_text"))


def clean_consents_cells(body: DataFrame, kept: DataFrame) -> DataFrame:
    """Cells of kept consents rows: the row has a key cell whose text does not start with '('."""
    names = normalize_headers(kept).where(F.col("family") == "consents").select("path", "col_idx", "name")
    keys = _key_cells(body, kept, "consents").where(~F.col("key_text").startswith("("))
    cells = body.where(F.col("family") == "consents").join(keys, ["path", "row_idx"])
    return cells.join(names, ["path", "col_idx"]).select(
        "path", "row_idx", "col_idx", F.col("name").alias("column_name"), "kind", "text", "key_kind", "key_text")


def clean_consents(body: DataFrame, kept: DataFrame) -> DataFrame:
    return clean_consents_cells(body, kept).select("path", "row_idx", "col_idx", "column_name", "kind", "text")


def clean_rental(body: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per kept rental row and month column where the row has a value cell."""
    cols = kept.where(F.col("family") == "rental")
    annual_col = cols.where(strip_whitespace(F.col("header")) == "Annual Change").groupBy("path").agg(
        F.min("col_idx").alias("annual_col"))
    header_date = cell_date(F.col("header_kind"), F.col("header"))
    months = (cols.join(annual_col, "path", "left")
              .where(~F.col("is_key") & ~F.coalesce(F.col("col_idx") == F.col("annual_col"), F.lit(False)))
              .select("path", "col_idx", header_date.alias("period")).where(F.col("period").isNotNull()))
    rental_body = body.where(F.col("family") == "rental")
    rows = _key_cells(body, kept, "rental").where(~F.col("key_text").startswith("NaN"))
    annual = rental_body.join(annual_col, "path").where(F.col("col_idx") == F.col("annual_col")).select(
        "path", "row_idx", F.col("text").alias("annual_change"))
    values = rental_body.join(months, ["path", "col_idx"]).join(rows, ["path", "row_idx"])
    return values.join(annual, ["path", "row_idx"], "left").select(
        "path", "row_idx", "col_idx", F.col("key_text").alias("region"), "annual_change", "period",
        F.col("kind").alias("value_kind"), F.col("text").alias("value_text"))


def clean_rates(cells: DataFrame, body: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per dated rate row and kept term column where the row has a value cell."""
    terms = label_codes(cells, kept).select("path", "col_idx", "term")
    rows = (_key_cells(body, kept, "rates")
            .select("path", "row_idx", cell_date(F.col("key_kind"), F.col("key_text")).alias("date"))
            .where(F.col("date").isNotNull()))
    values = body.where(F.col("family") == "rates").join(terms, ["path", "col_idx"]).join(rows, ["path", "row_idx"])
    return values.select(
        "path", rate_series(F.col("path")).alias("series"), "row_idx", "col_idx", "date", "term",
        F.col("kind").alias("rate_kind"), F.col("text").alias("rate_text"))


# ---------------------------------------------------------------- raw-table layouts

def prepare_consents(consents_cells: DataFrame, kept: DataFrame) -> DataFrame:
    """Kept consents rows that are years or labels, pivoted to the raw consents layout.

    A row passes when its period cell is a number, or numeric text, or its
    text contains 'Month' or 'ended'.  Each output column takes the text of
    the row's cell in the column whose cleaned header matches exactly; when
    several columns share that header the one with the smallest index wins,
    and an empty cell there (or no such column) gives NULL.
    """
    passing = (consents_cells.where(
        (F.col("key_kind") == "number") | is_decimal_text(strip_whitespace(F.col("key_text")))
        | F.col("key_text").contains("Month") | F.col("key_text").contains("ended")))
    names = normalize_headers(kept).where(F.col("family") == "consents")
    winners = names.groupBy("path", F.col("name").alias("column_name")).agg(F.min("col_idx").alias("col_idx"))
    cells = passing.join(winners, ["path", "column_name", "col_idx"], "left_semi")
    picks = [F.max(F.when(F.col("column_name") == source, F.col("text"))).alias(target)
             for target, source in CONSENTS_LAYOUT]
    return cells.groupBy("path", "row_idx").agg(*picks).select("path", "row_idx", *[t for t, _ in CONSENTS_LAYOUT])


def prepare_rental(rental_rows: DataFrame) -> DataFrame:
    """Cleaned rental rows whose value is a number, in the raw rental layout."""
    value = cell_number(F.col("value_kind"), F.col("value_text"))
    return rental_rows.select("path", "row_idx", "col_idx", "region", "annual_change", "period",
                              value.alias("rental_price_index")).where(F.col("rental_price_index").isNotNull())


def preview_rows(consents_cells: DataFrame, rows: int = 3) -> DataFrame:
    """The first ``rows`` kept consents rows of each workbook in sheet order.

    Each task keeps only the first ``rows`` rows of a workbook before they are
    brought together, so a huge workbook costs no more than a small one there.
    """
    kept = consents_cells.select("path", "row_idx", F.col("key_text").alias("period")).distinct()
    rank = F.row_number().over(Window.partitionBy("path").orderBy("row_idx"))
    return kept.withColumn("rank", rank).where(F.col("rank") <= rows).select("path", "rank", "row_idx", "period")


def ingest_profile(sheets: DataFrame, kept: DataFrame, consents_cells: DataFrame,
                   rental_rows: DataFrame, rate_rows: DataFrame) -> DataFrame:
    """Rows, columns, date range and terms of every workbook that has its data sheet."""
    columns = kept.groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("column_count"))
    consents = consents_cells.groupBy("path").agg(F.count_distinct("row_idx").alias("row_count"))
    rental = rental_rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("period").alias("first_date"), F.max("period").alias("last_date"))
    rates = rate_rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sort_array(F.collect_set("term")).alias("terms"))
    stats = (consents.select("path", "row_count", F.lit(None).cast("date").alias("first_date"),
                             F.lit(None).cast("date").alias("last_date"), F.lit(None).cast("array<string>").alias("terms"))
             .unionByName(rental.withColumn("terms", F.lit(None).cast("array<string>")))
             .unionByName(rates))
    out = sheets.select("path", "family").join(stats, "path", "left").join(columns, "path", "left")
    return out.select(
        "path", "family",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("column_count"), F.lit(0)).cast("int").alias("column_count"),
        "first_date", "last_date",
        F.when(F.col("family") == "rates", F.coalesce(F.col("terms"), F.array().cast("array<string>")))
        .alias("terms"))


def layout_findings(sheets: DataFrame, kept: DataFrame, terms: DataFrame) -> DataFrame:
    """Columns that a load would miss, ignore or confuse: expected names that are missing or repeated, and unexpected ones.

    ``terms`` are the rate columns of :func:`label_codes`.  Month columns of
    rental sheets are expected whatever month they show.
    """
    month = (F.col("family") == "rental") & ~F.col("is_key") & cell_date(F.col("header_kind"), F.col("header")).isNotNull()
    named = kept.where(F.col("family").isin("consents", "rental") & ~F.coalesce(month, F.lit(False))).select(
        "path", "family", header_name(F.col("family"), F.col("header"), F.col("header_kind"), F.col("is_key")).alias("column_name"))
    found = named.unionByName(terms.select("path", F.lit("rates").alias("family"), F.col("term").alias("column_name")))
    names = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(name).alias("column_name")) for family, columns in EXPECTED_COLUMNS.items() for name in columns])
    expected = sheets.select("path", "family", F.explode(F.filter(names, lambda n: n["family"] == F.col("family"))).alias("n")).select("path", "family", "n.column_name")
    counted = found.withColumns({"there": F.lit(1), "wanted": F.lit(0)}).unionByName(expected.withColumns({"there": F.lit(0), "wanted": F.lit(1)})).groupBy(
        "path", "family", "column_name").agg(F.sum("there").cast("int").alias("column_count"), F.max("wanted").alias("wanted"))
    finding = F.when(F.col("wanted") == 0, "unexpected").when(F.col("column_count") == 0, "missing").when(F.col("column_count") > 1, "repeated")
    return counted.select("path", "family", "column_name", finding.alias("finding"), "column_count").where("finding is not null")
