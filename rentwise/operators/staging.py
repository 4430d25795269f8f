"""Staging models: typed, filtered views over the three raw tables.

Each function takes a raw DataFrame whose columns may arrive as text or
already typed, and returns the staged DataFrame.  ``keys`` names extra columns
(for example a landing folder) that scope every row and every aggregate, so
one job can stage many independent copies of the tables at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions import integer_rule, lenient_date, number_rule, strip_spaces

# The eight mortgage terms the staging model keeps, matched exactly.
STAGED_TERMS = ["Floating", "6 months", "1 year", "18 months", "2 years", "3 years", "4 years", "5 years"]
# Series codes and their readable labels.
SERIES_LABELS = {
    "mortgage_special_rates": "Special (Discounted)",
    "mortgage_standard_rates": "Standard (Carded)",
    "mortgage_weighted_avg": "Weighted Average",
}
PROPERTY_TYPES = ["House", "Apartment", "Townhouse", "Unit", "Section"]
CONSENT_YEAR_RANGE = (2001, 2099)
CONSENT_COUNTS = ["houses", "apartments", "retirement_units", "townhouses", "all_dwellings"]


def _is_numeric(df: DataFrame, name: str) -> bool:
    return dict(df.dtypes).get(name, "string") in ("double", "float", "int", "bigint", "smallint", "tinyint") \
        or dict(df.dtypes).get(name, "").startswith("decimal")


def _as_date(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    if dtype == "date":
        return F.col(name)
    if dtype.startswith("timestamp"):
        return F.to_date(F.col(name))
    return lenient_date(F.col(name))


def _as_double(df: DataFrame, name: str) -> Column:
    if _is_numeric(df, name):
        return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
    return number_rule(F.col(name))


def lenient_casts(raw_consents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Type every raw consents row: year and counts by the integer rule, area and value by the number rule."""
    return raw_consents.select(
        *keys,
        F.col("period").cast("string").alias("period"),
        integer_rule("period", "int").alias("consent_year"),
        *[integer_rule(c).alias(c) for c in CONSENT_COUNTS],
        number_rule("floor_area").alias("floor_area_000sqm"),
        number_rule("value").alias("value_million_nzd"),
    )


def stg_building_consents(raw_consents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Yearly consent totals for years 2001..2099; repeated years are summed, never deduplicated."""
    lo, hi = CONSENT_YEAR_RANGE
    typed = lenient_casts(raw_consents, keys).where(F.col("consent_year").between(lo, hi))
    return typed.groupBy(*keys, "consent_year").agg(
        *[F.sum(c).alias(c) for c in CONSENT_COUNTS],
        F.sum("floor_area_000sqm").alias("floor_area_000sqm"),
        F.sum("value_million_nzd").alias("value_million_nzd"),
    )


def stg_hud_rental(raw_rental: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Typed rental index rows with upper-cased, trimmed region names.

    Rows whose raw region, period or index is NULL are dropped before any
    conversion, so 'NaN' text and NaN values pass the filter and become NULL
    afterwards.
    """
    kept = raw_rental.where(
        F.col("region").isNotNull() & F.col("period").isNotNull() & F.col("rental_price_index").isNotNull()
    )
    return kept.select(
        *keys,
        F.upper(strip_spaces("region")).alias("region"),
        _as_date(kept, "period").alias("period"),
        _as_double(kept, "rental_price_index").alias("rental_price_index"),
        number_rule("annual_change").alias("annual_change_pct"),
    )


def stg_hud_rental_with_raw(raw_rental: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """As :func:`stg_hud_rental`, keeping the raw region next to the staged one."""
    kept = raw_rental.where(
        F.col("region").isNotNull() & F.col("period").isNotNull() & F.col("rental_price_index").isNotNull()
    )
    return kept.select(*keys, F.col("region").alias("raw_region"),
                       F.upper(strip_spaces("region")).alias("region"))


def series_label(series: Column) -> Column:
    """Readable label of a series code; unknown codes pass through unchanged."""
    label = None
    for code, text in SERIES_LABELS.items():
        label = (F.when(series == code, text) if label is None else label.when(series == code, text))
    return label.otherwise(series)


def stg_mortgage_rates(raw_rates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Typed mortgage rates for the eight staged terms, with a readable series label.

    The filter tests the raw columns: the term must be exactly one of the
    staged terms (' 1 year' and '1 Year' go); an unreadable rate stays as NULL.
    """
    kept = raw_rates.where(
        F.col("date").isNotNull() & F.col("rate_pct").isNotNull() & F.col("term").isNotNull()
        & F.col("term").cast("string").isin(STAGED_TERMS)
    )
    return kept.select(
        *keys,
        _as_date(kept, "date").alias("rate_date"),
        strip_spaces("term").alias("term"),
        _as_double(kept, "rate_pct").alias("rate_pct"),
        F.col("series").cast("string").alias("series"),
        series_label(F.col("series").cast("string")).alias("series_label"),
    )


def stg_listings(snapshots: DataFrame) -> DataFrame:
    """One cleaned row per listing and fetch.

    Place names are upper-cased and trimmed, known property types get one
    spelling and NaN prices become NULL.  Rows delivered again merge column by
    column into the smallest non-NULL value, so neither their order nor a value
    missing in one delivery matters.  The only shuffle is by listing id, which
    later steps per listing can use too.
    """
    known = F.initcap(strip_spaces("property_type"))
    cleaned = snapshots.select(
        "listing_id", "fetched_at",
        *[F.upper(strip_spaces(c)).alias(c) for c in ("region", "district", "suburb")],
        F.when(known.isin(PROPERTY_TYPES), known).otherwise(F.col("property_type")).alias("property_type"),
        "bedrooms", F.nanvl("asking_price", F.lit(None).cast("double")).alias("asking_price"), "listed_at", "status")
    return cleaned.repartition("listing_id").groupBy("listing_id", "fetched_at").agg(
        *[F.min(c).alias(c) for c in cleaned.columns[2:]])


def one_year_special_rates(stg_rates: DataFrame, keys: Sequence[str] = (),
                           term: str = "1 year", series: str = "mortgage_special_rates") -> DataFrame:
    """Every staged reading of one term and series (by default the one-year special rate)."""
    return stg_rates.where((F.col("term") == term) & (F.col("series") == series)).select(
        *keys, "rate_date", F.col("rate_pct").alias("one_year_special_rate"))
