"""Jobs over the raw warehouse tables: staging models, the mart, checks and star tables.

Every job takes a Spark session and the folder holding the input tables and
returns a DataFrame; jobs that must persist their result store it under the
session's shared checkpoint folder and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions import utc_date, month_start
from rentwise.operators import estimates
from rentwise.operators import listings as L
from rentwise.operators import marts as M
from rentwise.operators import price_bands as bands
from rentwise.operators import price_index
from rentwise.operators import quality as Q
from rentwise.operators import staging as S
from rentwise.operators import star, supply, trends
from rentwise.session import publish_table, read_published
from rentwise.sources.tables import read_table

RAW_TABLES = ("raw_consents", "raw_rental_index", "raw_mortgage_rates")
INPUT_TABLES = ("landed_files", "ingest_requests", *RAW_TABLES, "listing_snapshots")


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, data_dir, t) for t in RAW_TABLES)


def lenient_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw consents row with its text fields read as typed year, counts, area and value."""
    return S.lenient_casts(read_table(spark, data_dir, "raw_consents"))


def stg_building_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly consent totals, exposed as the view ``stg_building_consents``."""
    df = S.stg_building_consents(read_table(spark, data_dir, "raw_consents"))
    df.createOrReplaceTempView("stg_building_consents")
    return df


def stg_hud_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rental index rows, exposed as the view ``stg_hud_rental``."""
    df = S.stg_hud_rental(read_table(spark, data_dir, "raw_rental_index"))
    df.createOrReplaceTempView("stg_hud_rental")
    return df


def stg_mortgage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed mortgage rates, exposed as the view ``stg_mortgage_rates``."""
    df = S.stg_mortgage_rates(read_table(spark, data_dir, "raw_mortgage_rates"))
    df.createOrReplaceTempView("stg_mortgage_rates")
    return df


def one_year_special_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-year special rate readings the mart uses."""
    return S.one_year_special_rates(S.stg_mortgage_rates(read_table(spark, data_dir, "raw_mortgage_rates")))


def month_aligned_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged rental row with every same-month one-year special reading and its affordability index."""
    rental = S.stg_hud_rental(read_table(spark, data_dir, "raw_rental_index"))
    rates = S.one_year_special_rates(S.stg_mortgage_rates(read_table(spark, data_dir, "raw_mortgage_rates")))
    return M.month_aligned_join(rental, rates)


def year_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged rental row with the consent totals of its calendar year."""
    rental = S.stg_hud_rental(read_table(spark, data_dir, "raw_rental_index"))
    consents = S.stg_building_consents(read_table(spark, data_dir, "raw_consents"))
    return M.year_join(rental, consents)


def build_mart(raw_consents: DataFrame, raw_rental: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """The affordability mart from the three raw tables (not stored)."""
    return M.mart_affordability(S.stg_hud_rental(raw_rental), S.stg_mortgage_rates(raw_rates),
                                S.stg_building_consents(raw_consents))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the three staging views and store the mart, replacing the previous build.

    The raw tables are read by name from the session catalog, so text or typed
    columns both work; the mart is stored sorted by region and period with
    NULLs last, and the stored rows are returned.
    """
    for name in RAW_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    stg_consents = S.stg_building_consents(spark.table("raw_consents"))
    stg_rental = S.stg_hud_rental(spark.table("raw_rental_index"))
    stg_rates = S.stg_mortgage_rates(spark.table("raw_mortgage_rates"))
    stg_consents.createOrReplaceTempView("stg_building_consents")
    stg_rental.createOrReplaceTempView("stg_hud_rental")
    stg_rates.createOrReplaceTempView("stg_mortgage_rates")
    mart = M.mart_affordability(spark.table("stg_hud_rental"), spark.table("stg_mortgage_rates"),
                                spark.table("stg_building_consents"))
    stored = publish_table(mart.repartitionByRange(F.col("region").asc_nulls_last(), F.col("period").asc_nulls_last())
                           .sortWithinPartitions(*M.mart_sort()), "mart_affordability")
    stored.createOrReplaceTempView("mart_affordability")
    return stored


def mart_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region-by-month affordability mart, stored as table ``mart_affordability``."""
    return build_models(spark, data_dir)


def mart_latest_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The affordability mart with the latest consent year known at each month, stored as table ``mart_latest_consents``."""
    consents, rental, rates = _raw(spark, data_dir)
    return publish_table(M.mart_latest_consents(S.stg_hud_rental(rental), S.stg_mortgage_rates(rates), S.stg_building_consents(consents)), "mart_latest_consents")


def affordability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart, then rank each month's regions from it, read by name as a later session would."""
    build_models(spark, data_dir)
    return M.affordability_ranking(read_published(spark, "mart_affordability"))


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-months with more than one mart row (rate-reading fan-out, repeated or merged regions)."""
    return Q.repeated_grain(build_mart(*_raw(spark, data_dir)), ["region", "period"])


def test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen declared column checks over the staging models and the mart."""
    raw_consents, raw_rental, raw_rates = _raw(spark, data_dir)
    stg_consents = S.stg_building_consents(raw_consents)
    stg_rental = S.stg_hud_rental(raw_rental)
    stg_rates = S.stg_mortgage_rates(raw_rates)
    mart = M.mart_affordability(stg_rental, stg_rates, stg_consents)
    return Q.model_checks(stg_consents, stg_rental, stg_rates, mart)


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows each staging model drops by reason, quarantining the rows themselves."""
    rejected = Q.rejects(*_raw(spark, data_dir))
    stored = {name: publish_table(df, f"quarantine_{name}") for name, df in rejected.items()}
    return Q.reject_counts(stored)


def region_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw region spellings merge into each staged region name."""
    kept = S.stg_hud_rental_with_raw(read_table(spark, data_dir, "raw_rental_index"))
    return kept.groupBy("region").agg(
        F.count_distinct("raw_region").alias("spellings"),
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_set("raw_region")).alias("variants"),
    )


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in INPUT_TABLES}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for every column of every input table."""
    return Q.null_counts(_inputs(spark, data_dir))


# Natural keys expected to occur once per input table.
NATURAL_KEYS = {
    "landed_files": ["path"],
    "ingest_requests": ["request_id"],
    "raw_consents": ["period"],
    "raw_rental_index": ["region", "period"],
    "raw_mortgage_rates": ["date", "term", "series"],
    "listing_snapshots": ["listing_id", "fetched_at"],
}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated natural-key values per input table."""
    tables = _inputs(spark, data_dir)
    return Q.duplicate_keys({name: (tables[name].select(*key), key) for name, key in NATURAL_KEYS.items()})


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside each checked column's accepted set, with their row counts."""
    rates = read_table(spark, data_dir, "raw_mortgage_rates")
    snaps = read_table(spark, data_dir, "listing_snapshots")
    requests = read_table(spark, data_dir, "ingest_requests")
    return Q.rejected_values({
        "raw_mortgage_rates": (rates, {"term": S.STAGED_TERMS, "series": Q.ACCEPTED_SERIES}),
        "listing_snapshots": (snaps, {"status": Q.ACCEPTED_STATUS, "property_type": Q.ACCEPTED_PROPERTY_TYPES}),
        "ingest_requests": (requests, {"source": Q.ACCEPTED_SOURCES}),
    })


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months spanning the rental, rate and listing data."""
    rental = S.stg_hud_rental(read_table(spark, data_dir, "raw_rental_index"))
    rates = S.stg_mortgage_rates(read_table(spark, data_dir, "raw_mortgage_rates"))
    snaps = read_table(spark, data_dir, "listing_snapshots")
    months = (rental.select(month_start(F.col("period")).alias("month"))
              .unionByName(rates.select(month_start(F.col("rate_date")).alias("month")))
              .unionByName(snaps.select(month_start(utc_date("fetched_at")).alias("month"))))
    return star.time_dimension(months)


def supply_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly consents per dwelling type."""
    return star.supply_fact(S.stg_building_consents(read_table(spark, data_dir, "raw_consents")))


def mortgage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly readings and mean rate per term and series."""
    return star.mortgage_fact(S.stg_mortgage_rates(read_table(spark, data_dir, "raw_mortgage_rates")))


def rental_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of the rent index per region and month."""
    return star.rental_trends(S.stg_hud_rental(read_table(spark, data_dir, "raw_rental_index")))


def _monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.monthly_rate(S.one_year_special_rates(
        S.stg_mortgage_rates(read_table(spark, data_dir, "raw_mortgage_rates"))))


def listings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings rolled up to region by month."""
    return L.listings_monthly(read_table(spark, data_dir, "listing_snapshots"))


def approx_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listings per region and month."""
    return L.approx_listing_counts(read_table(spark, data_dir, "listing_snapshots"))


def price_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean asking price over the month's one-year special rate, per region and month."""
    return L.price_affordability(listings_monthly(spark, data_dir), _monthly_rate(spark, data_dir))


def supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwellings consented minus distinct listings, per year."""
    return L.supply_gap(read_table(spark, data_dir, "listing_snapshots"),
                        S.stg_building_consents(read_table(spark, data_dir, "raw_consents")))


def rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How monthly listing growth responds to one-year special rate changes, per region."""
    return L.rate_sensitivity(listings_monthly(spark, data_dir), _monthly_rate(spark, data_dir))


def stg_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per listing and fetch, exposed as the view ``stg_listings``."""
    df = S.stg_listings(read_table(spark, data_dir, "listing_snapshots"))
    df.createOrReplaceTempView("stg_listings")
    return df


def listing_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How listings came to, stayed on and left each region's market, per month."""
    return L.listing_flow(stg_listings(spark, data_dir))


def mix_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly asking-price index per region for an unchanged mix of homes."""
    return price_index.mix_adjusted_prices(stg_listings(spark, data_dir))


def star_schema_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the time dimension, the three facts and the region-by-month mart built on them; returns the mart.

    Yearly consents are dated by the year's first month.  Fact rows without a
    date in the dimension are counted in table ``undated_facts``.
    """
    stg_consents = S.stg_building_consents(read_table(spark, data_dir, "raw_consents"))
    monthly = star.date_id(F.col("month"))
    dates = publish_table(time_dimension(spark, data_dir), "dim_time")
    facts = {name: publish_table(df, name) for name, df in {
        "fact_supply": star.supply_fact(stg_consents, ["floor_area_000sqm", "value_million_nzd"]).withColumn(
            "date_id", F.col("consent_year") * 100 + 1),
        "fact_mortgage": mortgage_fact(spark, data_dir).withColumn("date_id", monthly),
        "fact_listings": listings_monthly(spark, data_dir).withColumn("date_id", monthly)}.items()}
    publish_table(star.undated_facts(facts, dates), "undated_facts")
    prices = L.price_affordability(facts["fact_listings"], _monthly_rate(spark, data_dir))
    return publish_table(star.price_mart(prices, supply_gap(spark, data_dir)), "star_schema_mart")


def listing_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with an asking-price cut per region and month, with the mean cut."""
    return L.listing_price_cuts(read_table(spark, data_dir, "listing_snapshots"))


def days_to_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings sold per region and month, with mean, median and 90th-percentile weeks on the market."""
    return L.days_to_sell(read_table(spark, data_dir, "listing_snapshots"))


def rate_term_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly floating and five-year rates per series and the spread between them."""
    return star.rate_term_spread(S.stg_mortgage_rates(read_table(spark, data_dir, "raw_mortgage_rates")))


def unsold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of homes still unsold after each week on the market, per region."""
    return L.unsold_share(stg_listings(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a price summary per suburb and month; give the price bands of all areas per month, quarter and year from these."""
    return bands.calendar_bands(publish_table(bands.price_summaries(stg_listings(spark, data_dir)), "price_summaries"))


def rent_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady rent growth in each region."""
    return trends.rent_trend_breaks(rental_trends(spark, data_dir))


def price_rate_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each region's asking prices respond to changes in the one-year special rate, by lag."""
    return trends.price_rate_response(mix_adjusted_prices(spark, data_dir), _monthly_rate(spark, data_dir))


def hidden_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price for every listing, also where it shows none."""
    return estimates.estimated_prices(stg_listings(spark, data_dir))


def listings_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes on the market per month in the country and every region, district and suburb."""
    return supply.listings_by_area(stg_listings(spark, data_dir))


def sales_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast homes sell in each region while the one-year special rate is in each half-point band."""
    return supply.sales_by_rate(stg_listings(spark, data_dir), _monthly_rate(spark, data_dir))
