"""Star-schema tables: the month dimension, the supply and mortgage facts, and rental trends."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions import month_start

DWELLING_TYPES = ["houses", "apartments", "retirement_units", "townhouses"]


def date_id(month: Column) -> Column:
    """Key of a calendar month in the time dimension, e.g. 202403."""
    return F.year(month) * 100 + F.month(month)


def time_dimension(months: DataFrame) -> DataFrame:
    """One row per calendar month between the earliest and latest month in ``months`` (column ``month``).

    The span is found with one global aggregate; the calendar between the two
    ends is generated from that single row, so it is as long as the span in
    months, never as long as the data.
    """
    span = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    cal = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return cal.select(
        date_id(F.col("month_start")).alias("date_id"),
        "month_start",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.quarter("month_start").alias("quarter"),
    )


def supply_fact(stg_consents: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Yearly consents issued per dwelling type (all_dwellings is a total, not a type), with the year's columns ``also``."""
    return stg_consents.unpivot(
        ["consent_year", *also], DWELLING_TYPES, "dwelling_type", "consents_issued")


def undated_facts(facts: dict[str, DataFrame], dates: DataFrame) -> DataFrame:
    """How many rows of each fact have a ``date_id`` that the time dimension lacks."""
    return reduce(DataFrame.unionByName, [
        fact.join(F.broadcast(dates.select("date_id")), "date_id", "left_anti").groupBy("date_id").agg(
            F.count(F.lit(1)).alias("row_count")).withColumn("fact", F.lit(name)) for name, fact in facts.items()])


def price_mart(prices: DataFrame, supply_gap: DataFrame) -> DataFrame:
    """Region-by-month prices and rates next to the year's national consents and supply gap (NULL when missing)."""
    yearly = supply_gap.select("year", F.col("all_dwellings").alias("consents_issued"), "supply_gap")
    return prices.withColumn("year", F.year("month")).join(F.broadcast(yearly), "year", "left").select(
        date_id(F.col("month")).alias("date_id"), "region", "avg_asking_price",
        F.col("one_year_special_rate").alias("one_year_rate"), "consents_issued",
        F.col("price_affordability_index").alias("affordability_index"), "supply_gap")


def mortgage_fact(stg_rates: DataFrame) -> DataFrame:
    """Monthly readings and mean rate per term and series; NULL rates count as readings only."""
    return stg_rates.groupBy(month_start(F.col("rate_date")).alias("month"), "term", "series").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("rate_pct").alias("rate_pct"))


def rental_trends(stg_rental: DataFrame) -> DataFrame:
    """Year-on-year change of the monthly rent index per region.

    The earlier month is found by an equi-join on the month exactly twelve
    calendar months before, so gaps never shift the comparison.
    """
    monthly = stg_rental.groupBy("region", month_start(F.col("period")).alias("month")).agg(
        F.avg("rental_price_index").alias("rental_price_index"))
    earlier = monthly.select("region", F.add_months("month", 12).alias("month"),
                             F.col("rental_price_index").alias("_earlier"))
    joined = monthly.join(earlier, ["region", "month"], "left")
    return joined.select(
        "region", "month", "rental_price_index",
        F.when(F.col("_earlier") != 0, (F.col("rental_price_index") / F.col("_earlier") - 1) * 100)
        .alias("yoy_change_pct"),
    )


def rate_term_spread(stg_rates: DataFrame, short_term: str = "Floating", long_term: str = "5 years") -> DataFrame:
    """Per month and series: mean short-term and long-term rate and their spread (long minus short).

    One row per month (first day of rate_date's month) and series with a
    reading of either term; a rate is the mean of that month's non-NULL
    readings, and the spread is NULL when either rate is.
    """
    both = stg_rates.where(F.col("term").isin(short_term, long_term))
    monthly = both.groupBy(month_start(F.col("rate_date")).alias("month"), "series").agg(
        F.avg(F.when(F.col("term") == short_term, F.col("rate_pct"))).alias("short_rate"),
        F.avg(F.when(F.col("term") == long_term, F.col("rate_pct"))).alias("long_rate"))
    return monthly.select("month", "series", "short_rate", "long_rate",
                          (F.col("long_rate") - F.col("short_rate")).alias("spread"))
