"""The region-by-month affordability mart and its two joins.

Rentals are the only regional input and the only one that grows with the
number of regions; rates and consents grow with the calendar.  Both lookups
are therefore joined by broadcast after a size check, so the rental rows are
never shuffled and the few month and year keys cannot skew a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions import guarded_ratio, month_start
from rentwise.operators.staging import one_year_special_rates

MART_COLUMNS = [
    "region", "period", "year", "month", "rental_price_index", "rental_annual_change_pct",
    "one_year_special_rate", "affordability_index", "annual_consents_all_dwellings",
    "annual_consents_houses", "annual_consents_apartments", "annual_consents_townhouses",
    "supply_pressure",
]
# Supply-pressure thresholds: annual rent change in percent and yearly dwellings consented.
HIGH_CHANGE_PCT = 5.0
MODERATE_CHANGE_PCT = 2.0
LOW_SUPPLY_DWELLINGS = 40000


def month_aligned_join(stg_rental: DataFrame, special_rates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pair each rental row with every rate reading of the same calendar month.

    Two readings in a month give two rows; no reading gives one row with a
    NULL rate.  The affordability index is the rent index over the rate,
    rounded half away from zero to two places, only for rates above 0.
    """
    rates = special_rates.select(*keys, month_start(F.col("rate_date")).alias("_month"), "one_year_special_rate")
    rental = stg_rental.withColumn("_month", month_start(F.col("period")))
    joined = rental.join(rates, [*keys, "_month"], "left")
    return joined.select(
        *keys, "region", "period",
        F.year("period").alias("year"), F.month("period").alias("month"),
        "rental_price_index",
        F.col("annual_change_pct").alias("rental_annual_change_pct"),
        "one_year_special_rate",
        guarded_ratio(F.col("rental_price_index"), F.col("one_year_special_rate")).alias("affordability_index"),
    )


def year_join(stg_rental: DataFrame, stg_consents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Give each rental row the consent totals of its calendar year (NULL when the year is missing)."""
    consents = stg_consents.select(
        *keys, "consent_year",
        F.col("all_dwellings").alias("annual_consents_all_dwellings"),
        F.col("houses").alias("annual_consents_houses"),
        F.col("apartments").alias("annual_consents_apartments"),
        F.col("townhouses").alias("annual_consents_townhouses"),
    )
    rental = stg_rental.withColumn("_year", F.year("period"))
    joined = rental.join(consents,
                         [rental[k] == consents[k] for k in keys] + [rental["_year"] == consents["consent_year"]],
                         "left")
    return joined.select(
        *[rental[k] for k in keys], "region", "period", "rental_price_index", "consent_year",
        "annual_consents_all_dwellings", "annual_consents_houses",
        "annual_consents_apartments", "annual_consents_townhouses",
    )


def supply_pressure(change_pct, dwellings, high: float = HIGH_CHANGE_PCT,
                    moderate: float = MODERATE_CHANGE_PCT, low_supply: int = LOW_SUPPLY_DWELLINGS):
    """High when rents rise fast and supply is low, Moderate when rents rise, else Low.

    Comparisons are strict and a NULL input fails them.
    """
    return (F.when((change_pct > high) & (dwellings < low_supply), "High Pressure")
            .when(change_pct > moderate, "Moderate Pressure")
            .otherwise("Low Pressure"))


def mart_affordability(stg_rental: DataFrame, stg_rates: DataFrame, stg_consents: DataFrame,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Region-by-month affordability: rent index, one-year special rate, yearly consents, pressure."""
    monthly = month_aligned_join(stg_rental, one_year_special_rates(stg_rates, keys), keys)
    consents = stg_consents.select(
        *keys, F.col("consent_year").alias("year"),
        F.col("all_dwellings").alias("annual_consents_all_dwellings"),
        F.col("houses").alias("annual_consents_houses"),
        F.col("apartments").alias("annual_consents_apartments"),
        F.col("townhouses").alias("annual_consents_townhouses"),
    )
    mart = monthly.join(consents, [*keys, "year"], "left")
    return mart.select(
        *keys, *MART_COLUMNS[:-1],
        supply_pressure(F.col("rental_annual_change_pct"), F.col("annual_consents_all_dwellings"))
        .alias("supply_pressure"),
    )


def mart_latest_consents(stg_rental: DataFrame, stg_rates: DataFrame, stg_consents: DataFrame) -> DataFrame:
    """The affordability mart with the latest consent year known at each month, so recent months keep their supply figures.

    An as-of join: the calendar years of rentals and consents are put in one
    order, and each takes the last year up to it that has a total.  Rentals then
    join on their year, so the ordering sees a row per year and never the rentals.
    """
    monthly = month_aligned_join(stg_rental, one_year_special_rates(stg_rates))
    known = stg_consents.where(F.col("all_dwellings").isNotNull()).select(
        F.col("consent_year").alias("year"),
        F.struct("consent_year", *[F.col(c).alias(f"annual_consents_{c}") for c in ("all_dwellings", "houses", "apartments", "townhouses")]).alias("c"))
    years = known.unionByName(stg_rental.select(F.year("period").alias("year")).where("year is not null").distinct(), allowMissingColumns=True)
    years = years.groupBy("year").agg(F.max("c").alias("c"))
    latest = years.select("year", F.last("c", ignorenulls=True).over(Window.orderBy("year")).alias("c"))
    return monthly.join(latest, "year", "left").select(
        *monthly.columns, "c.*", supply_pressure(F.col("rental_annual_change_pct"), F.col("c.annual_consents_all_dwellings")).alias("supply_pressure"))


def affordability_ranking(mart: DataFrame) -> DataFrame:
    """Rank regions by affordability index in every month (1 = least affordable), with the change on a year earlier.

    A region-month counts with its highest index and its most severe supply
    pressure.  Ranks come from the number of regions at each index value, so no
    task sorts all regions of a month.
    """
    pressure = F.col("supply_pressure")
    severity = F.when(pressure == "High Pressure", 2).when(pressure == "Moderate Pressure", 1).otherwise(0)
    monthly = mart.where(F.col("affordability_index").isNotNull()).groupBy(
        "region", month_start(F.col("period")).alias("month")).agg(
        F.max("affordability_index").alias("affordability_index"), F.max_by(pressure, severity).alias("supply_pressure"))
    higher = Window.partitionBy("month").orderBy(F.desc("affordability_index")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = monthly.groupBy("month", "affordability_index").agg(F.count(F.lit(1)).alias("regions")).select(
        "month", "affordability_index", (F.coalesce(F.sum("regions").over(higher), F.lit(0)) + 1).cast("int").alias("affordability_rank"))
    year_ago = Window.partitionBy("region").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    earlier = F.max("affordability_index").over(year_ago)
    return monthly.withColumn("earlier", earlier).join(ranks, ["month", "affordability_index"]).select(
        "region", "month", "affordability_index", "affordability_rank",
        F.when(F.col("earlier") != 0, (F.col("affordability_index") / F.col("earlier") - 1) * 100).alias("yoy_change_pct"),
        "supply_pressure")


def changed_months(marts: DataFrame, previous: DataFrame) -> DataFrame:
    """Region-months whose rows differ between each landing folder's mart and the one before it.

    ``previous`` pairs each ``landing_dir`` with the ``next_dir`` loaded after it.
    Rows are compared in all columns and by how often each occurs.
    """
    rows = marts.groupBy("landing_dir", *MART_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    new = rows.withColumn("before", F.lit(0).cast("long")).withColumnRenamed("n", "after")
    old = (rows.join(previous.where(F.col("next_dir").isNotNull()), "landing_dir").drop("landing_dir")
           .withColumnsRenamed({"next_dir": "landing_dir", "n": "before"}).withColumn("after", F.lit(0).cast("long")))
    both = new.unionByName(old).groupBy("landing_dir", *MART_COLUMNS).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    months = both.groupBy("landing_dir", "region", "period").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.max(F.col("before") != F.col("after")).alias("differs"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return months.where("differs").select("landing_dir", "region", "period", change.alias("change"), "rows_before", "rows_after")


def mart_sort():
    """Storage order of the mart: region, then period, NULLs last."""
    return [F.asc_nulls_last("region"), F.asc_nulls_last("period")]
