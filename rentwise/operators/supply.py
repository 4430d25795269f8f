"""Homes on the market by area, and how fast they sell at each level of mortgage rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions import month_start, utc_date
from rentwise.operators.price_bands import AREAS, LEVELS


def listings_by_area(stg_listings: DataFrame) -> DataFrame:
    """Homes on the market per UTC month in the whole country and in every region, district and suburb.

    A home counts once a month, where and as its newest fetch of that month has
    it: ``sold`` counts those sold by then, ``avg_asking_price`` leaves out homes
    without a price.  Columns below an area's level are NULL; so is the name of
    an area that the feed doesn't name, which ``level`` tells apart.  Listings
    are reduced to one row a month before subtotals multiply them.
    """
    month = month_start(utc_date("fetched_at")).alias("month")
    newest = stg_listings.groupBy("listing_id", month).agg(F.max_by(F.struct(*AREAS, "asking_price", "status"), "fetched_at").alias("home"))
    homes = newest.select("month", "home.*")
    sets = [[F.col(c) for c in ["month", *AREAS[:k]]] for k in range(len(AREAS) + 1)]
    totals = homes.groupingSets(sets, "month", *AREAS).agg(
        sum((F.grouping(a) for a in AREAS), F.lit(0)).alias("above"),
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("status") == "sold").alias("sold"), F.avg("asking_price").alias("avg_asking_price"))
    level = F.element_at(F.lit(LEVELS), (len(LEVELS) - F.col("above")).cast("int"))
    return totals.select("month", level.alias("level"), *AREAS, "listings", "sold", "avg_asking_price")


def sales_by_rate(stg_listings: DataFrame, rates_by_month: DataFrame, step: float = 0.5) -> DataFrame:
    """Sales per thousand days on the market, per region and band of the one-year special rate.

    A home is on the market from the UTC day of its first fetch to that of its
    first one as sold, or else of its last, both included.  These days are cut at
    month ends, and each part counts towards the rate of its month; a sale counts
    towards the rate of the month it falls in.  ``rate_from`` is the lower end of
    a band ``step`` points wide, NULL for months without a rate.
    """
    sold_at = F.min(F.when(F.col("status") == "sold", F.col("fetched_at")))
    homes = stg_listings.groupBy("listing_id").agg(
        F.min_by("region", "fetched_at").alias("region"), utc_date(F.min("fetched_at")).alias("first"),
        utc_date(F.coalesce(sold_at, F.max("fetched_at"))).alias("last"), sold_at.isNotNull().alias("sold"))
    months = F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))
    parts = homes.withColumn("month", F.explode(months))
    days = F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    monthly = parts.groupBy("region", "month").agg(
        F.sum(days).alias("days"), F.count_if(F.col("sold") & (F.trunc("last", "month") == F.col("month"))).alias("sales"))
    band = F.floor(F.round("one_year_special_rate", 4) / step) * step
    return (monthly.join(rates_by_month, "month", "left").groupBy("region", band.alias("rate_from"))
            .agg(F.sum("days").alias("days_on_market"), F.sum("sales").alias("sales"))
            .withColumn("sales_per_1000_days", F.col("sales") * 1000 / F.col("days_on_market")))
