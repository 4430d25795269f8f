"""Estimated asking prices for homes whose listing shows none."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOME = ["region", "property_type", "bedrooms"]
# How many listings the estimate of a wider group counts for next to those of a narrower one.
PRIOR_LISTINGS = 5


def estimated_prices(stg_listings: DataFrame) -> DataFrame:
    """Per listing its latest asking price, if it ever showed one, and a price estimated from the other listings.

    The estimate is a mean log price: of all listings, then of homes with the same
    type and bedrooms, then of those in the same region, each drawn towards the
    one before where listings are few.  A listing's own price is taken out of
    every mean.  Listings are reduced to one row per kind of home and region, so
    the means travel to the listings, never the other way round.
    """
    price = F.when((F.col("asking_price") > 0) & (F.col("asking_price") < float("inf")), F.col("asking_price"))
    homes = stg_listings.groupBy("listing_id").agg(
        F.max_by("asking_price", F.when(price.isNotNull(), F.col("fetched_at"))).alias("asking_price"), F.max_by(F.struct(*HOME), "fetched_at").alias("home"))
    groups = homes.groupBy("home").agg(F.count("asking_price").alias("n2"), F.coalesce(F.sum(F.log("asking_price")), F.lit(0.0)).alias("sum2"))
    kind, every = Window.partitionBy("home.property_type", "home.bedrooms"), Window.partitionBy()  # over groups of homes, not over listings
    groups = groups.select(F.col("home").alias("group"), "n2", "sum2", *[F.sum(f"{c}2").over(w).alias(f"{c}{k}") for k, w in ((0, every), (1, kind)) for c in ("n", "sum")])
    own, one = F.coalesce(F.log("asking_price"), F.lit(0.0)), F.col("asking_price").isNotNull().cast("int")
    estimate = F.when(F.col("n0") > one, (F.col("sum0") - own) / (F.col("n0") - one))
    for k in (1, 2):
        estimate = (F.col(f"sum{k}") - own + PRIOR_LISTINGS * estimate) / (F.col(f"n{k}") - one + PRIOR_LISTINGS)
    return homes.join(groups, F.col("home").eqNullSafe(F.col("group"))).select("listing_id", "asking_price", F.exp(estimate).alias("estimated_price"))
