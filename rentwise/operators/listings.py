"""Listing-feed analytics: monthly roll-ups, current state, supply gap, rate sensitivity.

The weekly listings feed is the largest input and one region holds a large
share of it.  Distinct counts therefore go through Spark's two-phase distinct
aggregation (grouped first by region, month and listing, so the hot region
spreads over many tasks), and per-listing work is keyed by listing id, which
has no hot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions import guarded_ratio, month_start, utc_date


def distinct_rows(snapshots: DataFrame) -> DataFrame:
    """Rows equal in every column count once.

    The rows are hash-partitioned by listing id first: equal rows share a
    listing id, so the de-duplication needs no shuffle of its own, and the
    same partitioning already satisfies a following distinct count of
    listings grouped by region and month (its first phase groups by region,
    month and listing).  One wide shuffle, keyed by a value with no hot keys.
    """
    return snapshots.repartition("listing_id").dropDuplicates()


def listings_monthly(snapshots: DataFrame) -> DataFrame:
    """Region-by-month listings, snapshots, mean asking price and mean days on market.

    Months are UTC calendar months of the fetch; late rows count in the month
    of their fetch.  Days on market run from the UTC date listed to the UTC
    date fetched.
    """
    rows = distinct_rows(snapshots.select(
        "listing_id", "fetched_at", "region", "district", "suburb", "property_type", "bedrooms",
        "asking_price", "price_display", "listed_at", "status", "title"))
    fetched = utc_date("fetched_at")
    return rows.groupBy("region", month_start(fetched).alias("month")).agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("asking_price").alias("avg_asking_price"),
        F.avg(F.datediff(fetched, utc_date("listed_at")).cast("double")).alias("avg_days_on_market"),
    )


def approx_listing_counts(snapshots: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct listings per region and UTC month.

    One theta sketch per group, merged map-side.  It holds up to about
    ``2 ** sketch_bits`` listings exactly and estimates beyond, within 1% or so.
    """
    keyed = snapshots.select("region", month_start(utc_date("fetched_at")).alias("month"), "listing_id")
    sketches = keyed.groupBy("region", "month").agg(F.theta_sketch_agg("listing_id", sketch_bits).alias("sketch"))
    return sketches.select("region", "month", F.theta_sketch_estimate("sketch").cast("double").alias("approx_listings"))


def monthly_rate(special_rates: DataFrame) -> DataFrame:
    """Mean of the non-NULL one-year special readings per calendar month (NULL when none)."""
    return special_rates.groupBy(month_start(F.col("rate_date")).alias("month")).agg(
        F.avg("one_year_special_rate").alias("one_year_special_rate"))


def price_affordability(monthly: DataFrame, rates_by_month: DataFrame) -> DataFrame:
    """Mean asking price over that month's mean one-year special rate, to two places."""
    joined = monthly.select("region", "month", "avg_asking_price").join(
        F.broadcast(rates_by_month), "month", "left")
    return joined.select(
        "region", "month", "avg_asking_price", "one_year_special_rate",
        F.when(F.col("avg_asking_price").isNotNull(),
               guarded_ratio(F.col("avg_asking_price"), F.col("one_year_special_rate")))
        .alias("price_affordability_index"),
    )


def supply_gap(snapshots: DataFrame, stg_consents: DataFrame) -> DataFrame:
    """Per UTC year of fetch: distinct listings, dwellings consented and their difference."""
    listings = snapshots.groupBy(F.year(utc_date("fetched_at")).alias("year")).agg(
        F.count_distinct("listing_id").alias("listings"))
    consents = stg_consents.select(F.col("consent_year").alias("year"), "all_dwellings")
    joined = listings.join(F.broadcast(consents), "year", "left")
    return joined.select("year", "listings", "all_dwellings",
                         (F.col("all_dwellings") - F.col("listings")).alias("supply_gap"))


def rate_sensitivity(monthly: DataFrame, rates_by_month: DataFrame) -> DataFrame:
    """Per region, the least-squares slope and correlation of listing growth on rate changes.

    A point is a month whose region has listings in it and in the previous
    calendar month, with a rate in both months: x is the rate change in
    percentage points, y the relative change in listings.
    """
    in_order = Window.partitionBy("region").orderBy("month")
    follows = F.lag("month").over(in_order) == F.add_months("month", -1)
    counts = monthly.select("region", "month", F.when(follows, F.col("listings") / F.lag("listings").over(in_order) - 1).alias("y"))
    rate = rates_by_month.where(F.col("one_year_special_rate").isNotNull()).select(
        "month", F.col("one_year_special_rate").alias("rate"))
    prev_rate = rate.select(F.add_months("month", 1).alias("month"), F.col("rate").alias("prev_rate"))
    changes = rate.join(prev_rate, "month").select("month", (F.col("rate") - F.col("prev_rate")).alias("x"))
    # One row per calendar month, so broadcasting them is safe.
    points = counts.join(F.broadcast(changes), "month", "left")
    x, y = F.when(F.col("y").isNotNull(), F.col("x")), F.when(F.col("x").isNotNull(), F.col("y"))
    out = points.groupBy("region").agg(
        F.count(x).alias("points"), F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    ok = (F.col("points") >= 2) & (F.col("vx") > 0)
    return out.select(
        "region",
        F.col("points"),
        F.when(ok, F.col("cxy") / F.col("vx")).alias("slope"),
        F.when(ok & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"),
    )


# Columns of a listing's current state carried from its newest fetch.
STATE_VALUES = ["region", "suburb", "property_type", "bedrooms", "asking_price", "status"]


def _newest_first(df: DataFrame):
    """Ordering key: newest fetch first, then the smallest asking price, NULL price last.

    Remaining ties (equal fetch time and price, other values differing) are
    broken deterministically: non-NULL values first, then the larger value,
    column by column.
    """
    ties = []
    for c, empty in (("region", ""), ("suburb", ""), ("property_type", ""), ("bedrooms", -1), ("status", "")):
        ties += [F.col(c).isNotNull(), F.coalesce(F.col(c), F.lit(empty))]
    price = F.nanvl("asking_price", F.lit(None).cast("double"))
    return F.struct(F.col("fetched_at"), price.isNotNull(), -F.coalesce(price, F.lit(0.0)), *ties)


def listing_state(snapshots: DataFrame) -> DataFrame:
    """One current row per listing: newest values plus first and last sighting and fetch count.

    The newest fetch wins whatever the arrival order, so late rows never
    overwrite newer values.  Keyed by listing id, which spreads evenly.
    """
    return snapshots.groupBy("listing_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("fetched_at").alias("fetches"),
        F.max_by(F.struct(*STATE_VALUES), _newest_first(snapshots)).alias("v"),
    ).select("listing_id", "first_seen", "last_seen", "fetches", *[F.col(f"v.{c}").alias(c) for c in STATE_VALUES])


def listing_periods(stg_listings: DataFrame) -> DataFrame:
    """Each listing's history as periods of consecutive fetches with the same asking price and status.

    ``valid_to`` is the start of the listing's next period, NULL for its last.
    """
    in_order = Window.partitionBy("listing_id").orderBy("fetched_at")
    same = [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in ("asking_price", "status")]
    begins = (F.row_number().over(in_order) == 1) | ~(same[0] & same[1])
    numbered = stg_listings.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_order))
    periods = numbered.groupBy("listing_id", "period").agg(
        F.min("fetched_at").alias("valid_from"), F.min("asking_price").alias("asking_price"),
        F.min("status").alias("status"), F.count(F.lit(1)).alias("fetches"))
    following = F.lead("valid_from").over(Window.partitionBy("listing_id").orderBy("valid_from"))
    return periods.select("listing_id", "valid_from", following.alias("valid_to"), "asking_price", "status", "fetches")


def listing_flow(stg_listings: DataFrame) -> DataFrame:
    """Per region and UTC month: listings at the start, come, returned, gone (sold, withdrawn, lapsed) and at the end.

    A listing is on a region's market in the months in which it was fetched
    there; how it left is told by the fetches of its last month.  Months
    without fetches between a region's first and last are included.
    """
    present = stg_listings.groupBy("listing_id", "region", month_start(utc_date("fetched_at")).alias("month")).agg(
        *[F.coalesce(F.max(F.col("status") == s), F.lit(False)).alias(s) for s in ("sold", "withdrawn")])
    stay = Window.partitionBy("listing_id", "region").orderBy("month")
    before, after = F.lag("month").over(stay), F.lead("month").over(stay)
    moves = present.select(
        "region", "month", "sold", "withdrawn", before.isNull().alias("first"),
        (before < F.add_months("month", -1)).alias("back"),
        F.coalesce(after > F.add_months("month", 1), F.lit(True)).alias("leaves"))
    monthly = moves.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("closing"), F.count_if("first").alias("new_listings"), F.count_if("back").alias("returned"),
        F.count_if(F.col("leaves") & F.col("sold")).alias("sold"),
        F.count_if(F.col("leaves") & ~F.col("sold") & F.col("withdrawn")).alias("withdrawn"),
        F.count_if(F.col("leaves") & ~F.col("sold") & ~F.col("withdrawn")).alias("lapsed"))
    counts = ["closing", "new_listings", "returned", "sold", "withdrawn", "lapsed"]
    calendar = Window.partitionBy("region").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(calendar), -1), F.col("month"))
    every = monthly.withColumn("until", until).select(
        "region", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("at"), "month", *counts)
    every = every.select("region", F.col("at").alias("month"),
                         *[F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(0).alias(c) for c in counts])
    earlier = {c: F.coalesce(F.lag(c).over(calendar), F.lit(0)) for c in ("closing", "sold", "withdrawn", "lapsed")}
    return every.select("region", "month", earlier["closing"].alias("opening"), "new_listings", "returned",
                        *[earlier[c].alias(c) for c in ("sold", "withdrawn", "lapsed")], "closing")


def listing_price_cuts(snapshots: DataFrame) -> DataFrame:
    """Per region and UTC month of fetch: listings, listings whose asking price was cut, and the mean cut.

    A listing's price at a fetch is the smallest non-NULL asking price among
    its distinct rows of that fetch; a cut is a fetch whose price is below the
    price at the listing's previous fetch.  ``cut_share`` is price_cuts over
    listings and ``avg_cut_pct`` the mean cut in percent of the earlier price.
    The listing-id partitioning of :func:`distinct_rows` also serves the
    per-fetch collapse and the per-listing window, so only the small partial
    aggregates are shuffled again.
    """
    fetches = distinct_rows(snapshots).groupBy("listing_id", "fetched_at").agg(
        F.min("region").alias("region"), F.min("asking_price").alias("price"))
    previous = F.lag("price").over(Window.partitionBy("listing_id").orderBy("fetched_at"))
    steps = fetches.withColumn("prev_price", previous).withColumn(
        "cut", F.col("price") < F.col("prev_price"))
    monthly = steps.groupBy("region", month_start(utc_date("fetched_at")).alias("month")).agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.when(F.col("cut"), F.col("listing_id"))).alias("price_cuts"),
        F.avg(F.when(F.col("cut"), (F.col("prev_price") - F.col("price")) / F.col("prev_price") * 100))
        .alias("avg_cut_pct"))
    return monthly.select("region", "month", "listings", "price_cuts",
                          (F.col("price_cuts") / F.col("listings")).alias("cut_share"), "avg_cut_pct")


def days_to_sell(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region and UTC month of sale: listings sold and how many weeks they were on the market.

    A listing is sold at its first fetch with status 'sold'; its time on
    market runs from its first fetch to that one, in weeks (UTC dates, days
    over 7).  The region is the listing's region at the sold fetch (smallest
    text if rows disagree).  Medians and 90th percentiles come from
    percentile sketches, so even the largest region never holds all its
    values in one group; groups smaller than ``accuracy`` are exact.
    """
    per_listing = snapshots.groupBy("listing_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.min(F.when(F.col("status") == "sold", F.struct("fetched_at", "region"))).alias("sold"))
    sold = per_listing.where(F.col("sold").isNotNull()).select(
        F.col("sold.region").alias("region"),
        month_start(utc_date("sold.fetched_at")).alias("month"),
        (F.datediff(utc_date("sold.fetched_at"), utc_date("first_seen")) / F.lit(7.0)).alias("weeks"))
    return sold.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("sold"),
        F.avg("weeks").alias("avg_weeks"),
        F.percentile_approx("weeks", 0.5, accuracy).alias("median_weeks"),
        F.percentile_approx("weeks", 0.9, accuracy).alias("p90_weeks"))


def unsold_share(stg_listings: DataFrame) -> DataFrame:
    """Per region, the share of homes still unsold after each week on the market (Kaplan-Meier estimate).

    A listing is followed from its first fetch to its first one as sold.  If it
    was never sold, it counts as at risk until its last fetch, and then neither
    as sold nor as unsold.  There is a row for each week at which a listing's time
    ends.  Listings are reduced to counts per region and week before any ordering.
    """
    listings = stg_listings.groupBy("listing_id").agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.min_by("region", "fetched_at").alias("region"),
        F.min(F.when(F.col("status") == "sold", F.col("fetched_at"))).alias("sale"))
    monday = lambda ts: F.trunc(utc_date(ts), "week")
    ends = listings.select("region", F.col("sale").isNotNull().alias("sold"),
                           (F.datediff(monday(F.coalesce("sale", "last")), monday("first")) / 7).cast("int").alias("week"))
    weekly = ends.groupBy("region", "week").agg(F.count(F.lit(1)).alias("ended"), F.count_if("sold").alias("sold"))
    along = Window.partitionBy("region").orderBy("week")
    at_risk = weekly.withColumn("at_risk", F.sum("ended").over(Window.partitionBy("region").orderBy(F.desc("week"))))
    return at_risk.select("region", "week", "at_risk", "sold", F.product(1 - F.col("sold") / F.col("at_risk")).over(along).alias("unsold_share"))
