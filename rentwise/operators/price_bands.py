"""Asking-price quantiles of any area and run of months, from one stored summary per area and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions import month_start, utc_date

AREAS = ["region", "district", "suburb"]
LEVELS = ["all", *AREAS]  # each with the columns up to its own
SPANS = ["month", "quarter", "year"]
QUANTILES = {"price_p25": 0.25, "price_p50": 0.5, "price_p75": 0.75}
# Size of the quantile sketches: a quantile's rank is off by about 0.3% at most, merged or not.
SKETCH_SIZE = 1000


def price_summaries(stg_listings: DataFrame) -> DataFrame:
    """One row per suburb and UTC month: how many fetches show a price, and a mergeable sketch of their prices."""
    price = F.col("asking_price")
    return stg_listings.where((price > 0) & (price < float("inf"))).groupBy(*AREAS, month_start(utc_date("fetched_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("observations"), F.kll_sketch_agg_double("asking_price", SKETCH_SIZE).alias("prices"))


def bands(summaries: DataFrame, span: Column, span_start: Column, levels: list[str] | None = None) -> DataFrame:
    """Quartiles of asking prices per area of each level and span of months, from summaries alone.

    ``span`` and ``span_start`` name the span that a summary's ``month`` belongs
    to, for example ``lit("2015 to 2019")``; months can be left out beforehand.
    Columns finer than a level are NULL, and a NULL district or suburb is an area
    of its own.
    """
    kept = [F.struct(F.lit(level).alias("level"), *[(F.col(a) if k < LEVELS.index(level) else F.lit(None).cast("string")).alias(a) for k, a in enumerate(AREAS)])
            for level in levels or LEVELS]
    placed = summaries.select(F.explode(F.array(*kept)).alias("area"), span.alias("span"), span_start.alias("span_start"), "observations", "prices")
    merged = placed.groupBy("area", "span", "span_start").agg(
        F.sum("observations").alias("observations"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    return merged.select("area.*", "span", "span_start", "observations",
                         *[F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def calendar_bands(summaries: DataFrame) -> DataFrame:
    """Price bands of all areas per month, quarter and year."""
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("span"), F.trunc("month", s).alias("start")) for s in SPANS]))
    spans = summaries.select("*", each.alias("s"))
    return bands(spans, F.col("s.span"), F.col("s.start"))
