"""A monthly asking-price index that holds the mix of homes fixed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions import month_start, utc_date


def month_effects(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Least-squares month effects relative to the first month, from counts and sums per month (row) and group (column).

    The fit is value = month effect + group effect.  Months that share no
    group with the first, directly or through other months, are NaN.
    """
    linked = np.arange(len(counts)) == 0
    while True:
        groups = counts[linked].any(axis=0)
        more = counts[:, groups].any(axis=1)
        if (more == linked).all():
            break
        linked = more
    n, s = counts[linked][:, groups], sums[linked][:, groups]
    share = n / n.sum(axis=0)
    left = np.diag(n.sum(axis=1)) - share @ n.T  # group effects eliminated
    right = s.sum(axis=1) - share @ s.sum(axis=0)
    effects = np.full(len(counts), np.nan)
    effects[linked] = np.append(0.0, np.linalg.solve(left[1:, 1:], right[1:]))
    return effects


def _index(cells: pd.DataFrame) -> pd.DataFrame:
    month, months = pd.factorize(cells["month"], sort=True)
    group = cells.groupby(["property_type", "bedrooms"], dropna=False).ngroup().to_numpy()
    counts = np.zeros((len(months), group.max() + 1))
    sums = np.zeros_like(counts)
    counts[month, group], sums[month, group] = cells["n"], cells["log_sum"]
    observations = counts.sum(axis=1)
    return pd.DataFrame({
        "region": cells["region"].iloc[0], "month": months, "observations": observations.astype("int64"),
        "avg_asking_price": np.bincount(month, cells["price_sum"]) / observations,
        "price_index": 100 * np.exp(month_effects(counts, sums))})


def mix_adjusted_prices(stg_listings: DataFrame) -> DataFrame:
    """Per region and UTC month: priced fetches, their mean asking price and a mix-adjusted index (first month = 100).

    Log prices are fitted by a month effect and an effect of each pair of
    property type and bedrooms.  Spark reduces the feed to counts and sums per
    month and pair, so a region's fit sees a small table however many listings
    it has.
    """
    price = F.col("asking_price")
    cells = (stg_listings.where((price > 0) & (price < float("inf")))
             .groupBy("region", month_start(utc_date("fetched_at")).alias("month"), "property_type", "bedrooms")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.log(price)).alias("log_sum"), F.sum(price).alias("price_sum")))
    index = cells.groupBy("region").applyInPandas(
        _index, "region string, month date, observations long, avg_asking_price double, price_index double")
    return index.withColumn("price_index", F.nanvl("price_index", F.lit(None).cast("double")))
