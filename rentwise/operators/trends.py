"""How trends change and what they respond to: breaks in rents, and asking prices against mortgage rates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Months that a trend lasts at least, if there are several; weight of each further trend; noise below which fits are equally good.
LEAST_MONTHS, PENALTY, NOISE = 12, 3, 1e-8
MOST_LAG = 12


def _misfits(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared residuals of the least-squares line through the points i to j - 1, for all i < j."""
    sums = lambda v: np.append(0.0, np.cumsum(v))
    span = lambda v: sums(v)[None, :] - sums(v)[:, None]
    x, y = x - x.mean(), y - y.mean()
    n = np.maximum(np.arange(len(x) + 1)[None, :] - np.arange(len(x) + 1)[:, None], 1)
    sxx, sxy, syy = (span(a * b) - span(a) * span(b) / n for a, b in ((x, x), (x, y), (y, y)))
    return np.maximum(syy - np.divide(sxy**2, sxx, out=np.zeros_like(sxx), where=sxx > 1e-9), 0.0)


def best_cuts(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Where each trend starts in the best description of the points by one or more lines.

    For every number of lines, the cuts of least misfit are found by dynamic
    programming; a further line must pay for its penalty.
    """
    n = len(x)
    misfit = _misfits(x, y)
    value = lambda s, k: n * np.log(s / n + NOISE) + PENALTY * k * np.log(n)
    best, cuts = value(misfit[0, n], 1), [0]
    total = np.where(np.arange(n + 1) >= LEAST_MONTHS, misfit[0], np.inf)  # of the first j points, by k lines
    before: list[np.ndarray] = []
    allowed = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None] >= LEAST_MONTHS
    for k in range(2, n // LEAST_MONTHS + 1):
        options = np.where(allowed, total[:, None] + misfit, np.inf)
        before.append(options.argmin(axis=0))
        total = options.min(axis=0)
        if value(total[n], k) < best - 1e-9:
            best, cuts = value(total[n], k), [n]
            for step in reversed(before):
                cuts.insert(0, int(step[cuts[0]]))
            cuts = [0, *cuts[:-1]]
    return cuts


def _segments(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("number")
    x, y = months["number"].to_numpy(dtype=float), np.log(months["rental_price_index"].to_numpy(dtype=float))
    cuts = [*best_cuts(x, y), len(x)]
    rows = []
    for i, j in zip(cuts, cuts[1:], strict=False):
        centred = x[i:j] - x[i:j].mean()
        growth = 100 * (np.exp(12 * (centred @ y[i:j]) / (centred @ centred)) - 1) if j > i + 1 else None
        rows.append((months["region"].iloc[0], months["month"].iloc[i], months["month"].iloc[j - 1], j - i, growth))
    return pd.DataFrame(rows, columns=["region", "first_month", "last_month", "months", "annual_growth_pct"])


def rent_trend_breaks(rental_trends: DataFrame) -> DataFrame:
    """Periods of steady rent growth per region, with their yearly growth; each period but a region's first begins with a break.

    Lines are fitted to the log of the index over calendar months.  A region has
    a row per month, so its fit is small however many rents were read.
    """
    index = F.col("rental_price_index")
    rows = rental_trends.where((index > 0) & (index < float("inf"))).select(
        "region", "month", (F.year("month") * 12 + F.month("month")).alias("number"), "rental_price_index")
    found = rows.groupBy("region").applyInPandas(_segments, "region string, first_month date, last_month date, months int, annual_growth_pct double")
    return found.withColumn("annual_growth_pct", F.nanvl("annual_growth_pct", F.lit(None).cast("double")))


def price_rate_response(price_index: DataFrame, rates_by_month: DataFrame) -> DataFrame:
    """Per region and lag of 0 to 12 months, how monthly price changes follow changes in the one-year special rate.

    ``price_index`` has region, month and price_index; ``rates_by_month`` month
    and one_year_special_rate.  Changes are between calendar months, so gaps never
    shift a comparison.
    """
    change = lambda df, keys, value, how: (df.where(F.col(value).isNotNull()).select(*keys, "month", F.col(value).alias("now")).join(
        df.select(*keys, F.add_months("month", 1).alias("month"), F.col(value).alias("before")), [*keys, "month"]).where("before is not null")
        .select(*keys, "month", how.alias("change")))
    rates = change(rates_by_month, [], "one_year_special_rate", F.col("now") - F.col("before"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(MOST_LAG))).alias("lag")
    lagged = rates.select(F.col("change").alias("x"), "month", lags).withColumn("month", F.expr("add_months(month, lag)"))
    prices = change(price_index, ["region"], "price_index", 100 * (F.col("now") / F.col("before") - 1)).withColumnRenamed("change", "y")
    points = prices.join(lagged, "month").groupBy("region", "lag").agg(
        F.count(F.lit(1)).alias("points"), F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"), F.var_pop("y").alias("yy"))
    every = price_index.select("region").distinct().select("region", lags)
    differ = lambda v: F.col(v) > 1e-18  # more than by rounding
    return every.withColumnsRenamed({"region": "r", "lag": "l"}).join(points, F.col("r").eqNullSafe(F.col("region")) & (F.col("l") == F.col("lag")), "left").select(
        F.col("r").alias("region"), F.col("l").alias("lag"), F.coalesce("points", F.lit(0)).alias("points"),
        F.when(differ("xx"), F.col("xy") / F.col("xx")).alias("slope"),
        F.when(differ("xx") & differ("yy"), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"))
