"""Declarative data-quality checks: not-null, unique keys, accepted values, grain.

Every check is one aggregate per table (partial aggregation happens before
the shuffle), and results are small tables of counts rather than rows pulled
to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions import integer_rule
from rentwise.operators.staging import PROPERTY_TYPES, STAGED_TERMS

ACCEPTED_SERIES = ["mortgage_special_rates", "mortgage_standard_rates", "mortgage_weighted_avg"]
ACCEPTED_PRESSURE = ["High Pressure", "Moderate Pressure", "Low Pressure"]
ACCEPTED_STATUS = ["active", "under_offer", "sold", "withdrawn"]
ACCEPTED_PROPERTY_TYPES = PROPERTY_TYPES
ACCEPTED_SOURCES = ["building_consents", "hud_rental_index", *ACCEPTED_SERIES]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: row count, NULL rows and whether the column has none.

    Each table is scanned once; NaN, empty strings and white space are values, not NULLs.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stacked = agg.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                for i, c in enumerate(cols)
            ])).alias("c"),
            F.col("_rows").alias("row_count"),
        )
        frames.append(stacked.select(
            "table_name", "c.column_name", "row_count", F.col("c.null_rows").cast("bigint").alias("null_rows"),
            (F.col("c.null_rows") == 0).alias("passed")))
    return _union(frames)


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table: distinct key values found in more than one row, and the rows carrying them.

    Rows with a NULL in any key column are ignored; values compare exactly.
    """
    frames = []
    for name, (df, key) in tables.items():
        complete = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        repeated = complete.groupBy(*key).count().where(F.col("count") > 1)
        frames.append(repeated.agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            F.count(F.lit(1)).alias("duplicated_keys"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("duplicated_rows"),
        ).withColumn("passed", F.col("duplicated_keys") == 0))
    return _union(frames)


def rejected_values(tables: Mapping[str, tuple[DataFrame, Mapping[str, Sequence[str]]]]) -> DataFrame:
    """One row per checked column and distinct non-NULL value outside its accepted set, with its row count.

    ``tables`` gives each table's rows and the accepted values of its checked
    columns; a table is scanned once for all of them.
    """
    frames = []
    for table_name, (df, accepted) in tables.items():
        outside = F.array(*[
            F.struct(F.lit(column).alias("column_name"),
                     F.when(~F.col(column).isin(list(values)), F.col(column).cast("string")).alias("value"))
            for column, values in accepted.items()])
        bad = df.select(F.explode(F.filter(outside, lambda v: v["value"].isNotNull())).alias("v")).select("v.*")
        frames.append(bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table_name).alias("table_name"), "column_name", "value", "row_count"))
    return _union(frames)


def repeated_grain(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row, with their row count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def _model_checks(model: str, df: DataFrame, not_null: Sequence[str],
                  accepted: Mapping[str, Sequence[str]], keys: Sequence[str] = ()) -> DataFrame:
    """not_null and accepted_values checks of one model in a single aggregate (per scope ``keys``)."""
    specs: list[tuple[str, str, Column]] = []
    for c in not_null:
        specs.append((c, "not_null", F.count_if(F.col(c).isNull())))
    for c, values in accepted.items():
        outside = F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.col(c))
        specs.append((c, "accepted_values", F.count_distinct(outside)))
    agg = df.groupBy(*keys).agg(*[expr.alias(f"_f{i}") for i, (_, _, expr) in enumerate(specs)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("test"), F.col(f"_f{i}").cast("bigint").alias("failures"))
        for i, (c, t, _) in enumerate(specs)
    ]))
    return agg.select(*keys, F.lit(model).alias("model"), rows.alias("r")).select(*keys, "model", "r.*")


def _unique_check(model: str, df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    repeated = df.where(F.col(column).isNotNull()).groupBy(*keys, column).count().where(F.col("count") > 1)
    return repeated.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        *keys, F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("test"),
        "failures")


# The declared checks: (model, column, test).
DECLARED_CHECKS = [
    ("stg_building_consents", "consent_year", "not_null"), ("stg_building_consents", "all_dwellings", "not_null"),
    ("stg_building_consents", "houses", "not_null"), ("stg_building_consents", "consent_year", "unique"),
    ("stg_hud_rental", "region", "not_null"), ("stg_hud_rental", "period", "not_null"),
    ("stg_hud_rental", "rental_price_index", "not_null"),
    ("stg_mortgage_rates", "rate_date", "not_null"), ("stg_mortgage_rates", "rate_pct", "not_null"),
    ("stg_mortgage_rates", "term", "not_null"), ("stg_mortgage_rates", "series", "not_null"),
    ("stg_mortgage_rates", "term", "accepted_values"), ("stg_mortgage_rates", "series", "accepted_values"),
    ("mart_affordability", "region", "not_null"), ("mart_affordability", "period", "not_null"),
    ("mart_affordability", "rental_price_index", "not_null"),
    ("mart_affordability", "supply_pressure", "accepted_values"),
]


def model_checks(stg_consents: DataFrame, stg_rental: DataFrame, stg_rates: DataFrame,
                 mart: DataFrame, keys: Sequence[str] = (), scopes: DataFrame | None = None) -> DataFrame:
    """The seventeen declared column checks over the staging models and the mart.

    With ``keys``, the checks run per scope (for example per landing folder);
    ``scopes`` lists every scope so that one without rows still reports its
    seventeen checks, with zero failures.
    """
    frames = [
        _model_checks("stg_building_consents", stg_consents, ["consent_year", "all_dwellings", "houses"], {}, keys),
        _unique_check("stg_building_consents", stg_consents, "consent_year", keys),
        _model_checks("stg_hud_rental", stg_rental, ["region", "period", "rental_price_index"], {}, keys),
        _model_checks("stg_mortgage_rates", stg_rates, ["rate_date", "rate_pct", "term", "series"],
                      {"term": STAGED_TERMS, "series": ACCEPTED_SERIES}, keys),
        _model_checks("mart_affordability", mart, ["region", "period", "rental_price_index"],
                      {"supply_pressure": ACCEPTED_PRESSURE}, keys),
    ]
    found = _union(frames)
    if not keys:
        found = found.withColumn("failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint"))
        return found.withColumn("passed", F.col("failures") == 0)
    checks = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                                          F.lit(t).alias("test")) for m, c, t in DECLARED_CHECKS]))
    grid = scopes.select(*keys, checks.alias("k")).select(*keys, "k.*")
    out = grid.join(found, [*keys, "model", "column_name", "test"], "left")
    return out.select(*keys, "model", "column_name", "test",
                      F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
                      (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"))


def rejects(raw_consents: DataFrame, raw_rental: DataFrame, raw_rates: DataFrame) -> dict[str, DataFrame]:
    """Raw rows each staging model drops, each with the first reason that fails, per table."""
    year = integer_rule("period", "int")
    consents = raw_consents.withColumn(
        "reason", F.when(year.isNull(), "year_unreadable").when(~year.between(2001, 2099), "year_out_of_range"))
    rental = raw_rental.withColumn(
        "reason", F.when(F.col("region").isNull(), "null_region").when(F.col("period").isNull(), "null_period")
        .when(F.col("rental_price_index").isNull(), "null_index"))
    rates = raw_rates.withColumn(
        "reason", F.when(F.col("date").isNull(), "null_date").when(F.col("rate_pct").isNull(), "null_rate")
        .when(F.col("term").isNull(), "null_term")
        .when(~F.col("term").cast("string").isin(STAGED_TERMS), "term_not_allowed"))
    return {name: df.where(F.col("reason").isNotNull()) for name, df in
            (("raw_consents", consents), ("raw_rental_index", rental), ("raw_mortgage_rates", rates))}


def reject_counts(rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table and reject reason."""
    return _union([df.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "reason", "row_count")
                   for name, df in rejected.items()])
