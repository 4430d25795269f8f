"""Staging models, the mart and the checks: golden rows and agreement with the SQL that states each result."""

from __future__ import annotations

import datetime as dt
import io

import numpy as np
import pandas as pd
import pytest

from conftest import  rows_of
from rentwise.operators import marts as M
from rentwise.operators import quality as Q
from rentwise.operators import staging as S
from rentwise.operators.price_index import month_effects
from rentwise.plans import listing_state, models

# Invented raw rows for the test, every column loaded as text; an empty field is NULL.
RAW_CONSENTS = """period,houses,apartments,retirement_units,townhouses,all_dwellings,floor_area,value
2023,15000.0,3000,2000,20000,40000,5600.5,17000.25
2024,10000,..,1000,9000,20000,3000,8000
2024,9000,..,1000,9000,19000,2500.5,7500
2000,1,1,1,1,4,1,1
2100,1,1,1,1,4,1,1
Year ended June,,,,,,,
"""
RAW_RENTAL = """region,annual_change,period,rental_price_index
North,6,2023-12-01,1000
" north ",6,2024-01-01,1024.1
North,6,2025-01-01,1100
South,5,2024-02-01,900
East,2,2024-03-01,950
West,..,2024-01-01,bad
West,..,2024-04-01,1200
,3,2024-01-01,1000
"""
RAW_RATES = """date,term,rate_pct,series
2023-12-31,1 year,8,mortgage_special_rates
2024-01-31,1 year,4,mortgage_special_rates
2024-01-31,1 year,7.5,mortgage_standard_rates
2024-01-31,2 years,6.5,mortgage_special_rates
2024-01-31,Total,6.9,mortgage_weighted_avg
2024-01-31,Floating,8.5,other
2024-02-29,1 year,0,mortgage_special_rates
2024-03-31," 1 year",7,mortgage_special_rates
2024-04-15,1 year,6,mortgage_special_rates
2024-04-30,1 year,5,mortgage_special_rates
2025-01-31,1 year,,mortgage_special_rates
"""
EXPECTED_MART = [
    ("EAST", dt.date(2024, 3, 1), 2024, 3, 950.0, 2.0, None, None, 39000, 19000, None, 18000, "Low Pressure"),
    ("NORTH", dt.date(2023, 12, 1), 2023, 12, 1000.0, 6.0, 8.0, 125.0, 40000, 15000, 3000, 20000, "Moderate Pressure"),
    ("NORTH", dt.date(2024, 1, 1), 2024, 1, 1024.1, 6.0, 4.0, 256.02, 39000, 19000, None, 18000, "High Pressure"),
    ("NORTH", dt.date(2025, 1, 1), 2025, 1, 1100.0, 6.0, None, None, None, None, None, None, "Moderate Pressure"),
    ("SOUTH", dt.date(2024, 2, 1), 2024, 2, 900.0, 5.0, 0.0, None, 39000, 19000, None, 18000, "Moderate Pressure"),
    ("WEST", dt.date(2024, 1, 1), 2024, 1, None, None, 4.0, None, 39000, 19000, None, 18000, "Low Pressure"),
    ("WEST", dt.date(2024, 4, 1), 2024, 4, 1200.0, None, 6.0, 200.0, 39000, 19000, None, 18000, "Low Pressure"),
    ("WEST", dt.date(2024, 4, 1), 2024, 4, 1200.0, None, 5.0, 240.0, 39000, 19000, None, 18000, "Low Pressure"),
]


def _text_frame(spark, text: str):
    pdf = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
    pdf = pdf.astype(object).where(pdf != "", None)
    schema = ", ".join(f"{c} string" for c in pdf.columns)
    return spark.createDataFrame(list(pdf.itertuples(index=False, name=None)), schema)


@pytest.fixture(scope="module")
def golden(spark):
    return _text_frame(spark, RAW_CONSENTS), _text_frame(spark, RAW_RENTAL), _text_frame(spark, RAW_RATES)


def test_mart_golden_rows(golden):
    consents, rental, rates = golden
    stg_c, stg_r, stg_m = S.stg_building_consents(consents), S.stg_hud_rental(rental), S.stg_mortgage_rates(rates)
    assert (stg_c.count(), stg_r.count(), stg_m.count()) == (2, 7, 8)
    mart = M.mart_affordability(stg_r, stg_m, stg_c)
    assert mart.columns == M.MART_COLUMNS
    assert rows_of(mart.collect()) == rows_of(EXPECTED_MART)


def test_golden_checks_report_three_failures(golden):
    consents, rental, rates = golden
    stg_c, stg_r, stg_m = S.stg_building_consents(consents), S.stg_hud_rental(rental), S.stg_mortgage_rates(rates)
    checks = Q.model_checks(stg_c, stg_r, stg_m, M.mart_affordability(stg_r, stg_m, stg_c)).collect()
    assert len(checks) == 17
    failed = sorted((r.model, r.column_name, r.test, r.failures) for r in checks if not r.passed)
    assert failed == [("mart_affordability", "rental_price_index", "not_null", 1),
                      ("stg_hud_rental", "rental_price_index", "not_null", 1),
                      ("stg_mortgage_rates", "series", "accepted_values", 1)]


def test_scoped_checks_report_every_scope(spark, golden):
    consents, rental, rates = golden
    from pyspark.sql import functions as F
    keyed = [df.withColumn("landing_dir", F.lit("a")) for df in golden]
    keys = ["landing_dir"]
    stg_c, stg_r, stg_m = (S.stg_building_consents(keyed[0], keys), S.stg_hud_rental(keyed[1], keys),
                           S.stg_mortgage_rates(keyed[2], keys))
    mart = M.mart_affordability(stg_r, stg_m, stg_c, keys)
    scopes = spark.createDataFrame([("a",), ("b",)], "landing_dir string")
    checks = Q.model_checks(stg_c, stg_r, stg_m, mart, keys, scopes).collect()
    assert len(checks) == 34
    assert sum(r.failures for r in checks if r.landing_dir == "b") == 0
    assert sum(1 for r in checks if r.landing_dir == "a" and not r.passed) == 3


QUERIES = {
    "lenient_casts": models.lenient_casts, "stg_building_consents": models.stg_building_consents,
    "stg_hud_rental": models.stg_hud_rental, "stg_mortgage_rates": models.stg_mortgage_rates,
    "one_year_special_rates": models.one_year_special_rates, "month_aligned_join": models.month_aligned_join,
    "year_join": models.year_join, "mart_affordability": models.mart_affordability,
    "check_grain": models.check_grain, "test_models": models.test_models, "staging_rejects": models.staging_rejects,
    "region_variants": models.region_variants, "check_not_null": models.check_not_null,
    "check_unique": models.check_unique, "check_accepted_values": models.check_accepted_values,
    "time_dimension": models.time_dimension, "supply_fact": models.supply_fact,
    "mortgage_fact": models.mortgage_fact, "rental_trends": models.rental_trends,
    "listings_monthly": models.listings_monthly, "price_affordability": models.price_affordability,
    "supply_gap": models.supply_gap, "rate_sensitivity": models.rate_sensitivity,
    "listing_current_state": listing_state.listing_current_state,
    "listing_price_cuts": models.listing_price_cuts,
    "rate_term_spread": models.rate_term_spread,
    "stg_listings": models.stg_listings, "listing_flow": models.listing_flow,
    "listing_history": listing_state.listing_history, "affordability_ranking": models.affordability_ranking,
    "star_schema_mart": models.star_schema_mart, "mart_latest_consents": models.mart_latest_consents,
    "unsold_share": models.unsold_share, "listings_by_area": models.listings_by_area, "sales_by_rate": models.sales_by_rate,
}


def test_mart_is_stored_sorted_and_rebuilds_without_growing(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    first = models.build_models(spark, data_dir)
    second = models.build_models(spark, data_dir)
    assert first.count() == second.count() == spark.table("mart_affordability").count()
    keys = [(r.region, r.period) for r in second.collect()]
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0] or "", k[1] is None, k[1] or dt.date.min))
    for view in ("stg_building_consents", "stg_hud_rental", "stg_mortgage_rates"):
        assert spark.table(view).count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_counts_stay_within_bounds(spark, data_root, folder):
    from pyspark.sql import functions as F
    from rentwise.functions import month_start, utc_date
    snaps = spark.read.parquet(str(data_root / folder / "listing_snapshots.parquet"))
    approx = models.approx_listing_counts(spark, str(data_root / folder))
    exact = snaps.groupBy("region", month_start(utc_date("fetched_at")).alias("month")).agg(
        F.count_distinct("listing_id").alias("exact"))
    rows = approx.join(exact, ["region", "month"], "full").collect()
    assert rows and all(r.exact is not None and r.approx_listings is not None for r in rows)
    for r in rows:
        if r.exact < 100:
            assert abs(r.approx_listings - r.exact) <= 1
        assert abs(r.approx_listings - r.exact) <= 0.05 * r.exact


def test_days_to_sell_matches_brute_force(spark, data_root):
    import math
    from collections import defaultdict
    snaps = spark.read.parquet(str(data_root / "odd" / "listing_snapshots.parquet")).collect()
    first, sold = {}, {}
    for r in snaps:
        ts = r.fetched_at.astimezone(dt.timezone.utc)
        first[r.listing_id] = min(first.get(r.listing_id, ts), ts)
        if r.status == "sold":
            key = (ts, r.region if r.region is not None else "")
            if r.listing_id not in sold or key < sold[r.listing_id]:
                sold[r.listing_id] = key
    groups = defaultdict(list)
    for lid, (ts, region) in sold.items():
        weeks = (ts.date() - first[lid].date()).days / 7.0
        groups[(region, ts.date().replace(day=1))].append(weeks)
    got = {(r.region, r.month): r for r in models.days_to_sell(spark, str(data_root / "odd")).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        row = got[key]
        assert row.sold == len(values)
        assert abs(row.avg_weeks - sum(values) / len(values)) < 1e-9
        for p, col in ((0.5, row.median_weeks), (0.9, row.p90_weeks)):
            assert col == values[max(0, math.ceil(p * len(values)) - 1)]


def test_mix_adjusted_prices_match_a_fit_of_all_rows(spark, data_root):
    rows = models.stg_listings(spark, str(data_root / "odd")).where("asking_price > 0").toPandas()
    rows["month"] = rows.fetched_at.dt.strftime("%Y-%m")
    got = {(r.region, f"{r.month:%Y-%m}"): r for r in models.mix_adjusted_prices(spark, str(data_root / "odd")).collect()}
    assert len(got) == len(rows.groupby(["region", "month"]))
    for region, part in rows.groupby("region"):
        months = pd.get_dummies(part.month).to_numpy(dtype=float)
        groups = pd.get_dummies(part.groupby(["property_type", "bedrooms"], dropna=False).ngroup()).to_numpy(dtype=float)
        effects = np.linalg.lstsq(np.hstack([months, groups]), np.log(part.asking_price.to_numpy()), rcond=None)[0]
        for k, month in enumerate(sorted(part.month.unique())):
            row = got[region, month]
            assert row.observations == months[:, k].sum()
            if row.price_index is not None:
                assert abs(row.price_index / (100 * np.exp(effects[k] - effects[0])) - 1) < 1e-6


def test_months_without_a_shared_group_have_no_index():
    counts = np.array([[2, 0, 0], [1, 1, 0], [0, 3, 0], [0, 0, 4]], dtype=float)
    effects = month_effects(counts, counts * np.array([[1.0], [2], [4], [8]]))
    assert effects[0] == 0 and np.isfinite(effects[:3]).all() and np.isnan(effects[3])
