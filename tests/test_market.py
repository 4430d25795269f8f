"""Price bands, price estimates, trend breaks, rate response, workbook layouts and release alerts against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from rentwise.operators import estimates, price_bands, sheets, trends
from rentwise.plans import models, workbooks
from rentwise.streaming import alerts


def test_price_bands_stay_within_one_percent_of_rank(spark, data_root):
    data_dir = str(data_root / "odd")
    rows = models.stg_listings(spark, data_dir).where("asking_price > 0 and asking_price < double('inf')").select(
        "region", "district", "suburb", "asking_price", "fetched_at").collect()
    prices = defaultdict(list)
    for region, district, suburb, price, fetched in rows:
        day = fetched.astimezone(dt.timezone.utc).date().replace(day=1)
        starts = {"month": day, "quarter": day.replace(month=(day.month - 1) // 3 * 3 + 1), "year": day.replace(month=1)}
        for level, area in (("all", (None,) * 3), ("region", (region, None, None)), ("district", (region, district, None)), ("suburb", (region, district, suburb))):
            for span, start in starts.items():
                prices[level, *area, span, start].append(price)
    got = models.price_bands(spark, data_dir).collect()
    assert len(got) == len(prices)
    for r in got:
        values = np.array(prices[tuple(r)[:6]])
        assert r.observations == len(values)
        for q, price in zip((0.25, 0.5, 0.75), tuple(r)[7:], strict=True):
            assert (values <= price).mean() >= q - 0.01 and (values >= price).mean() >= 1 - q - 0.01


def test_bands_of_any_months_come_from_the_summaries(spark):
    from pyspark.sql import functions as F
    rows = [(i, dt.datetime(2020 + i % 4, 1 + i % 12, 5), "A", None, None, float(1000 + i * 7 % 30_011)) for i in range(30_000)]
    listings = spark.createDataFrame(rows, "listing_id long, fetched_at timestamp, region string, district string, suburb string, asking_price double")
    summaries = price_bands.price_summaries(listings).where("month between '2021-03-01' and '2022-10-01'")
    row = price_bands.bands(summaries, F.lit("chosen"), F.lit(dt.date(2021, 3, 1)), ["region"]).first()
    values = np.array([r[5] for r in rows if dt.datetime(2021, 3, 1) <= r[1] < dt.datetime(2022, 11, 1)])
    assert row.observations == len(values) and abs((values <= row.price_p50).mean() - 0.5) < 0.01


def test_own_prices_never_influence_an_estimate(spark, data_root):
    from pyspark.sql import functions as F
    listings = models.stg_listings(spark, str(data_root / "odd"))
    before = estimates.estimated_prices(listings).toPandas().set_index("listing_id")
    assert np.isfinite(before.estimated_price).all() and (before.estimated_price > 0).all()
    priced = before[before.asking_price.notna()]
    changed = int(priced.index[7])
    other = listings.withColumn("asking_price", F.when(F.col("listing_id") == changed, F.col("asking_price") * 50).otherwise(F.col("asking_price")))
    after = estimates.estimated_prices(other).toPandas().set_index("listing_id")
    assert math.isclose(after.estimated_price[changed], before.estimated_price[changed], rel_tol=1e-9)
    region = listings.groupBy("listing_id").agg(F.max_by("region", "fetched_at").alias("region")).toPandas().set_index("listing_id").region
    errors = np.abs(np.log(priced.estimated_price / priced.asking_price)).mean()
    medians = priced.asking_price.groupby(region[priced.index]).transform("median")
    assert errors <= 0.9 * np.abs(np.log(medians / priced.asking_price)).mean()


@pytest.mark.parametrize("n", [1, 5, 23, 24, 40])
def test_cuts_are_the_best_of_all(n):
    rng = np.random.default_rng(n)
    x = np.cumsum(rng.integers(1, 3, n)).astype(float)
    y = 0.01 * x + np.where(np.arange(n) > n // 2, 0.03 * (x - x[n // 2]), 0) + rng.normal(0, 0.002, n)

    def value(cuts):
        misfit = 0.0
        for i, j in itertools.pairwise([*cuts, n]):
            if len(cuts) > 1 and j - i < trends.LEAST_MONTHS:
                return math.inf
            if j - i > 1:
                misfit += ((y[i:j] - np.polyval(np.polyfit(x[i:j], y[i:j], 1), x[i:j])) ** 2).sum()
        return n * math.log(misfit / n + trends.NOISE) + trends.PENALTY * len(cuts) * math.log(n)

    options = [[0, *more] for k in range(n // trends.LEAST_MONTHS or 1) for more in itertools.combinations(range(1, n), k)]
    assert value(trends.best_cuts(x, y)) == pytest.approx(min(map(value, options)))


def test_trend_rows_cover_each_region(spark, data_root):
    data_dir = str(data_root / "odd")
    months = defaultdict(list)
    for r in models.rental_trends(spark, data_dir).collect():
        if r.rental_price_index is not None and 0 < r.rental_price_index < math.inf:
            months[r.region].append(r.month)
    parts = defaultdict(list)
    for r in models.rent_trend_breaks(spark, data_dir).collect():
        parts[r.region].append(r)
    assert set(parts) == set(months)
    for region, rows in parts.items():
        rows.sort(key=lambda r: r.first_month)
        assert [r.months for r in rows] == [sum(r.first_month <= m <= r.last_month for m in months[region]) for r in rows]
        assert sum(r.months for r in rows) == len(months[region])


def test_price_rate_response(spark, data_root):
    data_dir = str(data_root / "odd")
    number = lambda d: d.year * 12 + d.month
    index = defaultdict(dict)
    for r in models.mix_adjusted_prices(spark, data_dir).collect():
        index[r.region][number(r.month)] = r.price_index
    rates = defaultdict(list)
    for r in models.one_year_special_rates(spark, data_dir).collect():
        if r.one_year_special_rate is not None:
            rates[number(r.rate_date)].append(r.one_year_special_rate)
    rates = {m: np.mean(v) for m, v in rates.items()}
    got = models.price_rate_response(spark, data_dir).collect()
    assert len(got) == 13 * len(index)
    for r in got:
        prices = index[r.region]
        points = [(rates[m - r.lag] - rates[m - r.lag - 1], 100 * (p / prices[m - 1] - 1)) for m, p in prices.items()
                  if p is not None and prices.get(m - 1) is not None and m - r.lag in rates and m - r.lag - 1 in rates]
        assert r.points == len(points)
        if len(points) > 2:
            x, y = np.array(points).T
            assert r.slope == pytest.approx(np.polyfit(x, y, 1)[0]) and r.correlation == pytest.approx(np.corrcoef(x, y)[0, 1])


def test_layout_findings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    wb = workbooks.Workbooks.from_dir(spark, data_dir)
    names = defaultdict(Counter)
    for r in workbooks.normalize_headers(spark, data_dir).collect():
        names[r.path][r.name] += 1
    for r in workbooks.label_codes(spark, data_dir).collect():
        names[r.path][r.term] += 1
    months = {(r.path, str(r.period)) for r in wb.rental_rows.select("path", "period").distinct().collect()}
    want = set()
    for r in wb.sheets.select("path", "family").collect():
        expected = sheets.EXPECTED_COLUMNS[r.family]
        for name in {*expected, *names[r.path]}:
            n = names[r.path][name]
            if name in expected and n != 1:
                want.add((r.path, r.family, name, "repeated" if n else "missing", n))
            elif name not in expected and not (r.family == "rental" and (name and name[:4].isdigit() or (r.path, name) in months)):
                want.add((r.path, r.family, name, "unexpected", n))
    assert {tuple(r) for r in workbooks.layout_findings(spark, data_dir).collect()} == want


def _watch(spark, tmp_path, requests, landed):
    """Write one file per row of the two streams."""
    for name, rows, schema in (("requests", requests, alerts.REQUESTS), ("landed", landed, alerts.LANDINGS)):
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")


def test_release_alerts_are_decided_once_and_survive_restarts(spark, tmp_path):
    day = lambda d, h=0: dt.datetime(2024, 6, d, h)
    folder = "/data/landing/p1/drop-0001-20240601"
    consents = lambda month: f"{folder}/stats/building-consents-issued-{month}-2024.xlsx"
    # Invented requests and files: served before, served late, never served, served by a renamed copy.
    requests = [(1, folder, "building_consents", day(1).date(), day(1)), (2, folder + "/", "mortgage_special_rates", day(1).date(), day(2)),
                (3, folder, "hud_rental_index", day(1).date(), day(3))]
    landed = [(consents("april"), day(1, 6)), (consents("february"), day(1, 9)), (f"{folder}/rates/old-hb21 (1).xlsx", day(3, 1)), (f"{folder}/x/hb20-monthly.xlsx", day(3, 2))]
    streams = (f"{tmp_path}/requests", None), (f"{tmp_path}/landed", None)
    _watch(spark, tmp_path, requests[:2], landed[:2])
    alerts.ReleaseWatch(spark, f"{tmp_path}/state").read_streams(*streams)
    assert alerts.ReleaseWatch(spark, f"{tmp_path}/state").decide().count() == 0  # files are only known up to the first day
    _watch(spark, tmp_path, requests[2:], landed[2:])
    watch = alerts.ReleaseWatch(spark, f"{tmp_path}/state")  # as after a restart
    watch.read_streams(*streams)
    assert [r.request_id for r in watch.decide().collect()] == [1]
    watch.decide(dt.datetime(2100, 1, 1))
    got = {r.request_id: (r.landed_at, r.overdue) for r in watch.decide(dt.datetime(2100, 1, 1)).collect()}
    assert got == {1: (day(1, 6), False), 2: (None, True), 3: (None, True)} and watch.alerts().count() == 3


def test_release_alerts_match_plain_python(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    files = spark.read.parquet(f"{data_dir}/landed_files.parquet").select("path", "modification_time").collect()
    names = defaultdict(set)
    for r in workbooks.release_candidates(spark, data_dir).collect():
        names[r.request_id].add(r.file_name)
    stems = {"mortgage_special_rates": "hb21", "mortgage_standard_rates": "hb20", "mortgage_weighted_avg": "hb30"}
    want = {}
    for r in spark.read.parquet(f"{data_dir}/ingest_requests.parquet").collect():
        due = r.requested_at + dt.timedelta(hours=24)
        serves = lambda p: p.startswith(r.landing_dir.rstrip("/") + "/") and (
            p.rsplit("/", 1)[-1] in names[r.request_id] or (r.source in stems and stems[r.source] in p.rsplit("/", 1)[-1] and p.endswith(".xlsx")))
        times = [f.modification_time for f in files if f.modification_time <= due and serves(f.path)]
        want[r.request_id] = (due, min(times, default=None), not times)
    assert {r.request_id: (r.due_at, r.landed_at, r.overdue) for r in alerts.release_alerts(spark, data_dir).collect()} == want
