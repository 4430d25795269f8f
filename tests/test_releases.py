"""Release choice and rate-file resolution against a brute-force search; the refresh's load rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentwise.operators import sheets as H
from rentwise.plans import pipeline, workbooks
from rentwise.sources import releases as R

FULL = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
        "november", "december"]
SHORT = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sept", "Oct", "Nov", "Dec"]


def months_back(d: dt.date, lag: int) -> dt.date:
    n = d.year * 12 + d.month - 1 - lag
    return dt.date(n // 12, n % 12 + 1, 1)


def file_name(source: str, m: dt.date) -> str:
    if source == "building_consents":
        return f"building-consents-issued-{FULL[m.month - 1]}-{m.year}.xlsx"
    return f"HUD-RPI-Data-for-{SHORT[m.month - 1]}-{m.year}.xlsx"


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def inputs(request, spark, data_root):
    d = str(data_root / request.param)
    requests = spark.read.parquet(f"{d}/ingest_requests.parquet")
    files = spark.read.parquet(f"{d}/landed_files.parquet").select("path")
    return d, requests, files, requests.collect(), [r.path for r in files.collect()]


def test_release_candidates_names(spark):
    # Made-up request for the test.
    req = spark.createDataFrame([(1, "/l/d", "hud_rental_index", dt.date(2025, 11, 20))],
                                "request_id long, landing_dir string, source string, as_of date")
    rows = {r.lag: r for r in R.release_candidates(req).collect()}
    assert sorted(rows) == list(range(2, 10))
    assert rows[2].file_name == "HUD-RPI-Data-for-Sept-2025.xlsx" and rows[2].release_label == "September 2025"
    assert rows[9].release_month == dt.date(2025, 2, 1)


def test_latest_release_matches_brute_force(inputs):
    _, requests, files, req_rows, paths = inputs
    got = {r.request_id: (r.lag, r.path, r.found) for r in R.latest_release(requests, files).collect()}
    want = {}
    for r in req_rows:
        if r.source not in R.STATS_SOURCES:
            continue
        best = None
        for lag in range(2, 10):
            name = file_name(r.source, months_back(r.as_of, lag))
            hits = sorted(p for p in paths if p.startswith(r.landing_dir + "/") and p.rsplit("/", 1)[-1] == name)
            if hits:
                best = (lag, hits[0], True)
                break
        want[r.request_id] = best or (None, None, False)
    assert got == want


def test_resolve_rate_files_matches_brute_force(inputs):
    _, requests, files, req_rows, paths = inputs
    got = {r.request_id: (r.path, r.exact) for r in R.resolve_rate_files(requests, files).collect()}
    want = {}
    for r in req_rows:
        if r.source not in R.RATE_FILES:
            continue
        exact_name = R.RATE_FILES[r.source]
        stem = exact_name.replace(".xlsx", "").replace("-monthly", "")
        under = sorted(p for p in paths if p.startswith(r.landing_dir + "/"))
        exact = [p for p in under if p.rsplit("/", 1)[-1] == exact_name]
        fuzzy = [p for p in under if stem in p.rsplit("/", 1)[-1] and p.endswith(".xlsx")]
        want[r.request_id] = (exact[0], True) if exact else ((fuzzy[0], False) if fuzzy else (None, None))
    assert got == want


def test_load_raw_tables_carries_stale_tables_and_reruns_the_same(spark, inputs):
    d, *_ = inputs
    first = sorted(tuple(r) for r in pipeline.load_raw_tables(spark, d).collect())
    second = sorted(tuple(r) for r in pipeline.load_raw_tables(spark, d).collect())
    assert first == second
    assert all((row_count is None) == (not loaded) for _, _, loaded, row_count in first)
    status = {(r.request_id): r.status for r in pipeline.ingest_stats_releases(spark, d).collect()}
    requests = spark.read.parquet(f"{d}/ingest_requests.parquet").collect()
    latest = {}
    for r in requests:
        key = (r.landing_dir, r.source)
        if key not in latest or (r.requested_at, r.request_id) > (latest[key].requested_at, latest[key].request_id):
            latest[key] = r
    loaded = {(dir_, t): ld for dir_, t, ld, _ in first}
    for (dir_, source), r in latest.items():
        table = {"building_consents": "BUILDING_CONSENTS", "hud_rental_index": "HUD_RENTAL_INDEX"}.get(source)
        if table:
            assert loaded[(dir_, table)] == (status[r.request_id] == "loaded")


def test_monthly_refresh_uses_each_drops_standing_tables(spark, inputs):
    d, *_ = inputs
    marts = pipeline.monthly_refresh(spark, d)
    status = {(r.landing_dir, r.table_name): r.loaded for r in pipeline.load_raw_tables(spark, d).collect()}
    per_dir = {r.landing_dir for r in marts.select("landing_dir").distinct().collect()}
    drops = sorted({k[0] for k in status}, key=lambda x: (workbooks_day(x), x))
    rental_seen = False
    for drop in drops:
        rental_seen = rental_seen or status[(drop, "HUD_RENTAL_INDEX")]
        assert (drop in per_dir) <= rental_seen


def workbooks_day(landing_dir: str) -> str:
    return landing_dir.rsplit("-", 1)[-1]


def test_snapshots_store_exact_bytes(spark, inputs):
    import hashlib
    d, *_ = inputs
    snaps = pipeline.snapshot_landing(spark, d).collect()
    content = {r.path: bytes(r.content) for r in spark.read.parquet(f"{d}/landed_files.parquet").collect()}
    assert snaps
    for s in snaps:
        assert s.content_sha256 == hashlib.sha256(content[s.path]).hexdigest()
        assert s.length == len(content[s.path])
    keys = [(s.landing_dir, s.source, s.ingest_date) for s in snaps]
    assert len(keys) == len(set(keys))
    assert workbooks.release_candidates(spark, d).count() > 0


def test_running_again_stores_a_snapshot_only_for_changed_files(spark):
    from pyspark.sql import functions as F
    folder = "/data/landing/again/drop-0001-20240601"
    day, time = dt.date(2024, 6, 1), dt.datetime(2024, 6, 1)
    request = lambda i, source: (i, folder, source, day, dt.datetime(2024, 6, 1, i))
    requests = spark.createDataFrame([request(1, "mortgage_special_rates"), request(2, "mortgage_standard_rates")],
                                     "request_id long, landing_dir string, source string, as_of date, requested_at timestamp")
    landed = spark.createDataFrame([(f"{folder}/rates/hb21-monthly.xlsx", time, 3, b"one"), (f"{folder}/rates/hb20-monthly.xlsx", time, 3, b"two")],
                                   "path string, modification_time timestamp, length long, content binary")
    on_disk = lambda: sorted((r.source, bytes(r.content)) for r in spark.read.schema(pipeline.SNAPSHOTS).parquet(
        pipeline.job_folder(spark, "source_snapshots")).where(F.col("landing_dir") == folder).collect())
    first = [("mortgage_special_rates", b"one"), ("mortgage_standard_rates", b"two")]
    pipeline.write_snapshots(requests, landed)
    assert on_disk() == first
    rerun = spark.createDataFrame([request(3, "mortgage_special_rates")], requests.schema)
    assert [r.request_id for r in pipeline.write_snapshots(requests.unionByName(rerun), landed).where("source = 'mortgage_special_rates'").collect()] == [3]
    assert on_disk() == first
    changed = landed.withColumn("content", F.when(F.col("path").contains("hb20"), F.lit(bytearray(b"newer"))).otherwise(F.col("content"))).withColumn("length", F.length("content").cast("long"))
    now = {r.source: r.length for r in pipeline.write_snapshots(requests, changed).collect()}
    assert now == {"mortgage_special_rates": 3, "mortgage_standard_rates": 5}
    assert on_disk() == [*first, ("mortgage_standard_rates", b"newer")] or on_disk() == [first[0], ("mortgage_standard_rates", b"newer"), first[1]]


def test_models_from_loaded_tables_and_changes_between_drops(spark, inputs):
    d, *_ = inputs
    order: dict[str, list[str]] = {}
    for r in spark.read.parquet(f"{d}/ingest_requests.parquet").select("landing_dir").distinct().collect():
        order.setdefault(r.landing_dir.rsplit("/", 1)[0], []).append(r.landing_dir)
    marts: dict[str, Counter] = {}
    for r in pipeline.monthly_refresh(spark, d).collect():
        marts.setdefault(r.landing_dir, Counter())[tuple(r)[1:]] += 1
    loaded: dict[str, Counter] = {}
    for r in pipeline.build_loaded_models(spark, d).collect():
        loaded.setdefault(r.landing_area, Counter())[tuple(r)[1:]] += 1
    changes = {}
    for area, drops in order.items():
        drops.sort(key=lambda x: (workbooks_day(x), x))
        assert loaded.get(area.rsplit("/", 1)[-1], Counter()) == marts.get(drops[-1], Counter())
        before: Counter = Counter()
        for drop in drops:
            after = marts.get(drop, Counter())
            for key in {row[:2] for row in (before - after) + (after - before)}:
                n, m = (sum(c for row, c in mart.items() if row[:2] == key) for mart in (before, after))
                changes[drop, *key] = ("added" if not n else "removed" if not m else "changed", n, m)
            before = after
    assert changes == {tuple(r)[:3]: tuple(r)[3:] for r in pipeline.mart_changes(spark, d).collect()}


def _newest(rows, key, order, value):
    """Per key, the mean value of the file that is last by ``order``, with the number of files that have the key."""
    files: dict[tuple, dict[tuple, list[float]]] = {}
    for r in rows:
        files.setdefault(key(r), {}).setdefault((*order(r), r.path), []).append(value(r))
    return {k: (max(f), len(f), pytest.approx(sum(f[max(f)]) / len(f[max(f)]))) for k, f in files.items()}


def test_release_histories_take_the_newest_file(spark, inputs):
    d, _, _, _, _ = inputs
    wb = workbooks.Workbooks.from_dir(spark, d)
    landed = {r.path: r.modification_time for r in spark.read.parquet(f"{d}/landed_files.parquet").select("path", "modification_time").collect()}
    release = {f"HUD-RPI-Data-for-{m}-{y}.xlsx": dt.date(y, i + 1, 1) for y in range(1990, 2040) for i, m in enumerate(SHORT)}
    month = lambda r: release.get(r.path.rsplit("/", 1)[-1])
    rental = [r for r in H.prepare_rental(wb.rental_rows).collect() if month(r)]
    want = _newest(rental, lambda r: (r.region.strip().upper(), r.period), lambda r: (month(r), landed[r.path]), lambda r: r.rental_price_index)
    got = {(r.region, r.period): ((r.release_month, landed[r.path], r.path), r.releases, r.rental_price_index)
           for r in workbooks.rental_release_history(spark, d).collect()}
    assert got == want

    day = lambda path: dt.datetime.strptime(path.split("/drop-")[1].split("/")[0].split("-")[1], "%Y%m%d").date()
    number = H.cell_number(F.col("rate_kind"), F.col("rate_text")).alias("rate")
    rates = wb.rate_rows.select("path", "series", "term", "date", number).where("rate is not null").collect()
    want = _newest(rates, lambda r: (r.series, r.term, r.date), lambda r: (day(r.path), landed[r.path]), lambda r: r.rate)
    got = {(r.series, r.term, r.date): ((r.drop_day, landed[r.path], r.path), r.files, r.rate_pct)
           for r in workbooks.rate_release_history(spark, d).collect()}
    assert got == want


def test_prepared_rates_are_those_of_each_folders_latest_request(spark, inputs):
    d, requests, files, req_rows, _ = inputs
    chosen = {r.request_id: r.path for r in R.resolve_rate_files(requests, files).collect()}
    latest = {}
    for r in sorted(req_rows, key=lambda r: (r.requested_at, r.request_id)):
        if r.source in R.RATE_FILES:
            latest[r.landing_dir, r.source] = chosen[r.request_id]
    per_path: dict[str, list[tuple]] = {}
    for r in workbooks.Workbooks.from_dir(spark, d).rate_rows.collect():
        per_path.setdefault(r.path, []).append((r.date, r.term, r.rate_text, r.series))
    want = Counter((folder, *row) for (folder, _), path in latest.items() for row in per_path.get(path, []))
    assert want == Counter(tuple(r) for r in workbooks.prepare_rates(spark, d).collect())
