"""Incremental jobs: batch merges of listing state and restartable streams equal the one-shot result."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq

from conftest import SQL_DIR, duck, rows_of
from rentwise.operators import listings as L
from rentwise.operators import sheets as H
from rentwise.operators.staging import stg_listings
from rentwise.plans.listing_state import ListingHistory, ListingState
from rentwise.plans.workbooks import Workbooks
from rentwise.streaming.landing import run_landing_stream
from rentwise.streaming.listings import WeeklyListings, run_weekly_stream


def test_listing_state_merges_batches_in_any_order(spark, data_root):
    snaps = spark.read.parquet(str(data_root / "odd" / "listing_snapshots.parquet"))
    one_shot = rows_of(L.listing_state(snaps).collect())
    years = sorted({r[0] for r in snaps.selectExpr("year(fetched_at)").distinct().collect()})
    state = ListingState.create(spark)
    # Newest batches first, so late rows arrive after newer ones; then re-apply a batch.
    for y in reversed(years):
        state.merge(snaps.where(f"year(fetched_at) = {y}"))
    state.merge(snaps.where(f"year(fetched_at) = {years[len(years) // 2]}"))
    assert rows_of(state.current().collect()) == one_shot
    history = ListingHistory.create(spark)
    for y in years[1::2] + years[::2] + years[:1]:
        history.merge(snaps.where(f"year(fetched_at) = {y}"))
    assert rows_of(history.current().collect()) == rows_of(L.listing_periods(stg_listings(snaps)).collect())


def _split(table_path: str, parts: int) -> str:
    """Copy a table into ``parts`` parquet files in a new folder, rows in stored order."""
    folder = tempfile.mkdtemp(prefix="rentwise-stream-src-")
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


def test_weekly_stream_survives_restart(spark, data_root):
    data_dir = data_root / "odd"
    source = _split(str(data_dir / "listing_snapshots.parquet"), 6)
    schema = spark.read.parquet(str(data_dir / "listing_snapshots.parquet")).schema
    state_dir = tempfile.mkdtemp(prefix="rentwise-stream-state-")
    # First run sees only part of the feed.
    partial = tempfile.mkdtemp(prefix="rentwise-stream-partial-")
    for i in range(3):
        pq.write_table(pq.read_table(f"{source}/part-{i:03d}.parquet"), f"{partial}/part-{i:03d}.parquet")
    run_weekly_stream(spark, partial, state_dir, schema, max_files=1)
    # Restart on the same checkpoint after the rest of the feed has landed.
    for i in range(3, 6):
        pq.write_table(pq.read_table(f"{source}/part-{i:03d}.parquet"), f"{partial}/part-{i:03d}.parquet")
    got = run_weekly_stream(spark, partial, state_dir, schema, max_files=2)
    want = duck(data_dir).execute((SQL_DIR / "listings_stream_weekly.sql").read_text()).fetchall()
    assert rows_of(got.collect()) == rows_of(want)


def test_weekly_stream_stores_only_what_counts(spark):
    columns = ["listing_id", "fetched_at", "region", "asking_price", "district", "suburb", "title"]
    one = "1, timestamp'2024-01-03 10:00:00', 'North', "
    # Made-up listings: one row twice, and rows that differ only in a column that no result shows.
    rows = spark.sql(f"""select * from values ({one}100.0D, null, 'Bay', 'A'), ({one}100.0D, null, 'Bay', 'A'), ({one}100.0D, 'Bay', null, 'A'),
                         ({one}100.0D, null, 'Bay', 'B'), ({one}500.0D, null, 'Bay', 'A')""").toDF(*columns)
    state = WeeklyListings(spark, tempfile.mkdtemp(prefix="rentwise-stored-weekly-"))
    state.apply(rows, 0)
    state.apply(rows.limit(2), 1)
    assert [(r.listings, r.new_listings, r.avg_asking_price) for r in state.result().collect()] == [(1, 1, 200.0)]
    stored = spark.read.parquet(f"{state.folder}/rows")
    assert not {"title", "district", "suburb"} & set(stored.columns)


def test_landing_stream_cleans_each_file_once(spark, data_root):
    data_dir = data_root / "sf0.01"
    source = _split(str(data_dir / "landed_files.parquet"), 3)
    schema = spark.read.parquet(str(data_dir / "landed_files.parquet")).schema
    state_dir = tempfile.mkdtemp(prefix="rentwise-landing-state-")
    run_landing_stream(spark, source, state_dir, schema, max_files=1)
    state = run_landing_stream(spark, source, state_dir, schema, max_files=1)
    got = {r.path: (r.family, r.status, r.row_count) for r in state.status().collect()}

    wb = Workbooks.from_dir(spark, str(data_dir))
    profile = {r.path: r.row_count for r in H.ingest_profile(wb.sheets, wb.kept, wb.consents_cells,
                                                             wb.rental_rows, wb.rate_rows).collect()}
    bad = {r.path for r in wb.unreadable.collect()}
    paths = [r.path for r in wb.landed.select("path").collect()]
    assert sorted(got) == sorted(paths)
    for p in paths:
        family, status, count = got[p]
        if family is None:
            assert status == "ignored"
        elif p in bad:
            assert status == "unreadable"
        elif p in profile:
            assert (status, count) == ("cleaned", profile[p])
        else:
            assert status == "no_sheet"
    stored = state.read("rental").count()
    assert stored == wb.rental_rows.count()


def test_replayed_batches_change_nothing(spark, data_root):
    from rentwise.streaming.landing import LandingIngest
    from rentwise.streaming.listings import WeeklyListings

    data_dir = data_root / "odd"
    snaps = spark.read.parquet(str(data_dir / "listing_snapshots.parquet"))
    weekly = WeeklyListings(spark, tempfile.mkdtemp(prefix="rentwise-replay-weekly-"))
    older, newer = snaps.where("year(fetched_at) < 2020"), snaps.where("year(fetched_at) >= 2020")
    weekly.apply(newer, 0)
    weekly.apply(older, 1)
    weekly.apply(older, 1)
    want = duck(data_dir).execute((SQL_DIR / "listings_stream_weekly.sql").read_text()).fetchall()
    assert rows_of(weekly.result().collect()) == rows_of(want)

    landed = spark.read.parquet(str(data_root / "sf0.01" / "landed_files.parquet"))
    ingest = LandingIngest(spark, tempfile.mkdtemp(prefix="rentwise-replay-landing-"))
    ingest.apply(landed, 0)
    once = rows_of(ingest.status().collect())
    ingest.apply(landed, 0)
    assert rows_of(ingest.status().collect()) == once
    assert ingest.read("rental").count() == Workbooks.from_dir(spark, str(data_root / "sf0.01")).rental_rows.count()


def test_listing_state_stream_resumes_after_restart(spark, data_root):
    from rentwise.plans.listing_state import run_state_stream

    data_dir = data_root / "odd"
    source = _split(str(data_dir / "listing_snapshots.parquet"), 4)
    schema = spark.read.parquet(str(data_dir / "listing_snapshots.parquet")).schema
    feed = tempfile.mkdtemp(prefix="rentwise-state-feed-")
    state = ListingState.create(spark)
    for i in range(2):
        pq.write_table(pq.read_table(f"{source}/part-{i:03d}.parquet"), f"{feed}/part-{i:03d}.parquet")
    run_state_stream(spark, feed, state, schema, max_files=1)
    for i in range(2, 4):
        pq.write_table(pq.read_table(f"{source}/part-{i:03d}.parquet"), f"{feed}/part-{i:03d}.parquet")
    got = run_state_stream(spark, feed, ListingState(spark, state.folder), schema, max_files=1)
    want = L.listing_state(spark.read.parquet(str(data_dir / "listing_snapshots.parquet")))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_streams_read_tables_stored_as_folders(spark, data_root):
    from rentwise.plans.listing_state import listing_current_state
    from rentwise.streaming.landing import landing_stream_ingest
    from rentwise.streaming.listings import listings_stream_weekly
    single = data_root / "sf0.001"
    parts = tempfile.mkdtemp(prefix="rentwise-folder-tables-")
    for name in ("listing_snapshots", "landed_files"):
        spark.read.parquet(str(single / f"{name}.parquet")).repartition(3).write.parquet(f"{parts}/{name}.parquet")
    for job in (listings_stream_weekly, listing_current_state, landing_stream_ingest):
        want = rows_of(job(spark, str(single)).collect())
        assert want and rows_of(job(spark, parts).collect()) == want
