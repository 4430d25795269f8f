"""What requests ingest and drops load, checked against plain Python that goes through folders and workbooks one by one."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from conftest import rows_of
from rentwise.plans import pipeline
from rentwise.plans.workbooks import Workbooks
from rentwise.session import read_published
from rentwise.sources import releases as R
from rentwise.sources import tables as T
from test_sheets import plain_python_clean, py_number

SHEETS = {"building_consents": "Table 1", "hud_rental_index": "HUD RPI"}


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def landing(request, spark, data_root):
    """The folder, its requests with the file chosen for each, the sheets of each readable file and its raw rows."""
    folder = str(data_root / request.param)
    requests, files = T.read_table(spark, folder, "ingest_requests"), T.read_table(spark, folder, "landed_files").select("path")
    chosen = {r.request_id: (r.path, r.exact) for r in R.resolve_rate_files(requests, files).collect()}
    chosen |= {r.request_id: (r.path, None) for r in R.latest_release(requests, files).collect()}
    cells = Workbooks.from_dir(spark, folder).cells.collect()
    sheets = defaultdict(set)
    for c in cells:
        sheets[c.path].add(c.sheet)
    _, rental, rates, prepared = plain_python_clean(cells)
    rows = defaultdict(list)
    for path, _, *layout in prepared:
        rows[path].append(tuple(layout))
    for path, _, _, region, change, period, kind, text in rental:
        value = py_number(kind, text)
        if value is not None and value == value:
            rows[path].append((region, change, period, value))
    for path, series, _, _, date, term, _, text in rates:
        rows[path].append((date, term, text, series))
    return folder, requests.collect(), chosen, sheets, rows


def test_rate_requests_report_their_workbook(spark, landing):
    folder, requests, chosen, sheets, rows = landing
    want = []
    for r in requests:
        if r.source not in R.RATE_FILES:
            continue
        path, exact = chosen[r.request_id]
        status = "missing" if path is None else "loaded" if path in sheets else "unreadable"
        dates = [row[0] for row in rows[path]] if status == "loaded" else []
        want.append((r.request_id, r.source, path, exact, status, len(dates) if status == "loaded" else None, min(dates, default=None), max(dates, default=None)))
    assert want
    assert rows_of(pipeline.ingest_rate_workbooks(spark, folder).collect()) == rows_of(want)


def test_each_area_keeps_the_tables_of_its_last_loads(spark, landing):
    folder, requests, chosen, sheets, rows = landing
    latest = {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        latest[r.landing_dir, r.source] = chosen[r.request_id][0]
    status, standing = [], {}
    for drop in sorted({r.landing_dir for r in requests}, key=lambda d: (d.rsplit("-", 1)[-1], d)):
        for table, sources in (("BUILDING_CONSENTS", ["building_consents"]), ("HUD_RENTAL_INDEX", ["hud_rental_index"]), ("MORTGAGE_RATES", list(R.RATE_FILES))):
            paths = [latest.get((drop, s)) for s in sources if latest.get((drop, s)) in sheets]
            paths = [p for p in paths if sources[0] not in SHEETS or SHEETS[sources[0]] in sheets[p]]
            loaded = [row for p in paths for row in rows[p]]
            status.append((drop, table, bool(paths), len(loaded) if paths else None))
            if paths:
                standing[table, drop.rsplit("/", 1)[0]] = loaded
    assert rows_of(pipeline.load_raw_tables(spark, folder).collect()) == rows_of(status)
    columns = {"BUILDING_CONSENTS": T.RAW_CONSENTS_COLUMNS, "HUD_RENTAL_INDEX": T.RAW_RENTAL_COLUMNS, "MORTGAGE_RATES": T.RAW_RATES_COLUMNS}
    for table, layout in columns.items():
        stored = read_published(spark, f"raw_{table}", ", ".join(f"`{c}` {t}" for c, t in [*layout, ("area", "string")]))
        got = Counter((r.area, *tuple(r[c] for c, _ in layout)) for r in stored.collect())
        assert got == Counter((area, *row) for (name, area), loaded in standing.items() if name == table for row in loaded)
