"""Sheet shaping checked against a plain-Python, one-workbook-at-a-time version of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from conftest import rows_of
from rentwise.operators import sheets as H
from rentwise.plans.workbooks import Workbooks

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def py_date(kind, text):
    if kind == "date":
        return dt.date.fromisoformat(text[:10])
    if kind != "string":
        return None
    t = text.strip()
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return dt.date.fromisoformat(t)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date()
        if re.fullmatch(r"\d{4}-\d{2}", t):
            return dt.date(int(t[:4]), int(t[5:]), 1)
        m = re.fullmatch(r"([A-Z][a-z]{2}) (\d{4})", t)
        if m and m.group(1) in MONTHS:
            return dt.date(int(m.group(2)), MONTHS.index(m.group(1)) + 1, 1)
    except ValueError:
        return None
    return None


def py_number(kind, text):
    if kind == "number":
        return float(text)
    if kind == "string" and NUMBER.fullmatch(text.strip()):
        return float(text.strip())
    return None


def plain_python_clean(cells):
    """Clean every workbook in plain Python: consents cells, rental rows, rate rows."""
    by_path = defaultdict(list)
    for c in cells:
        by_path[c.path].append(c)
    consents, rental, rates, prepared = [], [], [], []
    for path, cs in by_path.items():
        name = path.rsplit("/", 1)[-1]
        sheet_names = {c.sheet: c.sheet_idx for c in cs}
        if name.startswith("building-consents-issued-"):
            family, sheet, header = "consents", "Table 1", 6
            if sheet not in sheet_names:
                continue
        elif name.startswith("HUD-RPI-Data-for-"):
            family, sheet, header = "rental", "HUD RPI", 9
            if sheet not in sheet_names:
                continue
        elif re.search("hb20|hb21|hb30", name):
            family = "rates"
            sheet = "Data" if "Data" in sheet_names else min(sheet_names, key=sheet_names.get)
            marks = [c.row_idx for c in cs if c.sheet == sheet and c.text is not None
                     and c.text.strip().lower() == "date"]
            header = min(marks) if marks else 4
        else:
            continue
        grid = {(c.row_idx, c.col_idx): (c.kind, c.text) for c in cs if c.sheet == sheet and c.row_idx is not None}
        heads = {col: v for (row, col), v in grid.items() if row == header}
        body = {k: v for k, v in grid.items() if k[0] > header}
        kept = sorted({col for _, col in body})
        if not kept:
            continue
        key = kept[0]
        rows = sorted({row for row, _ in body})
        if family == "consents":
            names = {}
            for col in kept:
                kind, text = heads.get(col, (None, None))
                text = text[:10] if kind == "date" else text
                names[col] = "period" if col == key else (None if text is None else "_".join(text.strip().lower().split()))
            # The first kept column carrying each name is the one a name refers to.
            kept_rows = [row for row in rows if (row, key) in body and not body[(row, key)][1].startswith("(")]
            first_col = {}
            for col in kept:
                first_col.setdefault(names[col], col)
            for row in kept_rows:
                for col in kept:
                    if (row, col) in body:
                        consents.append((path, row, col, names[col]) + body[(row, col)])
                kkind, ktext = body[(row, key)]
                if kkind == "number" or NUMBER.fullmatch(ktext.strip()) or "Month" in ktext or "ended" in ktext:
                    layout = [body.get((row, first_col[src]), (None, None))[1] if src in first_col else None
                              for _, src in H.CONSENTS_LAYOUT]
                    prepared.append((path, row, *layout))
        elif family == "rental":
            annual = [col for col in kept if heads.get(col, (None, None))[1] is not None
                      and heads[col][1].strip() == "Annual Change"]
            annual_col = annual[0] if annual else None
            months = {}
            for col in kept:
                if col in (key, annual_col) or col not in heads:
                    continue
                d = py_date(*heads[col])
                if d is not None:
                    months[col] = d
            for row in rows:
                if (row, key) not in body or body[(row, key)][1].startswith("NaN"):
                    continue
                change = body.get((row, annual_col), (None, None))[1]
                for col, period in months.items():
                    if (row, col) in body:
                        rental.append((path, row, col, body[(row, key)][1], change, period) + body[(row, col)])
        else:
            defs = {(c.row_idx, c.col_idx): c.text for c in cs if c.sheet == "Series Definitions" and c.row_idx is not None}
            id_cols = sorted(col for (row, col), t in defs.items() if row == 0 and t == "Series Id")
            label_cols = sorted(col for (row, col), t in defs.items() if row == 0 and t == "Series")
            labels = {}
            if id_cols and label_cols:
                for row in sorted({r for r, _ in defs if r > 0}):
                    if (row, id_cols[0]) in defs and (row, label_cols[0]) in defs:
                        labels[defs[(row, id_cols[0])].strip()] = defs[(row, label_cols[0])].strip()
            series = next(s for stem, s in H.RATE_SERIES_BY_STEM if stem in name)
            for row in rows:
                if (row, key) not in body:
                    continue
                d = py_date(*body[(row, key)])
                if d is None:
                    continue
                for col in kept[1:]:
                    if (row, col) in body:
                        code = heads.get(col, (None, None))[1]
                        term = labels.get(code, code) if code is not None else None
                        rates.append((path, series, row, col, d, term) + body[(row, col)])
    return consents, rental, rates, prepared


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def shaped(request, spark, data_root):
    wb = Workbooks.from_dir(spark, str(data_root / request.param))
    return wb, plain_python_clean(wb.cells.collect())


def test_clean_consents_matches_plain_python(shaped):
    wb, (consents, _, _, _) = shaped
    assert consents
    assert rows_of(H.clean_consents(wb.body, wb.kept).collect()) == rows_of(consents)


def test_clean_rental_matches_plain_python(shaped):
    wb, (_, rental, _, _) = shaped
    assert rental
    assert rows_of(wb.rental_rows.collect()) == rows_of(rental)


def test_clean_rates_matches_plain_python(shaped):
    wb, (_, _, rates, _) = shaped
    assert rates
    assert rows_of(wb.rate_rows.collect()) == rows_of(rates)


def test_prepare_consents_matches_plain_python(shaped):
    wb, (_, _, _, prepared) = shaped
    assert rows_of(H.prepare_consents(wb.consents_cells, wb.kept).collect()) == rows_of(prepared)


def test_prepare_rental_keeps_only_numbers(shaped):
    wb, (_, rental, _, _) = shaped
    want = [(p, r, c, reg, ch, per, py_number(k, t)) for p, r, c, reg, ch, per, k, t in rental
            if py_number(k, t) is not None and py_number(k, t) == py_number(k, t)]
    assert rows_of(H.prepare_rental(wb.rental_rows).collect()) == rows_of(want)


def test_preview_rows_are_the_first_three_kept_rows(shaped):
    wb, (consents, _, _, _) = shaped
    firsts = defaultdict(set)
    for path, row, *_ in consents:
        firsts[path].add(row)
    want = {(p, sorted(rows)[i]) for p, rows in firsts.items() for i in range(min(3, len(rows)))}
    got = H.preview_rows(wb.consents_cells).collect()
    assert {(r.path, r.row_idx) for r in got} == want
    for path, rows in firsts.items():
        ranked = sorted((r.rank, r.row_idx) for r in got if r.path == path)
        assert ranked == [(i + 1, row) for i, row in enumerate(sorted(rows)[:3])]


def test_shared_header_takes_the_first_column_even_when_empty(spark):
    # Made-up sheet: two columns both named "houses" after cleaning; row 10 has a value only in the second.
    kept = spark.createDataFrame(
        [("/w.xlsx", "consents", 0, "Period", "string", 0, True),
         ("/w.xlsx", "consents", 1, "Houses", "string", 1, False),
         ("/w.xlsx", "consents", 2, " houses", "string", 2, False)],
        "path string, family string, col_idx int, header string, header_kind string, position int, is_key boolean")
    cells = spark.createDataFrame(
        [("/w.xlsx", 10, 0, "period", "number", "2001", "number", "2001"),
         ("/w.xlsx", 10, 2, "houses", "number", "5", "number", "2001"),
         ("/w.xlsx", 11, 0, "period", "string", "Year ended June", "string", "Year ended June"),
         ("/w.xlsx", 11, 1, "houses", "number", "7", "string", "Year ended June"),
         ("/w.xlsx", 12, 0, "period", "string", "Source: x", "string", "Source: x")],
        "path string, row_idx int, col_idx int, column_name string, kind string, text string, "
        "key_kind string, key_text string")
    got = {r.row_idx: (r.period, r.houses) for r in H.prepare_consents(cells, kept).collect()}
    assert got == {10: ("2001", None), 11: ("Year ended June", "7")}


def test_consent_revisions_follow_release_order(spark, data_root):
    from rentwise.plans import workbooks as W
    data_dir = str(data_root / "sf0.1")
    history = {r.consent_year: r for r in W.consent_release_history(spark, data_dir).collect()}
    rows = W.consent_revisions(spark, data_dir).collect()
    by_year = defaultdict(list)
    for r in rows:
        by_year[r.consent_year].append(r)
    assert set(by_year) == set(history)
    landed = {r.path: r.modification_time for r in
              spark.read.parquet(f"{data_dir}/landed_files.parquet").select("path", "modification_time").collect()}
    for year, items in by_year.items():
        items.sort(key=lambda r: (r.release_month, landed[r.path], r.path))
        assert len({r.release_month for r in items}) == len(items) <= history[year].releases
        assert items[-1].path == history[year].path and items[-1].all_dwellings == history[year].all_dwellings
        assert items[0].previous_all_dwellings is None
        for before, after in zip(items, items[1:]):
            assert after.previous_all_dwellings == before.all_dwellings
            if after.all_dwellings is not None and before.all_dwellings is not None:
                assert after.revision == after.all_dwellings - before.all_dwellings


def plain_python_layout(cells):
    """Sheet choice, header rows, kept columns, cleaned names and code labels, one workbook at a time."""
    by_path = defaultdict(list)
    for c in cells:
        by_path[c.path].append(c)
    choose, detect, kept_rows, names, labels = [], [], [], [], []
    for path, cs in by_path.items():
        name = path.rsplit("/", 1)[-1]
        sheets = {c.sheet: c.sheet_idx for c in cs}
        chosen = "Data" if "Data" in sheets else min(sheets, key=sheets.get)
        choose.append((path, chosen, sheets[chosen], "Series Definitions" in sheets))
        if name.startswith("building-consents-issued-"):
            family, sheet, header = "consents", "Table 1", 6
        elif name.startswith("HUD-RPI-Data-for-"):
            family, sheet, header = "rental", "HUD RPI", 9
        elif re.search("hb20|hb21|hb30", name):
            family, sheet = "rates", chosen
            marks = [c.row_idx for c in cs if c.sheet == sheet and c.text is not None
                     and c.text.strip().lower() == "date"]
            header = min(marks) if marks else 4
            detect.append((path, sheet, header, bool(marks)))
        else:
            continue
        if sheet not in sheets:
            continue
        grid = {(c.row_idx, c.col_idx): (c.kind, c.text) for c in cs if c.sheet == sheet and c.row_idx is not None}
        heads = {col: v for (row, col), v in grid.items() if row == header}
        kept = sorted({col for (row, col) in grid if row > header})
        defs = {(c.row_idx, c.col_idx): c.text for c in cs if c.sheet == "Series Definitions" and c.row_idx is not None}
        id_cols = sorted(col for (row, col), t in defs.items() if row == 0 and t == "Series Id")
        label_cols = sorted(col for (row, col), t in defs.items() if row == 0 and t == "Series")
        code_map = {}
        if id_cols and label_cols:
            for row in sorted({r for r, _ in defs if r > 0}):
                if (row, id_cols[0]) in defs and (row, label_cols[0]) in defs:
                    code_map[defs[(row, id_cols[0])].strip()] = defs[(row, label_cols[0])].strip()
        for position, col in enumerate(kept):
            kind, text = heads.get(col, (None, None))
            kept_rows.append((path, family, col, text, position, position == 0))
            shown = text[:10] if kind == "date" else text
            if family == "consents":
                names.append((path, family, col, text, "period" if position == 0 else
                              (None if shown is None else "_".join(shown.strip().lower().split()))))
            elif family == "rental":
                names.append((path, family, col, text, "region" if position == 0 else
                              (None if shown is None else shown.strip())))
            elif position > 0:
                mapped = text is not None and text in code_map
                labels.append((path, col, text, code_map[text] if mapped else text, mapped))
    return choose, detect, kept_rows, names, labels


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def layout(request, spark, data_root):
    wb = Workbooks.from_dir(spark, str(data_root / request.param))
    return wb, plain_python_layout(wb.cells.collect())


def test_sheet_layout_matches_plain_python(layout):
    wb, (choose, detect, kept_rows, names, labels) = layout
    assert rows_of(H.choose_sheet(wb.cells).collect()) == rows_of(choose)
    assert rows_of(H.detect_header(wb.cells).collect()) == rows_of(detect)
    kept = wb.kept.select("path", "family", "col_idx", "header", "position", "is_key")
    assert rows_of(kept.collect()) == rows_of(kept_rows)
    assert rows_of(H.normalize_headers(wb.kept).collect()) == rows_of(names)
    assert rows_of(H.label_codes(wb.cells, wb.kept).collect()) == rows_of(labels)


def test_cell_parsers_match_plain_python(layout):
    wb, _ = layout
    cells = [c for c in wb.cells.collect() if c.row_idx is not None]
    dates = [(c.path, c.sheet, c.row_idx, c.col_idx, py_date(c.kind, c.text)) for c in cells]
    numbers = [(c.path, c.sheet, c.row_idx, c.col_idx, py_number(c.kind, c.text)) for c in cells]
    assert rows_of(H.parse_dates_or_drop(wb.cells).collect()) == rows_of([d for d in dates if d[-1] is not None])
    assert rows_of(H.parse_numbers_or_drop(wb.cells).collect()) == rows_of(
        [n for n in numbers if n[-1] is not None and n[-1] == n[-1]])
