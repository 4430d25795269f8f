"""Workbook decoding: hand-written XML cases and write-then-read round trips."""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile

import pytest

from rentwise.sources import xlsx
from rentwise.sources.workbooks import decode_workbooks, scan_workbooks, unreadable_files

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_workbook(sheets: list[tuple[str, str]], shared: list[str] | None = None, styles: str | None = None,
                   date1904: bool = False, reverse_targets: bool = False) -> bytes:
    """Zip a workbook from raw sheetData XML per sheet (names in workbook order)."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="r1" '
                                  f'Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        order = list(range(len(sheets)))
        files = {i: (len(sheets) - i if reverse_targets else i + 1) for i in order}
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        entries = "".join(f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, (name, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{files[i]}.xml"/>'
                       for i in order)
        rels += f'<Relationship Id="rS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        rels += f'<Relationship Id="rT" Type="{REL}/styles" Target="styles.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, (_, data) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{files[i]}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')
        sst = "".join(s if s.startswith("<si>") else f"<si><t>{s}</t></si>" for s in (shared or []))
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/styles.xml", styles or f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/>'
                                              f'<xf numFmtId="14"/></cellXfs></styleSheet>')
    return buf.getvalue()


def cells_of(content: bytes) -> list[tuple]:
    return list(xlsx.read_cells(content))


def test_cell_kinds_and_positions():
    shared = ["Date", "<si><r><t>Rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>", "  padded  ", ""]
    styles = (f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>'
              f'<numFmt numFmtId="165" formatCode="0.00&quot;d&quot;"/></numFmts>'
              f'<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
              f'</styleSheet>')
    data = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
            '<c r="D1" t="s"><v>3</v></c></row>'
            '<row r="3"><c r="A3" s="1"><v>45292</v></c><c r="B3"><v>7.1</v></c><c r="C3"><v>2019.0</v></c>'
            '<c r="D3" t="inlineStr"><is><t>inline</t></is></c><c r="AA3" t="b"><v>1</v></c></row>'
            '<row r="4"><c r="A4" s="2"><v>45292.5</v></c><c r="B4"><f>SUM(B3:C3)</f><v>2026.1</v></c>'
            '<c r="C4" t="e"><v>#N/A</v></c><c r="D4" t="str"><f>"a"&amp;"b"</f><v>ab</v></c>'
            '<c r="E4" s="3"><v>3</v></c><c r="F4"/></row>')
    got = cells_of(build_workbook([("Data", data)], shared, styles))
    assert got == [
        ("Data", 0, 0, 0, "string", "Date"), ("Data", 0, 0, 1, "string", "Rich text"),
        ("Data", 0, 0, 2, "string", "  padded  "),
        ("Data", 0, 2, 0, "date", "2024-01-01"), ("Data", 0, 2, 1, "number", "7.1"),
        ("Data", 0, 2, 2, "number", "2019"), ("Data", 0, 2, 3, "string", "inline"),
        ("Data", 0, 2, 26, "bool", "true"),
        ("Data", 0, 3, 0, "date", "2024-01-01 12:00:00"), ("Data", 0, 3, 1, "number", "2026.1"),
        ("Data", 0, 3, 2, "error", "#N/A"), ("Data", 0, 3, 3, "string", "ab"), ("Data", 0, 3, 4, "number", "3"),
    ]


def test_date_systems():
    row = '<row r="1"><c r="A1" s="1"><v>45292</v></c><c r="B1" s="1"><v>1</v></c></row>'
    assert [c[5] for c in cells_of(build_workbook([("S", row)]))] == ["2024-01-01", "1900-01-01"]
    expected = (dt.date(1904, 1, 1) + dt.timedelta(days=45292)).isoformat()
    assert [c[5] for c in cells_of(build_workbook([("S", row)], date1904=True))] == [expected, "1904-01-02"]


def test_sheet_order_and_empty_sheet():
    sheets = [("First", '<row r="2"><c r="B2"><v>1</v></c></row>'), ("Empty", ""), ("Last", '<row r="1"><c r="A1"><v>2</v></c></row>')]
    got = cells_of(build_workbook(sheets, reverse_targets=True))
    assert got == [("First", 0, 1, 1, "number", "1"), ("Empty", 1, None, None, None, None),
                   ("Last", 2, 0, 0, "number", "2")]


def test_cells_without_references_follow_their_row():
    data = '<row r="5"><c><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    assert [(c[2], c[3]) for c in cells_of(build_workbook([("S", data)]))] == [(4, 0), (4, 1), (5, 0)]


@pytest.mark.parametrize("content", [b"", b"not a zip", b"PK\x03\x04truncated"])
def test_unreadable_bytes_raise(content):
    with pytest.raises(xlsx.UnreadableWorkbook):
        cells_of(content)


def test_truncated_workbook_is_unreadable():
    content = build_workbook([("S", '<row r="1"><c r="A1"><v>1</v></c></row>')])
    with pytest.raises(xlsx.UnreadableWorkbook):
        cells_of(content[: len(content) // 2])


def _write_rows(rows: list[list]) -> bytes:
    """Write rows of numbers and strings (inline strings) as one sheet."""
    xml = []
    for r, values in enumerate(rows):
        cells = []
        for c, v in enumerate(values):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r + 1}"
            if isinstance(v, str):
                text = v.replace("&", "&amp;").replace("<", "&lt;")
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
        xml.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
    return build_workbook([("Sheet1", "".join(xml))])


def test_round_trip_of_random_rows():
    rng = random.Random(7)
    alphabet = "abc XYZ.,-&<ō\t"
    for _ in range(20):
        rows = [[rng.choice([None, rng.uniform(-1e6, 1e6), float(rng.randint(-5000, 5000)),
                             "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8)))])
                 for _ in range(rng.randint(1, 6))] for _ in range(rng.randint(1, 12))]
        got = {(c[2], c[3]): (c[4], c[5]) for c in cells_of(_write_rows(rows)) if c[2] is not None}
        want = {}
        for r, values in enumerate(rows):
            for c, v in enumerate(values):
                if v is None or v == "":
                    continue
                want[(r, c)] = ("string", v) if isinstance(v, str) else ("number", xlsx.number_text(v))
        assert got == want
        for kind, text in got.values():
            if kind == "number":
                assert float(text) in [v for row in rows for v in row if isinstance(v, float)]


def test_spark_scan_lists_unreadable_files(spark):
    good = build_workbook([("Data", '<row r="1"><c r="A1"><v>1</v></c></row>')])
    # Made-up file names and bytes for the test.
    landed = spark.createDataFrame([("/x/a.xlsx", good), ("/x/~$a.xlsx", b"lock"), ("/x/notes.txt", b"hello")],
                                   "path string, content binary")
    decoded = decode_workbooks(landed)
    assert [tuple(r) for r in scan_workbooks(decoded).collect()] == [("/x/a.xlsx", "Data", 0, 0, 0, "number", "1")]
    assert sorted(r.path for r in unreadable_files(decoded).collect()) == ["/x/notes.txt", "/x/~$a.xlsx"]
