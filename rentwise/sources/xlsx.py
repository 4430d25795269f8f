"""Decode one XLSX workbook (bytes) into positioned, typed cells.

This is the per-file helper that the workbook scan runs inside executor
tasks; it depends on the standard library only, so it ships to Python
workers as it is.  A workbook is a zip archive of XML parts: the workbook
part lists the sheets in order, relationship parts point to each sheet,
shared strings and styles, and each sheet holds sparse ``<c>`` cells with an
A1-style cell reference.

Each cell comes out as ``(sheet, sheet_idx, row_idx, col_idx, kind, text)``
with 0-based positions.  ``kind`` is ``string``, ``number``, ``date``,
``bool`` or ``error``; ``text`` is the value as text (see :func:`number_text`
and :func:`serial_to_text`).
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Built-in number formats that show dates or times (ECMA-376 Part 1, 18.8.30); 27-36 and 50-58 are those of East Asian locales.
BUILTIN_DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)}

_CELL_REF = re.compile(r"^\$?([A-Za-z]{1,3})\$?(\d+)$")
_QUOTED = re.compile(r'"[^"]*"')
_ESCAPED = re.compile(r"\\.")
_BRACKETS = re.compile(r"\[[^\]]*\]")
_ELAPSED = re.compile(r"\[(h+|m+|s+)\]", re.IGNORECASE)
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)


class UnreadableWorkbook(Exception):
    """The bytes are not a readable XLSX workbook."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def column_index(letters: str) -> int:
    """0-based column index of column letters ('A' is 0, 'AA' is 26)."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def is_date_format(code: str) -> bool:
    """True when a custom number format code displays a date or time."""
    if _ELAPSED.search(code):
        return True
    stripped = _BRACKETS.sub("", _ESCAPED.sub("", _QUOTED.sub("", code)))
    section = stripped.split(";")[0]
    return bool(_DATE_TOKENS.search(section)) and "General" not in section


def number_text(value: float) -> str:
    """Shortest decimal text that reads back to the same double; integral values without '.0'."""
    if value.is_integer() and abs(value) < 1e21:
        return str(int(value))
    return repr(value)


def serial_to_text(serial: float, date1904: bool) -> str | None:
    """A spreadsheet date serial as 'yyyy-MM-dd' plus ' HH:mm:ss' when it has a time part."""
    if serial < 0:
        return None
    seconds = round(serial * 86400)
    days, secs = divmod(seconds, 86400)
    if date1904:
        base = _dt.datetime(1904, 1, 1)
    elif days < 60:
        # Serials below 60 precede the 1900 leap-year slot that the 1900 system counts.
        base = _dt.datetime(1899, 12, 31)
    else:
        base = _dt.datetime(1899, 12, 30)
    try:
        moment = base + _dt.timedelta(days=days, seconds=secs)
    except OverflowError:
        return None
    if secs:
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    return moment.strftime("%Y-%m-%d")


def _iso_text(value: str) -> str:
    """An ISO 8601 date-time stored in a 't="d"' cell, as 'yyyy-MM-dd[ HH:mm:ss]'."""
    moment = _dt.datetime.fromisoformat(value.replace("Z", ""))
    if moment.time() == _dt.time(0):
        return moment.strftime("%Y-%m-%d")
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _rich_text(elem) -> str:
    """Text of a shared or inline string: plain ``t`` or the runs joined, phonetic hints left out."""
    parts = []
    for child in elem:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for t in child:
                if _local(t.tag) == "t":
                    parts.append(t.text or "")
    return "".join(parts)


def _relationships(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type suffix, target part name) for ``part``."""
    folder, name = posixpath.split(part)
    rels_name = posixpath.join(folder, "_rels", name + ".rels")
    if rels_name not in zf.namelist():
        return {}
    out = {}
    for rel in ET.fromstring(zf.read(rels_name)):
        target = rel.get("Target", "")
        if rel.get("TargetMode") == "External":
            continue
        resolved = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id")] = (rel.get("Type", "").rsplit("/", 1)[-1], resolved)
    return out


def _workbook_part(zf: zipfile.ZipFile) -> str:
    for _, (kind, target) in _relationships(zf, "").items():
        if kind == "officeDocument":
            return target
    return "xl/workbook.xml"


def _shared_strings(zf: zipfile.ZipFile, part: str | None) -> list[str]:
    if not part or part not in zf.namelist():
        return []
    return [_rich_text(si) for si in ET.fromstring(zf.read(part)) if _local(si.tag) == "si"]


def _date_styles(zf: zipfile.ZipFile, part: str | None) -> set[int]:
    """Indexes of cell formats (``s`` attribute values) whose number format is a date."""
    if not part or part not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read(part))
    custom = {}
    xfs: list[int] = []
    for child in root:
        name = _local(child.tag)
        if name == "numFmts":
            for fmt in child:
                custom[int(fmt.get("numFmtId", "-1"))] = fmt.get("formatCode", "")
        elif name == "cellXfs":
            xfs = [int(xf.get("numFmtId", "0")) for xf in child if _local(xf.tag) == "xf"]
    out = set()
    for i, fmt_id in enumerate(xfs):
        if fmt_id in custom:
            if is_date_format(custom[fmt_id]):
                out.add(i)
        elif fmt_id in BUILTIN_DATE_FORMATS:
            out.add(i)
    return out


def _sheet_cells(data: bytes, strings: list[str], date_styles: set[int], date1904: bool):
    """Yield (row_idx, col_idx, kind, text) for the non-empty cells of one worksheet part."""
    row_no = -1
    columns = {}  # column indexes by their letters
    for _, row in ET.iterparse(io.BytesIO(data), events=("end",)):
        if not row.tag.endswith("row") or _local(row.tag) != "row":
            continue
        r = row.get("r")
        row_no = int(r) - 1 if r and r.isdigit() else row_no + 1
        col_no = -1
        for elem in row:
            if _local(elem.tag) != "c":
                continue
            ref = elem.get("r")
            match = _CELL_REF.match(ref) if ref else None
            if match:
                letters, number = match.groups()
                col_no = columns.get(letters)
                if col_no is None:
                    col_no = columns[letters] = column_index(letters)
                row_no = int(number) - 1
            else:
                col_no += 1
            value = None
            inline = None
            for child in elem:
                child_name = _local(child.tag)
                if child_name == "v":
                    value = child.text
                elif child_name == "is":
                    inline = _rich_text(child)
            cell = _cell_value(elem.get("t", "n"), value, inline, elem.get("s"), strings, date_styles, date1904)
            if cell is not None and row_no >= 0:
                yield row_no, col_no, cell[0], cell[1]
        row.clear()


def _cell_value(kind_attr, value, inline, style, strings, date_styles, date1904):
    if kind_attr == "inlineStr":
        text = inline if inline is not None else (value or "")
        return ("string", text) if text != "" else None
    if kind_attr == "s":
        if value is None or value.strip() == "":
            return None
        idx = int(value)
        text = strings[idx] if 0 <= idx < len(strings) else ""
        return ("string", text) if text != "" else None
    if kind_attr == "str":
        return ("string", value) if value else None
    if value is None or value == "":
        return None
    if kind_attr == "b":
        return ("bool", "true" if value.strip() in ("1", "true") else "false")
    if kind_attr == "e":
        return ("error", value)
    if kind_attr == "d":
        try:
            return ("date", _iso_text(value.strip()))
        except ValueError:
            return ("string", value)
    number = float(value)
    if style is not None and style.isdigit() and int(style) in date_styles:
        text = serial_to_text(number, date1904)
        if text is not None:
            return ("date", text)
    return ("number", number_text(number))


def read_cells(content: bytes):
    """Yield ``(sheet, sheet_idx, row_idx, col_idx, kind, text)`` for every non-empty cell.

    An empty sheet yields one row with ``None`` position, kind and text, so
    that sheet choice still sees it.  Raises :class:`UnreadableWorkbook` when
    the bytes are not a readable workbook.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        wb_part = _workbook_part(zf)
        if wb_part not in zf.namelist():
            raise UnreadableWorkbook("no workbook part")
        wb_root = ET.fromstring(zf.read(wb_part))
        rels = _relationships(zf, wb_part)
        date1904 = False
        sheets = []
        for child in wb_root:
            name = _local(child.tag)
            if name == "workbookPr":
                date1904 = child.get("date1904", "0").lower() in ("1", "true")
            elif name == "sheets":
                for sheet in child:
                    rid = sheet.get(f"{{{DOC_REL_NS}}}id") or sheet.get("id")
                    sheets.append((sheet.get("name"), rels.get(rid, ("", None))[1]))
        by_kind = {kind: target for kind, target in rels.values()}
        strings = _shared_strings(zf, by_kind.get("sharedStrings"))
        date_styles = _date_styles(zf, by_kind.get("styles"))
        parts = [(name, target, zf.read(target) if target in zf.namelist() else None) for name, target in sheets]
    except UnreadableWorkbook:
        raise
    except (zipfile.BadZipFile, ET.ParseError, KeyError, ValueError, EOFError, OSError, zipfile.LargeZipFile) as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc
    for sheet_idx, (name, _, data) in enumerate(parts):
        if data is None:
            yield name, sheet_idx, None, None, None, None
            continue
        try:
            cells = list(_sheet_cells(data, strings, date_styles, date1904))
        except (ET.ParseError, ValueError) as exc:
            raise UnreadableWorkbook(f"sheet {name!r}: {type(exc).__name__}: {exc}") from exc
        if not cells:
            yield name, sheet_idx, None, None, None, None
        for row_idx, col_idx, kind, text in cells:
            yield name, sheet_idx, row_idx, col_idx, kind, text


# Output columns of the workbook scan, with their Arrow types.
CELL_FIELDS = [("path", "string"), ("sheet", "string"), ("sheet_idx", "int32"), ("row_idx", "int32"),
               ("col_idx", "int32"), ("kind", "string"), ("text", "string"), ("error", "string")]
CELL_COLUMNS = ["sheet", "sheet_idx", "row_idx", "col_idx", "kind", "text"]
# An output batch is sent from this many cells on and has fewer than twice as many, so one large workbook never builds one huge batch.
CELLS_PER_BATCH = 50_000


def decode_arrow_batches(batches):
    """``mapInArrow`` body: (path, content) batches in, cell batches out.

    Every file is decoded whole before any of its cells is emitted, so a file
    that fails half way gives one error row and no cells.
    """
    import pyarrow as pa

    schema = pa.schema([(name, getattr(pa, kind)()) for name, kind in CELL_FIELDS])
    columns = {name: [] for name, _ in CELL_FIELDS}

    def emit():
        batch = pa.RecordBatch.from_pydict(columns, schema=schema)
        for values in columns.values():
            values.clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            try:
                cells = list(read_cells(content or b""))
                error = None
            except UnreadableWorkbook as exc:
                cells, error = [], str(exc) or "unreadable workbook"
            except Exception as exc:
                cells, error = [], f"{type(exc).__name__}: {exc}"
            if error is not None:
                cells = [(None, None, None, None, None, None)]
            for at in range(0, len(cells), CELLS_PER_BATCH):
                part = cells[at:at + CELLS_PER_BATCH]
                for name, values in zip(CELL_COLUMNS, zip(*part)):
                    columns[name].extend(values)
                columns["path"].extend([path] * len(part))
                columns["error"].extend([error] * len(part))
                if len(columns["path"]) >= CELLS_PER_BATCH:
                    yield emit()
    if columns["path"]:
        yield emit()
