"""A small XLSX (Office Open XML spreadsheet) codec for use inside Spark tasks.

Only what sheet exchange needs: every sheet of a workbook as rows of cell
text, and writing sheets of text and number cells. Strings are read from the
shared-string table or inline; numbers keep their stored text; booleans
become TRUE/FALSE; error cells read as empty. Sheets are parsed with
``iterparse``, so a large sheet streams rather than building a tree.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
MAX_ROWS = 1_048_576

_M = "{%s}" % MAIN_NS
# Characters that XML can't hold are written as _x0001_, and an underscore that would start such a code as _x005F_
_TO_ENCODE = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ENCODED = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def column_letters(index: int) -> str:
    """0 -> 'A', 25 -> 'Z', 26 -> 'AA'."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def column_index(letters: str) -> int:
    """'A' -> 0, 'AA' -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# ---------------------------------------------------------------- reading

def _text_of(elem) -> str:
    """All <t> text under a shared-string or inline-string item, skipping phonetic runs."""
    parts = []
    for child in elem.iter():
        if child.tag == _M + "rPh":
            continue
        if child.tag == _M + "t" and child.text:
            parts.append(child.text)
    return _ENCODED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text_of(si) for si in root.findall(_M + "si")]


def sheet_targets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("{%s}Relationship" % PKG_REL_NS)}
    out = []
    sheets = wb.find(_M + "sheets")
    for s in sheets.findall(_M + "sheet") if sheets is not None else []:
        target = targets.get(s.get("{%s}id" % REL_NS), "")
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        out.append((s.get("name"), path))
    return out


def _iter_sheet_rows(zf: zipfile.ZipFile, path: str, strings: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    with zf.open(path) as fh:
        row_no, cells, auto_row = None, {}, 0
        for event, elem in ET.iterparse(fh, events=("start", "end")):
            tag = elem.tag
            if event == "start":
                if tag == _M + "row":
                    auto_row += 1
                    r = elem.get("r")
                    row_no = int(r) if r else auto_row
                    auto_row = row_no
                    cells = {}
                continue
            if tag == _M + "c":
                ref = elem.get("r")
                if ref:
                    m = _REF.match(ref)
                    col = column_index(m.group(1))
                else:
                    col = (max(cells) + 1) if cells else 0
                kind = elem.get("t", "n")
                v = elem.find(_M + "v")
                if kind == "inlineStr":
                    is_ = elem.find(_M + "is")
                    text = _text_of(is_) if is_ is not None else None
                elif kind == "s":
                    text = strings[int(v.text)] if v is not None and v.text is not None else None
                elif kind == "b":
                    text = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                elif kind == "e":
                    text = None
                else:
                    text = v.text if v is not None else None
                if text is not None and text != "":
                    cells[col] = text
                elem.clear()
            elif tag == _M + "row":
                yield row_no, cells
                elem.clear()


def unique_names(header: dict[int, str]) -> dict[int, str]:
    """Column names by place, with ``.1``, ``.2`` ... after those that an earlier column has."""
    names: dict[str, int] = {}
    for place, text in sorted(header.items()):
        name, repeat = text, 0
        while name in names:
            repeat += 1
            name = f"{text}.{repeat}"
        names[name] = place
    return {place: name for name, place in names.items()}


def read_workbook(content: bytes, sheet: str | None = None) -> Iterator[tuple[str, int, list[str], list[str]]]:
    """Rows of every sheet (or only ``sheet``): (sheet, row_no, column names, values).

    The first row of a sheet is its header; each later row with at least one
    non-empty cell becomes a row of (header name, cell text) pairs. Repeated
    header names get a number. Other sheets are not decoded when ``sheet`` is given.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = None
        for name, path in sheet_targets(zf):
            if sheet is not None and name != sheet:
                continue
            if strings is None:
                strings = _shared_strings(zf)
            header = None
            for row_no, cells in _iter_sheet_rows(zf, path, strings):
                if header is None:
                    header = unique_names(cells)
                    continue
                names, values = [], []
                for col, text in sorted(cells.items()):
                    if col in header:
                        names.append(header[col])
                        values.append(text)
                if names:
                    yield name, row_no, names, values


def filled_cells(content: bytes) -> Iterator[tuple[str, int, str, int]]:
    """(sheet, place from 1, column name, filled data cells) of every column that a sheet's header names."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        for name, path in sheet_targets(zf):
            rows = _iter_sheet_rows(zf, path, strings)
            header = unique_names(next(rows, (0, {}))[1])
            filled = Counter(place for _, cells in rows for place in cells)
            yield from ((name, place + 1, column, filled[place]) for place, column in sorted(header.items()))


# ---------------------------------------------------------------- writing

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{n}.xml" '
               'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{PKG_REL_NS}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)


def _cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value != value or value in (float("inf"), float("-inf")):
            return ""
        text = repr(int(value)) if isinstance(value, float) and value.is_integer() and abs(value) < 1e15 \
            else repr(value)
        return f'<c r="{ref}"><v>{text}</v></c>'
    text = escape(_TO_ENCODE.sub(lambda m: f"_x{ord(m[0]):04X}_", str(value)), {"\r": "&#13;"})
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def sheet_xml(header: list[str], rows: Iterable[tuple[int, list]]) -> str:
    """Worksheet XML: ``header`` in row 1, then each (row_no, values) at its row number."""
    parts = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{MAIN_NS}"><sheetData>']
    letters = [column_letters(i) for i in range(len(header))]
    parts.append('<row r="1">' + "".join(_cell_xml(f"{letters[i]}1", h) for i, h in enumerate(header)) + "</row>")
    for row_no, values in rows:
        parts.append(f'<row r="{row_no}">'
                     + "".join(_cell_xml(f"{letters[i]}{row_no}", v) for i, v in enumerate(values))
                     + "</row>")
    parts.append("</sheetData></worksheet>")
    return "".join(parts)


def write_workbook(sheets: list[tuple[str, str]]) -> bytes:
    """A workbook from (sheet name, worksheet XML) pairs."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES.format(
            sheets="".join(_SHEET_TYPE.format(n=i + 1) for i in range(len(sheets)))))
        zf.writestr("_rels/.rels", _ROOT_RELS)
        wb = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<workbook xmlns="{MAIN_NS}" '
              f'xmlns:r="{REL_NS}"><sheets>']
        rels = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">']
        for i, (name, xml) in enumerate(sheets, start=1):
            wb.append(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" '
                        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                        f'Target="worksheets/sheet{i}.xml"/>')
            zf.writestr(f"xl/worksheets/sheet{i}.xml", xml)
        wb.append("</sheets></workbook>")
        rels.append("</Relationships>")
        zf.writestr("xl/workbook.xml", "".join(wb))
        zf.writestr("xl/_rels/workbook.xml.rels", "".join(rels))
    return buf.getvalue()
