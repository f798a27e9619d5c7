"""Workbook codec and readers: round trip, named sheets, shared strings, the sheet join."""

import io
import os
import zipfile

from tagseries.formats.xlsx import read_workbook, sheet_xml, write_workbook
from tagseries.plans.sheets import join_sheets
from tagseries.sinks.workbooks import write_workbooks
from tagseries.sources.workbooks import read_workbooks, typed_columns


def test_codec_round_trip_with_gaps_and_text():
    xml = sheet_xml(["name", "n"], [(2, ["Støperi ø", 1.0]), (5, [" spaced ", None])])
    rows = list(read_workbook(write_workbook([("Ark 1", xml)])))
    assert rows == [("Ark 1", 2, ["name", "n"], ["Støperi ø", "1"]), ("Ark 1", 5, ["name"], [" spaced "])]


def test_shared_strings_and_booleans_are_read():
    # a minimal hand-made workbook that uses the shared-string table
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                                       f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" '
                                                  'Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>Type:</t></si><si><r><t>PI</t></r>'
                                            '<r><t>D</t></r></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                                                '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr">'
                                                '<is><t>ok</t></is></c></row>'
                                                '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="b"><v>1</v></c>'
                                                '</row></sheetData></worksheet>')
    assert list(read_workbook(buf.getvalue())) == [("S", 2, ["Type:", "ok"], ["PID", "TRUE"])]


def test_folder_round_trip_and_named_sheet(spark, scratch):
    rows = spark.createDataFrame(
        [("b1.xlsx", "Hall B", 2, "x", 1.0), ("b1.xlsx", "Støperi", 3, "y", None), ("b2.xlsx", "Støperi", 2, "z", 2.0)],
        "workbook string, sheet string, row_no long, block_name string, ocm_possible double")
    write_workbooks(rows, scratch, "workbook", "sheet", ["block_name", "ocm_possible"], row_col="row_no")
    back = typed_columns(read_workbooks(spark, scratch), "block_name string, ocm_possible double", spark=spark)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    named = read_workbooks(spark, scratch, sheet="Støperi")
    assert sorted((r.workbook, r.row_no) for r in named.collect()) == [("b1.xlsx", 3), ("b2.xlsx", 2)]


def test_sheet_join_keys_suffixes_and_empty_sheets(spark, scratch):
    left = spark.createDataFrame([("w.xlsx", "s1", 2, "A", 1.0, "l1"), ("w.xlsx", "s1", 3, None, 1.0, "l2"),
                                  ("w.xlsx", "s1", 4, "Z", 1.0, "l3"), ("w.xlsx", "s2", 2, "A", 0.0, "l4")],
                                 "workbook string, sheet string, row_no long, block_type string, ocm_possible double, "
                                 "description string")
    right = spark.createDataFrame([("A", "r1"), ("A", "r2"), (None, "r3")], "type_code string, description string")
    joined, manifest = join_sheets(left, right, scratch)
    got = sorted((r.row_no, r.description_x, r.description_y) for r in joined.collect())
    assert got == [(2, "l1", "r1"), (2, "l1", "r2"), (3, "l2", "r3")]
    assert sorted(os.listdir(os.path.join(scratch, "w"))) == ["s1.xlsx", "s2.xlsx"]
    empty = list(read_workbook(open(os.path.join(scratch, "w", "s2.xlsx"), "rb").read()))
    assert empty == []
    assert {r.file_name: r.row_count for r in manifest.collect()} == {"w/s1.xlsx": 3, "w/s2.xlsx": 0}


def test_repeated_headers_and_control_characters_survive():
    from tagseries.formats.xlsx import read_workbook, sheet_xml, write_workbook

    values = ["a\r\nb", "\x01 _x0041_", "<&>", "z"]
    book = write_workbook([("s", sheet_xml(["n", "n", "n.1", "n"], [(2, values)]))])
    assert list(read_workbook(book)) == [("s", 2, ["n", "n.1", "n.1.1", "n.2"], values)]
