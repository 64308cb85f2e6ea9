"""Spreadsheet decoding on a workbook built by the test (made-up rows)."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

from tillroll.sources import workbooks
from tillroll.sources.workbooks import decode_sheet, read_sheet

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, kind=None):
    t = f' t="{kind}"' if kind else ""
    return f'<c r="{ref}"{t}><v>{value}</v></c>'


def make_workbook(rows_by_sheet: dict[str, list[str]], strings: list[str]) -> bytes:
    """A minimal Office Open XML workbook; each row is pre-rendered cell XML."""
    sheets = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(rows_by_sheet))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                   for i in range(len(rows_by_sheet)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in strings)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        for i, rows in enumerate(rows_by_sheet.values()):
            body = "".join(f'<row r="{r + 1}">{cells}</row>' for r, cells in enumerate(rows))
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


STRINGS = ["Invoice", "C536379", "MUG", "12 pcs", " 17850\t", "United Kingdom", "nan", "85123A"]
HEADER = "".join(_cell(f"{c}1", 0, "s") for c in "ABCDEFGH")
ROWS = [
    HEADER,
    # numeric ids, a serial date with minutes, a padded customer id in text
    _cell("A2", 536365) + _cell("B2", 85123, None) + _cell("C2", 2, "s") + _cell("D2", 6)
    + _cell("E2", "40148.5") + _cell("F2", "2.55") + _cell("G2", 4, "s") + _cell("H2", 5, "s"),
    # text invoice, text quantity, no customer cell, 'nan' text
    _cell("A3", 1, "s") + _cell("B3", 7, "s") + _cell("D3", 3, "s") + _cell("E3", "40148.25")
    + _cell("F3", "0.001") + _cell("H3", 5, "s"),
    _cell("A4", 536366) + _cell("G4", 6, "s"),
]


def test_decode_typed_cells():
    content = make_workbook({"Year 2009-2010": [HEADER], "Year 2010-2011": ROWS}, STRINGS)
    rows = decode_sheet(content, "Year 2010-2011")
    assert rows[0] == ["536365", "85123", "MUG", 6, dt.datetime(2009, 12, 1, 12, 0), 2.55, "17850",
                       "United Kingdom"]
    assert rows[1] == ["C536379", "85123A", None, None, dt.datetime(2009, 12, 1, 6, 0), 0.001, None,
                       "United Kingdom"]
    assert rows[2] == ["536366", None, None, None, None, None, None, None]
    assert decode_sheet(content, "Missing sheet") == []


def test_rows_without_numbers_and_fractional_ids():
    # Made-up rows: the row number is optional, and an id typed with decimals keeps its integer digits.
    body = [HEADER, _cell("A2", "17850.6") + _cell("G2", "12.9"), _cell("A3", 536367)]
    content = make_workbook({"Year 2010-2011": body}, STRINGS)
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            new.writestr(name, re.sub(rb'<row r="\d+">', b"<row>", old.read(name)))
    for rows in (decode_sheet(content, "Year 2010-2011"), decode_sheet(buf.getvalue(), "Year 2010-2011")):
        assert [(r[0], r[6]) for r in rows] == [("17850", "12"), ("536367", None)]


def test_read_sheet_in_spark(spark):
    content = make_workbook({"Year 2010-2011": ROWS}, STRINGS)
    files = spark.createDataFrame([("a.xlsx", content), ("b.xlsx", content)], "file_name string, content binary")
    out = read_sheet(files, "Year 2010-2011", partitions=2)
    assert out.count() == 6
    assert sorted({r.source_file for r in out.collect()}) == ["a.xlsx", "b.xlsx"]


def test_phonetic_readings_are_no_text():
    from xml.etree import ElementTree
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    for xml, text in (("<t>ABC</t><rPh sb='0' eb='3'><t>xyz</t></rPh>", "ABC"), ("<r><t>A </t></r><r><rPr/><t>B</t></r><rPh><t>x</t></rPh>", "A B")):
        assert workbooks._text_of(ElementTree.fromstring(f"<si {main}>{xml}</si>")) == text
