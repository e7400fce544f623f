"""Decoding raw workbooks from a folder, on workbooks the test writes itself."""

from __future__ import annotations

import logging
import os
import zipfile

from tonkm.catalog import ingest as I
from tonkm.operators import quality as Q
from tonkm.sources import workbooks as WB
from tonkm.sources.xlsx import decode_files, read_workbook_folder

CT = """<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>"""
WB_XML = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Hoja1" sheetId="1" r:id="rId1"/><sheet name="Otra" sheetId="2" r:id="rId2"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="x"/>
<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>"""


def sheet(rows):
    body = []
    for r, cells in rows:
        cs = "".join(cells)
        body.append(f'<row r="{r}">{cs}</row>')
    return ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
            'spreadsheetml/2006/main"><sheetData>' + "".join(body) + "</sheetData></worksheet>")


def write_book(path, header, data_rows, shared):
    """An invented workbook: header cells as shared strings, data cells as given XML."""
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    head = [f'<c r="{chr(65 + i)}1" t="s"><v>{shared.index(h)}</v></c>' for i, h in enumerate(header)]
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        z.writestr("xl/workbook.xml", WB_XML)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">' + sst + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", sheet([(1, head)] + data_rows))
        z.writestr("xl/worksheets/sheet2.xml", sheet([(1, ['<c r="A1" t="inlineStr"><is><t>x</t></is></c>'])]))


def test_decodes_first_sheet_with_gaps_and_shared_strings(spark, scratch):
    header = ["MES", "MERCANCIA", "KILOGRAMOS"]
    shared = header + ["CAFÉ"]
    rows = [
        (2, ['<c r="A2"><v>202607</v></c>', '<c r="B2" t="s"><v>3</v></c>', '<c r="C2"><v>1500</v></c>']),
        (4, ['<c r="A4"><v>202607</v></c>', '<c r="C4" t="inlineStr"><is><t>NA</t></is></c>']),
    ]
    folder = os.path.join(scratch, "crudo")
    os.makedirs(folder)
    write_book(os.path.join(folder, "EstadisticasRNDC_202607.xlsx"), header, rows, shared)
    with open(os.path.join(folder, "leame.txt"), "w") as f:
        f.write("not a workbook")  # made up for the test
    files, sheet_rows = read_workbook_folder(spark, folder)
    for frame in (files, sheet_rows):  # decoded once, before either is read
        assert "MapInPandas" not in frame._jdf.queryExecution().executedPlan().toString()
    listing = {r.file_name: r for r in files.collect()}
    assert listing["EstadisticasRNDC_202607.xlsx"].headers == header
    assert listing["EstadisticasRNDC_202607.xlsx"].sheet_name == "Hoja1"
    assert listing["leame.txt"].headers is None
    got = sorted((r.sheet_row, r.cells) for r in sheet_rows.collect())
    assert got == [(2, ["202607", "CAFÉ", "1500"]), (4, ["202607", None, "NA"])]

    accepted = WB.accepted_files(files)
    decoded = WB.decode_rows(sheet_rows, WB.header_positions(accepted))
    stats = Q.file_stats(decoded, accepted)
    assert Q.check_label_share(stats).first().blank_share == 0.5
    assert Q.check_numeric(stats).where("column = 'KILOGRAMOS'").first().bad == 0


def test_decodes_workbooks_of_a_table(spark, scratch):
    header = ["MES", "MERCANCIA"]
    text = lambda t: f'<c t="inlineStr"><is>{t}</is></c>'
    rows = [
        (2, ["<c><v>2.50</v></c>", text('<r><t>CA</t></r><r><t xml:space="preserve">FÉ </t></r>')]),
        (5, ['<c r="B5" t="s"><v>2</v></c>']),
        (9, ['<c r="A9"/>']),
    ]
    book = os.path.join(scratch, "book.xlsx")
    write_book(book, header, rows, header + ["</t><rPh sb='0' eb='1'><t>hint</t></rPh><t>SAL"])
    only_header = os.path.join(scratch, "header.xlsx")
    write_book(only_header, header, [], header)
    broken = os.path.join(scratch, "broken.xlsx")
    write_book(broken, header, [(2, ["<c><v>1</v></c>"]), (3, ["<c><v>1</c>"])], header)  # damaged on purpose
    content = lambda path: open(path, "rb").read()
    files = spark.createDataFrame([
        (1, "crudo/a/EstadisticasRNDC_202601.xlsx", content(book)),
        (2, "crudo/b/EstadisticasRNDC_202601.xlsx", content(only_header)),
        (3, "crudo/a/EstadisticasRNDC_202602.xlsx", content(broken)),
        (4, "crudo/a/EstadisticasRNDC_202603.xlsx", None),
        (5, "crudo/a/EstadisticasRNDC_202601 (1).xlsx", content(book)),
        (6, None, content(book)),
    ], "file_id long, path string, content binary")
    got = decode_files(files).collect()
    assert sorted((r.file_id, r.month, r.sheet_row, r.headers, r.cells) for r in got if r.problem is None) == [
        (1, 202601, 2, header, ["2.50", "CAFÉ "]),
        (1, 202601, 3, header, [None, None]),
        (1, 202601, 4, header, [None, None]),
        (1, 202601, 5, header, [None, "SAL"]),
    ]
    assert sorted((r.file_id, r.sheet_row) for r in got if r.problem is not None) == [(3, None), (4, None)]


def test_unreadable_workbooks_are_logged(spark, odd, caplog):
    with caplog.at_level(logging.WARNING, logger="tonkm.catalog.ingest"):
        rows = I.decode_xlsx(spark, odd)
    assert "could not read the workbook of 202406" in caplog.text
    assert rows.where("month = 202406").isEmpty()
    assert rows.where("size(headers) != size(cells)").isEmpty()
    assert rows.groupBy("file_id", "sheet_row").count().where("count > 1").isEmpty()
