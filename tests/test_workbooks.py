"""Workbook reader against hand-built minimal workbooks."""

import os
import tempfile
import zipfile

from pyspark.sql import types as T

from tidemark.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path, rows, sheet="Data"):
    shared = []

    def cell(ref, v):
        if isinstance(v, str):
            shared.append(v)
            return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    body = "".join(f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)
                                                     if v is not None) + "</row>" for i, r in enumerate(rows))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Notes" sheetId="1" r:id="rId1"/><sheet name="{sheet}" sheetId="2" r:id="rId2"/>'
                   f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")


def test_reads_named_sheet_from_many_books(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    # Made-up workbooks for the test: a title row to skip, a header, and a row with a missing cell.
    _workbook(os.path.join(folder, "a.xlsx"), [["Report"], ["city", "temp", "n"], ["Oslo", 3.5, 2], ["Rome", None, 5]])
    _workbook(os.path.join(folder, "b.xlsx"), [["Report"], ["city", "temp", "n"], ["Lima", "n/a", 7]])
    schema = T.StructType([T.StructField("city", T.StringType()), T.StructField("temp", T.DoubleType()),
                           T.StructField("n", T.IntegerType())])
    rows = sorted((r["city"], r["temp"], r["n"], os.path.basename(r["path"]))
                  for r in read_workbooks(spark, folder, "Data", schema, skip_rows=1).collect())
    assert rows == [("Lima", None, 7, "b.xlsx"), ("Oslo", 3.5, 2, "a.xlsx"), ("Rome", None, 5, "a.xlsx")]
