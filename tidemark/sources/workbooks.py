"""Read one named sheet from many Excel workbooks, in parallel by file.

Workbooks are zip archives of XML parts. Spark's ``binaryFile`` source spreads the files
over tasks; each task opens its workbooks with the standard library (``zipfile``,
``xml.etree``), finds the sheet by name, resolves shared strings and emits the cell values
of every row below ``skip_rows`` as text, which Spark then casts to the declared schema.
Formulas contribute their cached values; styles and charts are ignored.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """Cell texts of every row of the named sheet (missing cells as None), in sheet order."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rid = None
        for s in book.iterfind("m:sheets/m:sheet", _NS):
            if s.get("name") == sheet:
                rid = s.get(f"{{{_NS['r']}}}id")
        if rid is None:
            return []
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iterfind("p:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        rows = []
        for row in ElementTree.fromstring(z.read(path)).iterfind("m:sheetData/m:row", _NS):
            cells = {}
            for c in row.iterfind("m:c", _NS):
                kind, v = c.get("t"), c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    val = shared[int(v.text)]
                elif kind == "inlineStr":
                    val = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                elif kind == "b" and v is not None:
                    val = "true" if v.text == "1" else "false"
                else:
                    val = v.text if v is not None else None
                cells[_column_index(c.get("r"))] = val
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
        return rows


def read_workbooks(spark: SparkSession, path: str, sheet: str, schema: T.StructType, skip_rows: int = 0,
                   header: bool = True, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of ``sheet`` from every workbook under ``path``, cast to ``schema`` by column position, with the file path.

    ``skip_rows`` leading rows are dropped, then a header row when ``header``. Cells that do not
    cast become NULL.
    """
    names = [f.name for f in schema.fields]
    text = T.StructType([T.StructField("path", T.StringType())] + [T.StructField(n, T.StringType()) for n in names])

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for p, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content), sheet)[skip_rows + (1 if header else 0):]
                for r in rows:
                    r = (r + [None] * len(names))[:len(names)]
                    out.append([p] + r)
            yield pd.DataFrame(out, columns=["path"] + names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true") \
        .load(path).select("path", "content")
    raw = files.mapInPandas(per_partition, text)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], "path")
