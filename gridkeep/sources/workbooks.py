"""Excel (.xlsx) workbooks: every row of the first sheet as text cells by position.

No Excel library is needed: an .xlsx file is a zip of XML parts.  Files are
read with the ``binaryFile`` source and parsed per file inside
``mapInPandas``; the output is one row per sheet row (file, sheet_row,
cells), the landed form the inventory and measure jobs read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gridkeep.session import ship_by_value

ROW_SCHEMA = "`file` STRING, `sheet_row` INT, `cells` ARRAY<STRING>"


#: Numbers of the built-in cell formats that show dates or times.
DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}


def _date_styles(styles: bytes) -> set[int]:
    """Indexes of the cell styles that show a date or a time."""
    import re
    import xml.etree.ElementTree as ET

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    root, dates = ET.fromstring(styles), set(DATE_FORMATS)
    for f in root.iterfind("m:numFmts/m:numFmt", ns):
        # Letters in quotes, in brackets or after a backslash are shown as they are.
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode", ""))
        if re.search("[dmyhs]", code, re.IGNORECASE):
            dates.add(int(f.get("numFmtId")))
    return {i for i, x in enumerate(root.iterfind("m:cellXfs/m:xf", ns)) if int(x.get("numFmtId", 0)) in dates}


def _date_text(serial: str, from_1904: bool) -> str:
    """A day count as ``yyyy-MM-dd``, with the time of day if it has one."""
    import datetime as dt

    seconds = round(float(serial) * 86_400)
    moment = (dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)) + dt.timedelta(seconds=seconds)
    return moment.strftime("%Y-%m-%d %H:%M:%S" if seconds % 86_400 else "%Y-%m-%d")


def parse_first_sheet(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(1-based row number, cells) of the first worksheet; empty cells are None and dates are ISO text."""
    import io
    import re
    import zipfile
    import xml.etree.ElementTree as ET

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", ns):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{ns['m']}}}t")))
        date_styles = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        sheet, from_1904 = "xl/worksheets/sheet1.xml", False
        if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
            wb = ET.fromstring(z.read("xl/workbook.xml"))
            first = wb.find("m:sheets/m:sheet", ns)
            properties = wb.find("m:workbookPr", ns)
            from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            if first is not None:
                rid = first.get(rel_ns)
                for rel in rels:
                    if rel.get("Id") == rid:
                        target = rel.get("Target", "")
                        sheet = target.lstrip("/") if target.startswith("/") else "xl/" + target
        root = ET.fromstring(z.read(sheet))

    def col_index(ref: str) -> int:
        letters = re.match(r"[A-Z]+", ref).group(0)
        n = 0
        for ch in letters:
            n = n * 26 + (ord(ch) - 64)
        return n - 1

    rows = []
    for row in root.iter(f"{{{ns['m']}}}row"):
        # References are optional: without them, rows and cells follow the one before.
        number = int(row.get("r") or (rows[-1][0] + 1 if rows else 1))
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", ns):
            kind = c.get("t")
            v = c.find("m:v", ns)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{ns['m']}}}t"))
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "b":
                text = "TRUE" if v.text == "1" else "FALSE"
            elif kind in (None, "n") and int(c.get("s") or 0) in date_styles:
                text = _date_text(v.text, from_1904)
            else:
                text = v.text
            cells[col_index(c.get("r")) if c.get("r") else max(cells, default=-1) + 1] = text
        width = max(cells) + 1 if cells else 0
        rows.append((number, [cells.get(i) for i in range(width)]))
    return rows


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            for number, cells in parse_first_sheet(content):
                out.append((path, number, cells))
        yield pd.DataFrame(out, columns=["file", "sheet_row", "cells"])


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every sheet row of the first sheet of each workbook under ``path``."""
    ship_by_value(_parse_files)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(_parse_files, ROW_SCHEMA)
