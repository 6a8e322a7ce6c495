"""File and API sources read back exactly what was written (inputs made up for the tests)."""

import io
import os
import tempfile
import zipfile

from gridkeep.sources.delimited import read_quoted_csv, read_work_list
from gridkeep.sources.exchange_files import read_exchange_files
from gridkeep.sources.paged import read_paged
from gridkeep.sources.workbooks import parse_first_sheet, read_workbooks


def _xlsx(rows):
    """A minimal workbook: shared strings for text, inline numbers."""
    strings, sheet_rows = [], []
    for r, cells in enumerate(rows, start=1):
        xml = []
        for c, v in enumerate(cells):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                xml.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                xml.append(f'<c r="{ref}"><v>{v}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(xml)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(sheet_rows)}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_rows_by_position(spark):
    content = _xlsx([["Inventari"], [], ["0001", None, "Reus (43201)", 12.5]])
    assert parse_first_sheet(content) == [(1, ["Inventari"]), (2, []), (3, ["0001", None, "Reus (43201)", "12.5"])]
    folder = tempfile.mkdtemp(prefix="gridkeep-xlsx-")
    with open(os.path.join(folder, "inventari.xlsx"), "wb") as fh:
        fh.write(content)
    rows = {r.sheet_row: r.cells for r in read_workbooks(spark, folder).collect()}
    assert rows[3] == ["0001", None, "Reus (43201)", "12.5"]


def test_exchange_file_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="gridkeep-ede-")
    lines = [f"preamble {i}" for i in range(7)] + ["#keyname;object-type;object-instance;description",
                                                   "P1\\Temp;0;12;Temp impulsió", "P2;x;;"]
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-16") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    got = [tuple(r)[1:] for r in read_exchange_files(spark, folder).orderBy("line_no").collect()]
    assert got == [(0, "P1\\Temp", 0, 12, "Temp impulsió"), (1, "P2", None, None, None)]


def test_quoted_csv_keeps_empty_and_null_apart(spark):
    folder = tempfile.mkdtemp(prefix="gridkeep-csv-")
    with open(os.path.join(folder, "s.csv"), "w", encoding="utf-8") as fh:
        fh.write('"a","b","n"\n"x, ""y""","",\n"l\'Hospitalet",,"3"\n')
    rows = [tuple(r) for r in read_quoted_csv(spark, folder, "`a` STRING, `b` STRING, `n` INT").collect()]
    assert rows == [('x, "y"', "", None), ("l'Hospitalet", None, 3)]


def test_work_list_tsv(spark):
    folder = tempfile.mkdtemp(prefix="gridkeep-tsv-")
    with open(os.path.join(folder, "w.tsv"), "w") as fh:
        fh.write("41.390\t2.170\n40.000\t-0.500\n")
    rows = [tuple(r) for r in read_work_list(spark, folder, "`lat` STRING, `lon` STRING").collect()]
    assert rows == [("41.390", "2.170"), ("40.000", "-0.500")]


def test_paged_source_reads_every_page_once(spark):
    data = [{"num_cas": f"C{i:04d}", "extra": {"i": str(i)}} for i in range(237)]

    def page(limit, offset):
        return data[offset: offset + limit]

    df = read_paged(spark, page, "`num_cas` STRING, `extra` MAP<STRING, STRING>", limit=10, lanes=3, name="test_pages")
    got = sorted(r.num_cas for r in df.collect())
    assert got == [d["num_cas"] for d in data]


def test_work_list_written_and_read_back(spark, tmp_path):
    from gridkeep.sources.delimited import write_work_list

    df = spark.createDataFrame([("n1", "ES1", "x"), ("n2", None, "y")], "`nif` STRING, `cups` STRING, `secret` STRING")
    path = str(tmp_path / "work")
    write_work_list(df, ["nif", "cups"], path)
    rows = sorted(tuple(r) for r in read_work_list(spark, path, "`nif` STRING, `cups` STRING").collect())
    assert rows == [("n1", "ES1"), ("n2", None)]
