"""Stores over several imports, commits that stop half-way, and runs whose provider fails."""

import datetime as dt
import io
import zipfile

import pytest

from gridkeep.operators import store
from gridkeep.plans import collection as col
from gridkeep.sources.workbooks import parse_first_sheet

T = dt.datetime


@pytest.mark.parametrize("partition_by", [(), ("k",)])
def test_versions_are_seen_whole_or_not_at_all(spark, tmp_path, partition_by):
    root = str(tmp_path / "state")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, x string")
    assert store.read_current(spark, root) is None
    assert store.write_version(rows, root, partition_by) == 1
    rows.limit(1).write.parquet(f"{root}/data/v=2/attempt=stopped")  # a run that ended before its commit
    assert sorted(map(tuple, store.read_current(spark, root).collect())) == [(1, "a"), (2, "b")]
    assert store.write_version(rows.where("k > 5"), root, partition_by) == 2
    assert store.read_current(spark, root).columns == ["k", "x"]
    assert store.read_current(spark, root).count() == 0


def test_date_cells_are_iso_text():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    formats = '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/><numFmt numFmtId="165" formatCode="0.0&quot; days&quot;"/></numFmts>'
    styles = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, 164, 165))
    cells = '<c s="1"><v>45000</v></c><c s="2"><v>45000.5</v></c><c s="3"><v>45000</v></c><c><v>45000</v></c>'
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("xl/styles.xml", f"<styleSheet {ns}>{formats}<cellXfs>{styles}</cellXfs></styleSheet>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData><row>{cells}</row></sheetData></worksheet>")
    assert parse_first_sheet(content.getvalue()) == [(1, ["2023-03-15", "2023-03-15 12:00:00", "45000", "45000"])]
