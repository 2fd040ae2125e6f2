"""Workbook cells from small hand-built .xlsx files (made up for the test)."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from escrutinio.sources.workbooks import cell_position, scan_workbook_cells, workbook_cells

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def build_xlsx(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A minimal workbook: ``sheets`` maps a sheet name to the XML of its rows."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, rows in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>")
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")
    return buf.getvalue()


def test_cell_positions(spark):
    cells = spark.createDataFrame([("A1",), ("Z9",), ("AA10",), ("bc12",)], "cell string")
    assert [tuple(r) for r in cells.select(*cell_position(F.col("cell"))).collect()] == [(1, 1), (9, 26), (10, 27), (12, 55)]


def test_broken_parts_stop_the_job_and_empty_sheets_have_no_cells(spark):
    def cells(rows):
        return workbook_cells(spark.createDataFrame([("b.xlsx", build_xlsx({"s": rows}, []))], "path string, content binary"))
    assert cells("").isEmpty() and cells('<row r="1"/>').isEmpty()
    with pytest.raises(Exception, match="(?i)malformed|xml"):
        cells('<row r="1"><c').collect()


def test_scan_workbook_cells(spark, tmp_path):
    first = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
             '<row r="4"><c r="A4" t="inlineStr"><is><t>Censo</t></is></c><c r="B4" t="s"><v>1</v></c>'
             '<c r="AA4"><v>1234</v></c></row>'
             '<row r="5"><c r="A5" t="b"><v>1</v></c><c r="B5"/><c r="C5"><f>1+1</f><v>2</v></c>'
             '<c r="D5" t="inlineStr"><is><r><t>Uni</t></r><r><t>ón</t></r></is></c></row>')
    second = '<row r="2"><c r="B2"><v>12.5</v></c></row>'
    # Made-up title and header texts.
    content = build_xlsx({"2019": first, "Notas": second}, ["Elecciones del 26 de mayo de 2019", "Votos"])
    folder = tmp_path / "landing" / "sub"
    folder.mkdir(parents=True)
    (folder / "book.xlsx").write_bytes(content)
    (folder / "ignored.csv").write_text("a,b\n")
    got = sorted((r["sheet"], r["row_no"], r["col_no"], r["value"])
                 for r in scan_workbook_cells(spark, str(tmp_path / "landing")).collect())
    assert got == [("2019", 1, 1, "Elecciones del 26 de mayo de 2019"), ("2019", 4, 1, "Censo"),
                   ("2019", 4, 2, "Votos"), ("2019", 4, 27, "1234"), ("2019", 5, 1, "TRUE"),
                   ("2019", 5, 2, None), ("2019", 5, 3, "2"), ("2019", 5, 4, "Unión"), ("Notas", 2, 2, "12.5")]
    only = scan_workbook_cells(spark, str(tmp_path / "landing"), sheets=["Notas"]).collect()
    assert [(r["sheet"], r["value"]) for r in only] == [("Notas", "12.5")]
    assert all(r["file_path"].endswith("book.xlsx") for r in only)
