"""Excel workbooks (``.xlsx``) read as one row per cell.

Regional results arrive as workbooks: one or more sheets per file, headers
on varying rows, the sheet name sometimes carrying the year. The feed plans
work on cells (file, sheet, row, column, text), so that finding headers and
pivoting data rows are relational steps.

An ``.xlsx`` file is a zip archive of XML parts. Python only unpacks it, one row
per sheet with the lists that the sheet refers to; Spark's XML functions read the
parts, look up shared strings and spread the cells, without a shuffle. A part that
is no XML stops the job, so no sheet is lost unseen.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A text, or its runs where parts of it are formatted.
ITEM = "struct<t:string, r:array<struct<t:string>>>"
#: What is read of each part; names with a dash below are attributes.
BOOK = "sheets struct<sheet:array<struct<_name:string, _id:string>>>"
LINKS = "Relationship array<struct<_Id:string, _Target:string>>"
STRINGS = f"si array<{ITEM}>"
SHEET = f"sheetData struct<row:array<struct<c:array<struct<_r:string, _t:string, v:string, `is`:{ITEM}>>>>>"
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true", "mode": "FAILFAST"}


def unpack_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Workbook files to one row per sheet: its XML, and that of the sheet list, the links and the shared strings."""
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                names = set(archive.namelist())

                def xml(part: str) -> str:
                    return archive.read(part).decode("utf-8-sig")

                strings = xml("xl/sharedStrings.xml") if "xl/sharedStrings.xml" in names else "<sst/>"
                for part in sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml")):
                    yield pd.DataFrame({"path": [path], "part": [part], "book": [xml("xl/workbook.xml")],
                                        "links": [xml("xl/_rels/workbook.xml.rels")], "strings": [strings], "sheet": [xml(part)]})


def cell_position(reference: Column) -> tuple[Column, Column]:
    """Row and column of a reference, from 1: ``BC12`` is row 12, column 55."""
    letters = F.split(F.regexp_extract(F.upper(reference), "^[A-Z]+", 0), "")
    column = F.aggregate(letters, F.lit(0), lambda total, letter: total * 26 + F.ascii(letter) - 64)
    return F.regexp_extract(reference, "[0-9]+$", 0).cast("int"), column


def _text(item: Column) -> Column:
    """Text of an item, its runs joined; null only if there is no item."""
    runs = F.array_join(F.transform(item["r"], lambda run: run["t"]), "")
    return F.when(item.isNotNull(), F.coalesce(item["t"], runs, F.lit("")))


def workbook_cells(files: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """Every cell of workbooks given as ``(path, content)``: (file_path, sheet, row_no, col_no, value).

    Shared and inline strings give their text, numbers their stored text,
    booleans ``TRUE`` / ``FALSE``, formulas their cached value. A cell without a
    value is null. ``sheets`` keeps only the named sheets.
    """
    parts = files.select("path", "content").mapInPandas(
        unpack_sheets, "path string, part string, book string, links string, strings string, sheet string")
    # The parts pass through an array of one element, so that none is parsed again for each cell.
    read = parts.select("path", "part", F.inline(F.array(F.struct(
        F.from_xml("book", BOOK, XML_OPTIONS)["sheets"]["sheet"].alias("listed"), F.from_xml("links", LINKS, XML_OPTIONS)["Relationship"].alias("links"),
        F.transform(F.from_xml("strings", STRINGS, XML_OPTIONS)["si"], _text).alias("strings"),
        F.from_xml("sheet", SHEET, XML_OPTIONS)["sheetData"]["row"].alias("rows")))))
    link = F.filter("links", lambda x: F.regexp_replace(x["_Target"], "^/?(xl/)?", "xl/") == F.col("part"))[0]["_Id"]
    named = read.withColumn("sheet", F.filter("listed", lambda s: s["_id"] == link)[0]["_name"])
    if sheets is not None:
        named = named.where(F.col("sheet").isin(*sheets))

    def cell(c: Column) -> Column:
        stored = F.when(c["v"] != "", c["v"])
        value = (F.when(c["_t"] == "inlineStr", _text(c["is"]))
                 .when(c["_t"] == "s", F.get("strings", F.trim(stored).cast("int")))
                 .when(c["_t"] == "b", F.when(F.trim(stored) == "1", "TRUE").when(stored.isNotNull(), "FALSE")).otherwise(stored))
        return F.struct(c["_r"].alias("reference"), value.alias("value"))

    cells = F.flatten(F.transform("rows", lambda row: F.transform(F.coalesce(row["c"], F.array()), cell)))
    row_no, col_no = cell_position(F.col("reference"))
    return named.select(F.col("path").alias("file_path"), "sheet", F.inline(cells)).select(
        "file_path", "sheet", row_no.alias("row_no"), col_no.alias("col_no"), "value")


def scan_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx",
                        sheets: list[str] | None = None) -> DataFrame:
    """Every workbook under ``folder`` (recursively) as one row per cell."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder))
    return workbook_cells(files, sheets)
