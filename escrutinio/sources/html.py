"""Stored web pages: links and tables as rows.

Pages are rows (id, url, html) and are read in parallel. Links are found with regular
expressions; tables are laid out as a browser does, so that merged cells and tables
inside tables leave every value in its column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening tag with the wanted attribute, then the element text up to its closing tag.
_ELEMENT = r'(?is)<{tag}\b[^>]*?\b{attr}\s*=\s*["\']([^"\']*)["\'][^>]*>(.*?)</{tag}\s*>'
_TAGS = r"(?s)<[^>]+>"
_TABLE_PARTS = re.compile(r"<(/?)(table|tr|t[dh])\b([^>]*)>", re.I)
_SPAN = re.compile(r"\b(col|row)span\s*=\s*[\"']?\s*0*(\d{1,5})", re.I)
#: Most columns and rows that HTML lets one cell span.
MAX_SPAN = {"col": 1000, "row": 65534}


def decode_references(text: str | None) -> str | None:
    """``text`` with its character references (``&oacute;``, ``&#243;``, ``&amp;``) replaced once."""
    # Longer numbers than any character's are cut, which leaves them unknown.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if text and "&" in text else text


def _decoded(c: Column) -> Column:
    @F.pandas_udf("string")
    def decode(texts: pd.Series) -> pd.Series:
        return texts.map(decode_references)
    return decode(c)


def element_text(c: Column) -> Column:
    """Inner text of an element: tags removed, character references decoded, blanks collapsed."""
    return F.trim(F.regexp_replace(_decoded(F.regexp_replace(c, _TAGS, " ")), r"(?U)\s+", " "))


def extract_links(pages: DataFrame, tag: str = "a", attr: str = "href", pattern: str | None = None,
                  min_text: int | None = None, html_col: str = "html") -> DataFrame:
    """(attribute, text) pairs of every ``tag`` element carrying ``attr``.

    ``pattern`` keeps only attributes matching a regular expression and
    ``min_text`` only texts at least that long; both serve to pick calendar
    entries or code lists out of a page.
    """
    rx = _ELEMENT.format(tag=tag, attr=attr)
    keys = [c for c in pages.columns if c != html_col]
    pairs = F.arrays_zip(F.regexp_extract_all(F.col(html_col), F.lit(rx), 1).alias("attribute"),
                         F.regexp_extract_all(F.col(html_col), F.lit(rx), 2).alias("inner"))
    out = pages.select(*keys, F.posexplode(pairs).alias("position", "e")).select(
        *keys, (F.col("position") + 1).alias("position"), F.col("e.attribute").alias("attribute"),
        element_text(F.col("e.inner")).alias("text"))
    if pattern is not None:
        out = out.where(F.col("attribute").rlike(pattern))
    if min_text is not None:
        out = out.where(F.length("text") >= min_text)
    return out


@dataclass
class Table:
    """A table under way: its cells by row and column, and how far cells from above reach down."""
    rows: int = 0
    column: int = 0
    cells: dict[tuple[int, int], str] = field(default_factory=dict)
    reach: dict[int, int] = field(default_factory=dict)
    #: The open cell: its span and the place in the page where its content begins.
    cell: tuple[int, int, int] | None = None

    def end_cell(self, html: str, end: int) -> None:
        """Put the open cell into the next free columns; a merged cell fills all of them."""
        if self.cell is None:
            return
        columns, rows, begin = self.cell
        text = " ".join(decode_references(re.sub(_TAGS, " ", html[begin:end])).split())
        while self.reach.get(self.column, 0) >= self.rows:
            self.column += 1
        for column in range(self.column, self.column + columns):
            self.cells[self.rows, column + 1] = text
            if rows > 1:
                self.reach[column] = self.rows + rows - 1
        self.column += columns
        self.cell = None

    def start_row(self) -> None:
        """Values of cells that reach down stand in the new row, too."""
        self.rows, self.column = self.rows + 1, 0
        for column, last in self.reach.items():
            if last >= self.rows:
                self.cells[self.rows, column + 1] = self.cells[self.rows - 1, column + 1]


def page_tables(html: str | None, first: int) -> list[dict[tuple[int, int], str]]:
    """Cells by row and column of the first tables of a page in order of their start tags; empty if there are fewer."""
    found: list[Table] = []
    open_tables: list[Table] = []
    for part in _TABLE_PARTS.finditer(html or ""):
        closing, tag = part[1], part[2].lower()
        if tag == "table" and not closing:
            found.append(Table())
            open_tables.append(found[-1])
        elif open_tables:
            table = open_tables[-1]
            table.end_cell(html, part.start())
            if tag == "table":
                open_tables.pop()
            elif tag == "tr" and not closing:
                table.start_row()
            elif not closing:
                if not table.rows:
                    table.start_row()
                spans = {kind.lower(): min(int(n), MAX_SPAN[kind.lower()]) for kind, n in _SPAN.findall(part[3])}
                table.cell = (spans.get("col", 1) or 1, spans.get("row", 1) or MAX_SPAN["row"], part.end())
    for table in open_tables:
        table.end_cell(html, len(html))
    return [table.cells for table in found[:first]] if len(found) >= first else []


def extract_tables(pages: DataFrame, first: int = 2, html_col: str = "html") -> DataFrame:
    """Cells of the first ``first`` tables of each page: (table_no, row_no, col_no, value).

    A cell that spans columns or rows gives its value in each of them. A cell around
    another table holds that table's text, too. Pages with fewer tables are skipped;
    columns that are empty in every row of a table are dropped.
    """
    keys = [c for c in pages.columns if c != html_col]

    @F.pandas_udf("array<struct<table_no:int,row_no:int,col_no:int,value:string>>")
    def laid_out(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([_filled_cells(page_tables(html, first)) for html in part], dtype=object)

    return pages.select(*keys, F.inline(laid_out(html_col)))


def _filled_cells(tables: list[dict[tuple[int, int], str]]) -> list[dict]:
    """Cells of all columns that have a value in some row; empty ones are null."""
    out = []
    for number, cells in enumerate(tables, start=1):
        filled = {column for (_, column), value in cells.items() if value}
        out += [{"table_no": number, "row_no": row, "col_no": column, "value": value or None}
                for (row, column), value in sorted(cells.items()) if column in filled]
    return out
