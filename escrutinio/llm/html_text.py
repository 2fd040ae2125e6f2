"""Visible text of HTML pages, laid out as a browser would show it.

A tree builder closes the elements whose end tags HTML lets authors leave out, gives
cells without a row one, and moves what stands in a table outside its cells before it.
The renderer then leaves out what a browser hides, folds white space, sets blocks
apart and marks list items. Cells of a table keep their lines and stand in aligned
columns, also where they span several rows or columns; a table with one cell in each
row reads like the blocks in it.

Odd input: a null page has null text, an empty one or one with nothing visible
has empty text, an empty table gives no rows. Broken markup is read as browsers do: a
tag or comment that never ends hides the rest. Nesting may be of any depth and pages
of any length; only the indent of lists stops growing at ``MAX_INDENT``. Repeated rows
give repeated results. Other columns pass through, but ``text_col`` replaces its namesake.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

#: Widest indent of list items, in characters.
MAX_INDENT = 40
#: Most columns and rows that HTML lets one cell span.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript title iframe object svg select datalist audio video canvas".split())
#: Elements that may stand in a head; any other one, and text, ends an open head.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks with a blank line around them, and those that only begin a line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
PLAIN = set("html body div section article main header footer nav aside address form fieldset li dt dd tr caption "
            "figcaption details summary center".split())
#: Open elements that a start tag ends, and the elements it looks no further than.
IMPLIED_ENDS = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    **dict.fromkeys(["tr"], ({"tr"}, {"table"})),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ({"thead", "tbody", "tfoot", "caption"}, {"table"})),
    **dict.fromkeys((SPACED | PLAIN) - set("li dt dd tr html body caption".split()), ({"p"}, {"table", "td", "th", "li"})),
    "body": ({"head"}, set()),
}
#: Parts of a table and what they stand in, and the parts that hold no text themselves.
TABLE_PARENTS = {
    **dict.fromkeys(["caption", "colgroup", "thead", "tbody", "tfoot"], {"table"}),
    "col": {"table", "colgroup"},
    "tr": {"table", "thead", "tbody", "tfoot"},
    **dict.fromkeys(["td", "th"], {"thead", "tbody", "tfoot", "tr"}),
}
TABLE_FRAME = set("table colgroup thead tbody tfoot tr".split())
#: Elements whose content belongs to no table around them.
APART = {"template", "noscript", "iframe"}
#: Elements whose content is text up to their end tag; that of the second kind has character references.
RAW, ESCAPED = set("script style xmp iframe noembed noframes".split()), {"title", "textarea"}
_BLANKS = re.compile(r"[ \t\n\r\f]+")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_NAME = re.compile(r"[a-z][^ \t\n\r\f/>]*+", re.I)
#: A name, if any is left in the tag, and an opening quote or a bare value.
_ATTRIBUTE = re.compile(r"""[ \t\n\r\f/]*+(?:([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)
                            (?:[ \t\n\r\f]*+=[ \t\n\r\f]*+(?:(["'])|([^ \t\n\r\f>]*+)))?+)?+""", re.X)
_COMMENT_END = re.compile(r"--!?>")
_REFERENCE_DIGITS = re.compile(r"&#0*(\d{1,8})\d*")


def decoded(text: str) -> str:
    """``text`` with its character references replaced; numbers beyond all characters give a replacement mark."""
    return unescape(_REFERENCE_DIGITS.sub(r"&#\1", text)) if "&" in text else text


def _whole_number(text: str | None, least: int, most: int, default: int) -> int:
    """A number at the start of an attribute, within limits."""
    digits = re.match(r"\s*(-?)0*([0-9]+)", text or "")
    if not digits:
        return default
    return max(least, min(most, int(digits[1] + digits[2][:10])))


@dataclass
class Element:
    """An element with its child elements and texts in order."""
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def hidden(self) -> bool:
        return self.tag in HIDDEN or "hidden" in self.attributes or bool(_HIDING.search(self.attributes.get("style", "")))

    def find(self, tags: set[str]) -> Iterator[Element]:
        """Visible elements of the given tags, not looking inside them or inside other tables."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, Element) and not child.hidden:
                if child.tag in tags:
                    yield child
                elif child.tag != "table":
                    waiting += child.children[::-1]


class TreeBuilder:
    """Builds the tree of a page, with implied end tags."""

    def __init__(self):
        self.open = [Element("")]
        #: Depths at which elements of a tag are open.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)

    def read(self, html: str) -> Element:
        """Take a page in; returns the root of its tree."""
        at = 0
        while at < len(html):
            tag = html.find("<", at)
            if tag != at:
                self.text(decoded(html[at:tag if tag >= 0 else len(html)]))
                at = tag if tag >= 0 else len(html)
                continue
            if html.startswith("<!--", at):
                end = _COMMENT_END.search(html, at + 2)
                at = end.end() if end else len(html)
            elif name := _NAME.match(html, at + 1):
                at = self.start_tag(html, name[0].lower(), name.end())
            elif name := html.startswith("</", at) and _NAME.match(html, at + 2):
                _, at = self.attributes(html, name.end())
                if at <= len(html):
                    self.end_tag(name[0].lower())
            elif html[at + 1:at + 2] in ("!", "?", "/") and at + 1 < len(html):
                at = html.find(">", at) + 1 or len(html)
            else:
                self.text("<")
                at += 1
        return self.open[0]

    @staticmethod
    def attributes(html: str, at: int) -> tuple[dict[str, str], int]:
        """Attributes of a tag and where it ends: past the page's end if it never does."""
        found: dict[str, str] = {}
        while True:
            part = _ATTRIBUTE.match(html, at)
            at = part.end()
            if part[1] is None:
                return found, at + 1
            value = part[3] or ""
            if part[2]:
                end = html.find(part[2], at)
                if end < 0:
                    return found, len(html) + 1
                value, at = html[at:end], end + 1
            found.setdefault(part[1].lower(), decoded(value))

    def start_tag(self, html: str, tag: str, at: int) -> int:
        attributes, at = self.attributes(html, at)
        if at > len(html):
            return at
        self.start(tag, attributes)
        if (self.depths["svg"] or self.depths["math"]) and html[at - 2] == "/":
            self.end_tag(tag)
        elif tag in RAW or tag in ESCAPED:
            end = re.compile(f"</{tag}(?=[ \\t\\n\\r\\f/>])", re.I).search(html, at)
            content = html[at:end.start() if end else len(html)]
            self.open[-1].children.append(decoded(content) if tag in ESCAPED else content)
            at += len(content)
        return at

    def nearest(self, tags: set[str]) -> int:
        """Depth of the innermost open element with one of the tags; 0 if there is none."""
        return max((self.depths[t][-1] for t in tags if self.depths[t]), default=0)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        self.enter_table(tag)
        ends, limits = IMPLIED_ENDS.get(tag, (set(), set()))
        if (depth := self.nearest(ends)) > self.nearest(limits):
            self.close_from(depth)
        self.push(Element(tag, attributes))

    def enter_table(self, tag: str) -> None:
        """Close what a part of a table ends, and open the row that a cell lacks; a table directly in another ends it."""
        if tag != "table" and tag not in TABLE_PARENTS:
            return
        depth = self.nearest({"table"})
        if depth <= self.nearest(APART | {"td", "th", "caption"} if tag == "table" else APART):
            return
        if tag == "table":
            self.close_from(depth)
            return
        while len(self.open) > depth + 1 and self.open[-1].tag not in TABLE_PARENTS[tag]:
            self.close_from(len(self.open) - 1)
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.push(Element("tr"))

    def push(self, element: Element) -> None:
        """Add an element and open it."""
        self.add(element)
        if element.tag not in VOID:
            self.depths[element.tag].append(len(self.open))
            self.open.append(element)

    def add(self, node: Element | str) -> None:
        """Add to the last open element; what may not stand in a table goes before it."""
        parent = self.open[-1]
        if parent.tag in TABLE_FRAME and (node.tag not in TABLE_PARENTS if isinstance(node, Element) else node.strip(" \t\n\r\f")):
            depth = self.nearest({"table"})
            if depth > self.nearest(APART):
                # An open table is the last child of its parent.
                self.open[depth - 1].children.insert(-1, node)
                return
        parent.children.append(node)

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()

    def end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.close_from(len(self.open) - 1)

    def end_tag(self, tag: str) -> None:
        if (depth := self.nearest({tag})) > (0 if tag in ("body", "html", "table") else self.nearest({"table"})):
            self.close_from(depth)

    def text(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self.end_head()
        self.add(data)


class Page:
    """Lines of text under way: words join the last line until a block ends it."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = False
        self.indent = 0
        #: What the next line begins with instead of the indent.
        self.marker: str | None = None

    def write(self, text: str, keep_blanks: bool = False) -> None:
        if keep_blanks:
            first, *rest = text.split("\n")
            self.parts.append(first)
            for line in rest:
                self.end_line(empty=True)
                self.parts.append(line)
        else:
            self.parts.append(_BLANKS.sub(" ", text))

    def end_line(self, empty: bool = False, keep_blanks: bool = False) -> None:
        line = "".join(self.parts)
        self.parts = []
        line = line.rstrip() if empty or keep_blanks else re.sub(" {2,}", " ", line).strip(" ")
        if line or empty:
            self.add(line)

    def add(self, line: str) -> None:
        if self.marker is not None:
            line, self.marker, self.gap = self.marker + line, None, False
        elif line:
            self.open_gap()
            line = " " * self.indent + line
        self.lines.append(line)

    def open_gap(self) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced

    def finished(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


#: A step of the renderer; it yields the steps inside it, so that deep nesting needs no deep calls.
Step = Generator["Step", None, None]


def _list_item(item: Element, marker: str, page: Page) -> Step:
    page.block(False)
    if page.marker is None:
        page.open_gap()
        page.marker = " " * page.indent
    page.marker += marker
    before, page.indent = page.indent, min(page.indent + len(marker), MAX_INDENT)
    yield _flow(item, page, False)
    page.end_line()
    if page.marker is not None:
        page.add("")
    page.indent, page.gap = before, False


@dataclass
class Cell:
    """A cell's place in the grid of a table, and its lines."""
    row: int
    column: int
    after: int
    lines: list[str]


def place_cells(rows: list[list[tuple[int, int]]]) -> list[list[int]]:
    """First column of each cell, given as ``(columns, rows)`` that it spans; cells move past those from rows above."""
    taken: list[tuple[int, int, int]] = []  # (first column, column after, row after), by column
    places = []
    for number, row in enumerate(rows):
        taken = [t for t in taken if t[2] > number]
        column, at, own, places_here = 0, 0, [], []
        for columns, height in row:
            while at < len(taken) and taken[at][0] <= column:
                column = max(column, taken[at][1])
                at += 1
            places_here.append(column)
            if height > 1:
                own.append((column, column + columns, number + height))
            column += columns
        places.append(places_here)
        if own:
            taken = sorted(taken + own)
    return places


def _table(table: Element, page: Page) -> Step:
    for caption in table.find({"caption"}):
        page.block(False)
        yield _flow(caption, page, False)
        page.block(False)
    rows = [list(row.find({"td", "th"})) for row in table.find({"tr"})]
    if max(map(len, rows), default=0) < 2:
        for row in rows:
            for cell in row:
                page.block(False)
                yield _flow(cell, page, False)
                page.block(False)
        return
    spans = [[(_whole_number(c.attributes.get("colspan"), 1, MAX_COLSPAN, 1),
               _whole_number(c.attributes.get("rowspan"), 0, MAX_ROWSPAN, 1) or MAX_ROWSPAN) for c in row] for row in rows]
    cells = []
    for number, (row, places) in enumerate(zip(rows, place_cells(spans))):
        for cell, column, (columns, _) in zip(row, places, spans[number]):
            inside = Page()
            yield _flow(cell, inside, False)
            cells.append(Cell(number, column, column + columns, inside.finished()))
    left = _column_places(cells)
    by_row = defaultdict(list)
    for cell in cells:
        by_row[cell.row].append(cell)
    for number in range(len(rows)):
        row = by_row[number]
        if any(cell.lines for cell in row):
            for line in zip_longest(*(cell.lines for cell in row), fillvalue=""):
                shown = ""
                for cell, text in zip(row, line):
                    if text:
                        shown = shown.ljust(left[cell.column]) + text
                page.add(shown)


def _column_places(cells: list[Cell]) -> dict[int, int]:
    """Where each column's text begins: two blanks after the widest cell that ends before it."""
    ending = defaultdict(list)
    columns = sorted({cell.column for cell in cells})
    following = dict(zip(columns, range(1, len(columns) + 1)))
    for cell in cells:
        at = following[cell.column]
        while at < len(columns) and columns[at] < cell.after:
            at += 1
        if at < len(columns):
            ending[columns[at]].append(cell)
    left: dict[int, int] = {}
    for number, column in enumerate(columns):
        left[column] = max([left[columns[number - 1]] if number else 0,
                            *(left[cell.column] + max(map(len, cell.lines), default=0) + 2 for cell in ending[column])])
    return left


def _flow(element: Element, page: Page, keep_blanks: bool) -> Step:
    number = _whole_number(element.attributes.get("start"), -10 ** 9, 10 ** 9, 1)
    for child in element.children:
        if isinstance(child, str):
            page.write(child, keep_blanks)
        elif child.hidden:
            continue
        elif child.tag == "br":
            page.end_line(empty=True)
        elif child.tag == "li":
            yield _list_item(child, f"{number}. " if element.tag == "ol" else "- ", page)
            number += 1
        elif child.tag == "table":
            page.block(True)
            yield _table(child, page)
            page.block(True)
        elif child.tag in SPACED or child.tag in PLAIN:
            page.block(child.tag in SPACED)
            yield _flow(child, page, keep_blanks or child.tag == "pre")
            if child.tag == "pre":
                page.end_line(keep_blanks=True)
            page.block(child.tag in SPACED)
        else:
            if child.tag == "img" and child.attributes.get("alt"):
                page.write(child.attributes["alt"])
            yield _flow(child, page, keep_blanks or child.tag == "textarea")


def render(element: Element) -> list[str]:
    """Lines of an element's visible text."""
    page = Page()
    steps = [_flow(element, page, keep_blanks=False)]
    while steps:
        inner = next(steps[-1], None)
        if inner is None:
            steps.pop()
        else:
            steps.append(inner)
    return page.finished()


def visible_text(html: str | None) -> str | None:
    """What a reader sees of a page."""
    return None if html is None else "\n".join(render(TreeBuilder().read(html))).strip("\n")


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the visible text in ``text_col``, which replaces a column of that name."""
    @F.pandas_udf("string")
    def shown(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in parts:
            yield pd.Series([visible_text(h) for h in pages_html], dtype=object)

    return pages.withColumn(text_col, shown(html_col))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, root, "pages").select("page_id", "html")).drop("html")
