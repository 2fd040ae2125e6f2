"""Delimited files of mixed layouts and stored pages, made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from escrutinio.sources import html, layouts

NAMES = ["code", "name", "votes"]


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "sub dir").mkdir()
    files = {
        "a.csv": "code;name;votes\n01;Alcalá, \"La\";5\n 02 ;NA;\n03;\"\";7\n04;x;1;9\n".replace('"La"', "La").encode("latin-1"),
        "b.csv": "\ufeffvotes,code,name\r\n5,\"0,1\",\"two\"\"s\"\r\n,2,ñandú\r\n9,8,7,6\r\n".encode(),
        "sub dir/c.csv": "name\tvotes\tcode\tmore\n\"first\nsecond\"\t1\t3\tz\nshort\n\"q\nr\"\t1\t2\t3\t4\n".encode(),
        "d.csv": ("code,name,votes\n" + "".join(f"{n},name {n},{n}\n" if n % 100 else f"{n},too,many,fields\n" for n in range(1, 2001))).encode(),
        "only.csv": b"code,name,votes\n", "empty.csv": b"", "other.txt": b"x"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


@pytest.mark.parametrize("block", ["128m", "2k"])
def test_mixed_files_keep_values_and_set_broken_lines_apart(spark, landing, block):
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)  # small blocks split files
    try:
        load = layouts.load_landing(spark, landing, NAMES)
        rows = {(r["path"].rsplit("/", 1)[1], *[r[c] for c in NAMES]) for r in load.rows.where("path NOT LIKE '%/d.csv'").collect()}
        assert rows == {("a.csv", "01", "Alcalá, La", "5"), ("a.csv", " 02 ", "NA", None), ("a.csv", "03", "", "7"),
                        ("b.csv", "0,1", 'two"s', "5"), ("b.csv", "2", "ñandú", None), ("c.csv", "3", "first\nsecond", "1")}
        broken = {(r["path"].rsplit("/", 1)[1], r["line"]) for r in load.broken.collect()}
        assert broken == {("a.csv", 5), ("b.csv", 4), ("c.csv", 4), ("c.csv", 5), *(("d.csv", n + 1) for n in range(100, 2001, 100))}
        files = {r["path"].rsplit("/", 1)[1]: tuple(r)[1:3] + tuple(r)[4:] for r in load.files.collect()}
        assert files == {"a.csv": ("ISO-8859-1", ";", 3, 1), "b.csv": ("UTF-8", ",", 2, 1), "c.csv": ("UTF-8", "\t", 1, 2),
                         "d.csv": ("UTF-8", ",", 1980, 20), "only.csv": ("UTF-8", ",", 0, 0)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_columns_of_headers():
    assert layouts.column_names('"a";b;;a', ";") == ["a", "b", "column_3", "a_2"]


def test_merged_cells_fill_the_columns_that_a_browser_shows(spark):
    page = ("<table><tr><th rowspan=2>Town<th colspan='2'>Votes<th>&oacute;<tr><th>A<th>B<td></tr><tr><td>X &amp;lt; Y<td>1<td>2</table>"
            "<table><tr><td>out <table><tr><td>in</table> side<td>b</table><![x")
    pages = spark.createDataFrame([(1, page), (2, "<table><tr><td>one</table>"), (3, None)], "id int, html string")
    cells = {(r["table_no"], r["row_no"], r["col_no"]): r["value"] for r in html.extract_tables(pages, first=3).collect()}
    grid = {1: [["Town", "Votes", "Votes", "ó"], ["Town", "A", "B", None], ["X &lt; Y", "1", "2"]], 2: [["out in side", "b"]], 3: [["in"]]}
    assert cells == {(t, r, c): v for t, rows in grid.items() for r, row in enumerate(rows, 1) for c, v in enumerate(row, 1)}


def test_links_decode_references_once(spark):
    pages = spark.createDataFrame([(1, "<a href='/1'>Le&oacute;n &#243; &amp;lt; <b>x</b></a><a name=y>no</a><a href=\"/2\">&nbsp;</a>")], "id int, html string")
    assert [(r["attribute"], r["text"]) for r in html.extract_links(pages).orderBy("position").collect()] == [("/1", "León ó &lt; x"), ("/2", "")]
