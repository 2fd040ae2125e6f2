"""Landing areas of delimited text files whose layouts differ.

Files are first read as lines of bytes, which Spark splits and spreads, and what the
lines say is combined per file: a file is UTF-8 if all its lines are, else Latin-1, and
its delimiter is the candidate that its first line holds most often. Files of one
layout (encoding, delimiter, line end and header) are then read together, with columns bound by
name, so the number of scans is that of the layouts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sinks.files import write_parquet_table

#: Candidates in order of preference.
DELIMITERS = [";", ",", "\t", "|"]
BROKEN = "_broken"
#: Stands for empty fields without quotes, which are null; the parser needs some text for them.
NOTHING = "\u0001null\u0001"


def _lines(spark: SparkSession, landing: str, pattern: str) -> DataFrame:
    """Every line as it stands in its file, with numbers that grow within each block of a file."""
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).option("lineSep", "\n").text(landing))
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("n"), F.col("value").alias("line"))


def _decoded(line: str, encoding: str) -> F.Column:
    """Text of a line of bytes, without the mark that may begin a UTF-8 file or the end of a Windows line."""
    text = F.when(F.col(encoding) == "UTF-8", F.col(line)).otherwise(F.decode(F.col(line).cast("binary"), "ISO-8859-1"))
    marked = F.startswith(text, F.lit("\ufeff")) | F.endswith(text, F.lit("\r"))
    return F.when(marked, F.regexp_replace(text, "^\ufeff|\r$", "")).otherwise(text)


def detect_file_layouts(spark: SparkSession, landing: str, pattern: str = "*.csv") -> DataFrame:
    """(path, encoding, delimiter, line_end, n_columns, header, n_lines) for every file under ``landing`` that has a line."""
    files = _lines(spark, landing, pattern).groupBy("path").agg(
        F.when(F.bool_and(F.is_valid_utf8("line")), "UTF-8").otherwise("ISO-8859-1").alias("encoding"),
        F.min_by("line", F.struct("block", "n")).alias("first"), F.count("*").alias("n_lines"))
    counts = [F.struct(F.regexp_count("header", F.lit(f"[{d}]")).alias("n"), F.lit(-place).alias("place"), F.lit(d).alias("d"))
              for place, d in enumerate(DELIMITERS)]
    best = F.greatest(*counts)
    return files.withColumn("header", _decoded("first", "encoding")).withColumn("best", best).select(
        "path", "encoding", F.when(F.col("best.n") > 0, F.col("best.d")).otherwise(",").alias("delimiter"),
        F.when(F.endswith("first", F.lit("\r")), "\r\n").otherwise("\n").alias("line_end"), (F.col("best.n") + 1).alias("n_columns"), "header", "n_lines")


def column_names(header: str, delimiter: str, rename: Callable[[str], str] = str) -> list[str]:
    """Names in a header line, renamed; a repeated one gets its number, an empty one its place."""
    seen, names = Counter(), []
    for place, name in enumerate(header.split(delimiter), start=1):
        name = rename(name.strip().strip('"') or f"column_{place}")
        seen[name] += 1
        names.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return names


def scan_delimited(spark: SparkSession, paths: list[str], delimiter: str, encoding: str, names: list[str],
                   line_end: str = "\n") -> DataFrame:
    """Records of files of one layout as text, with their path; ``_broken`` holds records that don't fit the header.

    An empty field is null and a quoted empty one is empty text. Values keep their
    blanks, quotes and line breaks, and the text ``NA`` stays a value.
    """
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in [*names, BROKEN])
    options = {"header": True, "sep": delimiter, "encoding": encoding, "quote": '"', "escape": '"', "multiLine": True, "lineSep": line_end,
               "columnNameOfCorruptRecord": BROKEN, "mode": "PERMISSIVE", "nullValue": NOTHING, "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return spark.read.schema(schema).options(**options).csv(paths).withColumn("path", F.col("_metadata.file_path"))


@dataclass
class Landing:
    """Rows of a landing area, records that don't fit their header, and a report of its files."""
    rows: DataFrame
    broken: DataFrame
    files: DataFrame


def load_landing(spark: SparkSession, landing: str, columns: list[str], pattern: str = "*.csv",
                 rename: Callable[[str], str] = str) -> Landing:
    """Load all delimited files under ``landing``, whatever their layouts.

    ``rename`` turns a header into the name that ``columns`` knows it by. ``rows`` has the path and ``columns``, null where a file lacks one. ``broken`` has
    path, line number and text of records with more or fewer fields than their header.
    ``files`` lists each file's encoding, delimiter, rows and broken records.
    """
    layouts = materialize(detect_file_layouts(spark, landing, pattern))
    scans = []
    # Few different layouts; the paths are those that Spark lists for a scan anyway.
    for layout in layouts.groupBy("encoding", "delimiter", "line_end", "header").agg(F.collect_list("path").alias("paths")).collect():
        names = column_names(layout["header"], layout["delimiter"], rename)
        records = scan_delimited(spark, [unquote(p) for p in layout["paths"]], layout["delimiter"], layout["encoding"],
                                 names, layout["line_end"])
        scans.append(records.select("path", BROKEN, *[F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c) for c in columns]))
    if not scans:
        scans = [spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ["path", BROKEN, *columns]))]
    records = materialize(reduce(DataFrame.unionByName, scans))
    counts = records.groupBy("path").agg(F.count_if(F.col(BROKEN).isNull()).alias("n_rows"), F.count(BROKEN).alias("n_broken"))
    files = layouts.join(counts, "path", "left").select(
        "path", "encoding", "delimiter", "header", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_broken")])
    return Landing(records.where(F.col(BROKEN).isNull()).drop(BROKEN), _numbered(_lines(spark, landing, pattern), layouts, records), files)


def _numbered(lines: DataFrame, layouts: DataFrame, records: DataFrame) -> DataFrame:
    """Broken records with the number of the line that they begin on."""
    first_line = F.regexp_replace(F.substring_index(BROKEN, "\n", 1), "\r$", "")
    broken = records.where(F.col(BROKEN).isNotNull()).select("path", first_line.alias("text"), F.col(BROKEN).alias("record")).distinct()
    blocks = lines.groupBy("path", "block").agg(F.min("n").alias("first"), F.count("*").alias("in_block"))
    before = F.sum("in_block").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("path", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    texts = (lines.join(F.broadcast(layouts.select("path", "encoding")), "path").withColumn("text", _decoded("line", "encoding"))
             .join(broken, ["path", "text"]).join(starts, ["path", "block"]))
    return texts.select("path", (F.col("n") + F.col("shift")).alias("line"), "record")


def write_landing_load(spark: SparkSession, landing: str, columns: list[str], out: str, pattern: str = "*.csv") -> str:
    """Load a landing area and write its rows, its broken records and the report of its files."""
    load = load_landing(spark, landing, columns, pattern)
    for name in ("rows", "broken", "files"):
        write_parquet_table(getattr(load, name), f"{out}/{name}")
    return out
