"""Statistical cube files (PC-Axis) read as one row per cell.

A cube file declares its dimensions (``STUB`` row dimensions, ``HEADING``
column dimensions), the labels of each (``VALUES("name")=...``) and the
cell values in row-major order after ``DATA=``. Every file is one row; the
labels of a cell follow from its position by integer division and modulo
over the dimension sizes, all with built-in array functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Cell symbols that mean "no value" in cube files.
MISSING_SYMBOLS = ["..", ".", "-", '"..."', '".."', '"."', '"-"']


def _quoted_list(c):
    """'"a","b"' -> ["a", "b"] (also across line breaks)."""
    body = F.regexp_replace(F.trim(c), r'(?s)^"|"$', "")
    return F.split(F.regexp_replace(body, r'"\s*,\s*"', "\u0001"), "\u0001")


def parse_cubes(files: DataFrame, text_col: str = "value", path_col: str = "path") -> DataFrame:
    """Cells of parsed cube texts: (path, position, dims map, value)."""
    t = F.col(text_col)
    stub = _quoted_list(F.regexp_extract(t, r'(?s)STUB\s*=\s*(.*?);', 1))
    heading = _quoted_list(F.regexp_extract(t, r'(?s)HEADING\s*=\s*(.*?);', 1))
    names = F.regexp_extract_all(t, F.lit(r'(?s)VALUES\("([^"]*)"\)\s*=\s*(.*?);'), 1)
    lists = F.transform(F.regexp_extract_all(t, F.lit(r'(?s)VALUES\("([^"]*)"\)\s*=\s*(.*?);'), 2), _quoted_list)
    data = F.regexp_extract_all(F.regexp_extract(t, r'(?s)DATA\s*=\s*(.*?);', 1), F.lit(r'("[^"]*"|[^\s"]+)'), 1)
    parsed = files.select(F.col(path_col).alias("path"), F.concat(stub, heading).alias("dims"),
                          F.map_from_arrays(names, lists).alias("labels"), data.alias("data"))
    parsed = parsed.withColumn("sizes", F.transform("dims", lambda d: F.size(F.col("labels")[d])))
    cells = parsed.select("path", "dims", "labels", "sizes", F.posexplode("data").alias("position", "raw"))
    n = F.size("dims")

    def label_at(i):
        stride = F.aggregate(F.slice(F.col("sizes"), i + 2, n), F.lit(1), lambda acc, x: acc * x)
        idx = F.pmod(F.floor(F.col("position") / stride), F.col("sizes")[i])
        return F.element_at(F.col("labels")[F.col("dims")[i]], (idx + 1).cast("int"))

    labels = F.transform(F.sequence(F.lit(0), n - 1), label_at)
    raw = F.trim(F.col("raw"))
    value = F.when(~raw.isin(*MISSING_SYMBOLS), F.regexp_replace(raw, '"', "").try_cast("double"))
    labelled = cells.withColumn("cell_labels", labels).withColumn("cell_value", value)
    return labelled.select("path", (F.col("position") + 1).alias("position"),
                           F.map_from_arrays(F.col("dims"), F.col("cell_labels")).alias("dims"),
                           F.col("cell_value").alias("value"))


def scan_cube_cells(spark: SparkSession, folder: str, pattern: str = "*.px") -> DataFrame:
    """Every cube file under ``folder`` as one row per cell."""
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .text(folder, wholetext=True).withColumn("path", F.col("_metadata.file_path")))
    return parse_cubes(files)
