"""Access to the raw input tables of a landing root.

Raw feeds are read as text: every data column becomes a string so that codes
keep their leading zeros and bad numbers can be parsed into nulls by the
cleaning steps instead of failing the scan. Landing metadata (timestamps and
ids) keeps its type.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .session import table_path

# Columns that describe the delivery rather than the content; they keep their type.
METADATA_COLUMNS = {"loaded_at", "fetched_at", "last_modified", "response_id",
                    "http_status", "size", "row_no", "col_no",
                    "nrepresentantes", "representantes"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table as stored."""
    return spark.read.parquet(table_path(root, name))


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether an input table exists; any other trouble in reading it is raised."""
    try:
        read_table(spark, root, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with every content column as text."""
    df = read_table(spark, root, name)
    cols = []
    for field in df.schema.fields:
        if field.name in METADATA_COLUMNS or isinstance(field.dataType, StringType):
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)
