"""File sinks. Every write replaces its target, so a re-run never appends twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                        sort_within: list[str] | None = None, files_per_partition: int = 8) -> str:
    """Write a table as Parquet, replacing what was there.

    Facts are partitioned by election so that readers prune whole
    elections; rows are sorted inside each file for better compression and
    min/max statistics on the sort keys. Up to ``files_per_partition`` tasks
    share the rows of one partition, so a large election is not one task's work.
    """
    out = df
    if partition_by:
        plain = [f.name for f in df.schema if f.dataType.typeName() != "map"]
        out = out.repartition(*partition_by, F.pmod(F.xxhash64(*plain), F.lit(files_per_partition)))
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, null_value: str = "", mode: str = "overwrite") -> str:
    """Write one CSV dataset with a header line; nulls become ``null_value``."""
    df.write.mode(mode).option("header", True).option("nullValue", null_value).option(
        "emptyValue", "").csv(path)
    return path
