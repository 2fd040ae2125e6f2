"""Streams over split tables, regional fallback, dates and shared writes."""

import os

from escrutinio.functions.dates import parse_spanish_date
from escrutinio.sinks.files import write_parquet_table


def test_dates_allow_blanks_only_around_them(spark):
    rows = spark.createDataFrame([(" 3 de Mayo de 1987 ",), ("3  de mayo de 1987",)], "d string")
    assert [str(r[0]) for r in rows.select(parse_spanish_date("d")).collect()] == ["1987-05-03", "None"]


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    out = str(tmp_path / "facts")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows go to one task
    write_parquet_table(spark.range(20_000).selectExpr("id", "1 AS eleccion_id"), out, partition_by=["eleccion_id"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(f.endswith(".parquet") for f in os.listdir(f"{out}/eleccion_id=1")) > 1
    assert spark.read.parquet(out).count() == 20_000
