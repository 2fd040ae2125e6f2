"""Generic operators: roll-up levels, dense ids, first row per key, closure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from escrutinio.operators.relational import dense_ids, first_per_key, top_k
from escrutinio.operators.rollup import rollup_levels
from escrutinio.plans.territories import ancestor_closure_of


def test_rollup_levels_sum_to_same_total_and_keep_real_nulls(spark):
    rows = [("E1", "01", "01", "001", "01", "0001", 10), ("E1", "01", "01", "001", "01", "0002", None),
            ("E1", "01", "02", "003", "01", "0001", 5), ("E1", "01", "02", None, "01", "0001", 1)]
    df = spark.createDataFrame(rows, "e string, codigo_ccaa string, codigo_provincia string, "
                                     "codigo_municipio string, codigo_distrito string, codigo_seccion string, v bigint")
    out = rollup_levels(df, ["e"], ["v"])
    totals = {r["nivel"]: r["t"] for r in out.groupBy("nivel").agg(F.sum("v").alias("t")).collect()}
    assert totals == {"seccion": 16, "municipio": 16, "provincia": 16, "ccaa": 16}
    # The all-null section gives 0, and a real null municipality code stays null.
    sec = {r["codigo_seccion"]: r["v"] for r in out.where("nivel = 'seccion' and codigo_municipio = '001'").collect()}
    assert sec == {"0001": 10, "0002": 0}
    assert out.where("nivel = 'municipio' and codigo_municipio is null").count() == 1


def test_rollup_keep_unknown_and_mixed_grain(spark):
    rows = [("E", "01", "01", "001", "01", "0001", None, 0), ("E", "01", "01", "002", None, None, 7, 1)]
    df = spark.createDataFrame(rows, "e string, codigo_ccaa string, codigo_provincia string, codigo_municipio string, "
                                     "codigo_distrito string, codigo_seccion string, v bigint, grain int")
    out = rollup_levels(df, ["e"], ["v"], null_as_zero=False, entry_rank="grain")
    got = sorted((r["nivel"], r["codigo_municipio"], r["v"]) for r in out.collect())
    assert got == [("ccaa", "999", 7), ("municipio", "001", None), ("municipio", "002", 7),
                   ("provincia", "999", 7), ("seccion", "001", None)]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("k"))
    a = dense_ids(df.repartition(7), ["k"]).orderBy("k").select("id", "k").collect()
    b = dense_ids(df.repartition(1), ["k"]).orderBy("k").select("id", "k").collect()
    assert a == b
    assert [r["id"] for r in a] == list(range(1, 501))


def test_first_per_key_follows_order(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early"), ("b", 5, None)], "k string, o int, v string")
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["o"], ["v"]).collect()}
    assert got == {"a": "early", "b": None}


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("x", 5), ("y", 5), ("z", 9), ("w", 1)], "n string, v int")
    got = [(r["rank"], r["n"]) for r in top_k(df, [F.col("v").desc(), F.col("n")], 3).orderBy("rank").collect()]
    assert got == [(1, "z"), (2, "x"), (3, "y")]


def edges(spark, pairs):
    rows = [("t", c, "99", "t", p, "99") for c, p in pairs]
    return spark.createDataFrame(rows, "tipo string, codigo_completo string, codigo_circunscripcion string, "
                                       "ancestor_tipo string, ancestor_codigo_completo string, "
                                       "ancestor_codigo_circunscripcion string")


def test_closure_depths(spark):
    out = ancestor_closure_of(edges(spark, [("c", "b"), ("b", "a"), ("d", "b")]))
    got = sorted((r["codigo_completo"], r["ancestor_codigo_completo"], r["depth"]) for r in out.collect())
    assert got == [("b", "a", 1), ("c", "a", 2), ("c", "b", 1), ("d", "a", 2), ("d", "b", 1)]


def test_closure_stops_on_a_cycle(spark):
    with pytest.raises(RuntimeError):
        ancestor_closure_of(edges(spark, [("a", "b"), ("b", "a")]), max_depth=5)


def test_dense_ids_keep_every_row_and_number_it_once(spark):
    rows = spark.range(100_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.repeat(F.lit("x"), 30).alias("extra"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "8", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = dense_ids(rows, ["k"]).agg(F.count("*"), F.countDistinct("id"), F.min("id"), F.max("id")).first()
            assert tuple(found) == (100_000, 100_000, 1, 100_000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
