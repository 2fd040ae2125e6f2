"""Reshaping operators on small hand-made rows, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from escrutinio.operators.reshape import (attach_group_total, enrich_level, harmonize_columns, keep_with_votes,
                                          pivot_measures, recode_values, scrub_abstention, snake_case,
                                          split_delimited_code, split_fixed_code, union_code_catalogue,
                                          update_from)


def test_snake_case_and_harmonize(spark):
    assert snake_case("Código  Provincia") == "codigo_provincia"
    df = spark.createDataFrame([("1", "2", "3", "4")], ["Código Provincia", "Municipio", "municipio", "Votos %"])
    out = harmonize_columns(df, {"codigo_provincia": ["cod_prov", "Código Provincia"],
                                 "codigo_mesa": ["mesa"]}, required=["censo_ine"])
    assert out.columns == ["codigo_provincia", "codigo_mesa", "municipio", "municipio_2", "votos", "censo_ine"]
    assert out.first().asDict() == {"codigo_provincia": "1", "codigo_mesa": None, "municipio": "2",
                                    "municipio_2": "3", "votos": "4", "censo_ine": None}


def test_split_fixed_code_by_length(spark):
    df = spark.createDataFrame([("28079010010A",), ("2807901001B",), ("807901001U",), ("123",), (None,)], ["c"])
    got = [tuple(r) for r in split_fixed_code(df, "c").select(
        "codigo_provincia", "codigo_municipio", "codigo_distrito", "codigo_seccion", "codigo_mesa").collect()]
    assert got == [("28", "079", "01", "0010", "A"), ("28", "079", "01", "0001", "B"),
                   ("08", "079", "01", "0001", "U"), (None, None, None, None, None), (None, None, None, None, None)]


def test_split_delimited_code_fills_missing_parts(spark):
    df = spark.createDataFrame([("28-79-1-12-A",), ("7-5-2",), ("",)], ["c"])
    cols = ["codigo_provincia", "codigo_municipio", "codigo_distrito", "codigo_seccion", "codigo_mesa"]
    got = [tuple(r) for r in split_delimited_code(df, "c", cols).select(*cols).collect()]
    assert got == [("28", "079", "01", "0012", "A"), ("07", "005", "02", None, None),
                   (None, None, None, None, None)]


def test_recode_values_defaults(spark):
    df = spark.createDataFrame([("95",), ("38",), (None,)], ["p"])
    m = {"95": "35", "98": "38"}
    keep = [r[0] for r in df.select(recode_values("p", m)).collect()]
    null = [r[0] for r in df.select(recode_values("p", m, None)).collect()]
    const = [r[0] for r in df.select(recode_values("p", m, "99")).collect()]
    assert keep == ["35", "38", None] and null == ["35", None, None] and const == ["35", "99", "99"]


def test_pivot_measures_with_missing_and_repeated_measures(spark):
    rows = [("s1", "censo", 100), ("s1", "votantes", 60), ("s1", "votantes", 61), ("s2", "censo", 50),
            ("s2", "otro", 1)]
    df = spark.createDataFrame(rows, "k string, measure string, value bigint")
    got = {r["k"]: (r["p_censo"], r["p_votantes"])
           for r in pivot_measures(df, ["k"], "measure", "value", ["censo", "votantes"], prefix="p_").collect()}
    assert got == {"s1": (100, 61), "s2": (50, None)}


def test_attach_group_total_lenient_and_strict(spark):
    rows = [("a", 10), ("a", None), ("a", 5), ("b", 3)]
    df = spark.createDataFrame(rows, "k string, votos bigint")
    lenient = {(r["k"], r["party_total"]) for r in attach_group_total(df, ["k"]).collect()}
    strict = {(r["k"], r["party_total"]) for r in attach_group_total(df, ["k"], strict=True).collect()}
    assert lenient == {("a", 15), ("b", 3)}
    assert strict == {("a", None), ("b", 3)}


def test_update_from_preferences_and_repeated_keys(spark):
    df = spark.createDataFrame([("u1", 5), ("u2", None), ("u3", 2)], "k string, seats bigint")
    lookup = spark.createDataFrame([("u1", 7), ("u2", 4), ("u2", 4), ("u9", 1)], "k string, seats bigint")
    by_lookup = dict(update_from(df, lookup, ["k"], ["seats"]).collect())
    by_input = dict(update_from(df, lookup, ["k"], ["seats"], prefer="input").collect())
    assert by_lookup == {"u1": 7, "u2": 4, "u3": 2}
    assert by_input == {"u1": 5, "u2": 4, "u3": 2}
    clash = spark.createDataFrame([("u1", 7), ("u1", 8)], "k string, seats bigint")
    with pytest.raises(PySparkException, match="lookup key repeats"):
        update_from(df, clash, ["k"], ["seats"]).collect()


def test_keep_with_votes_and_enrich_level(spark):
    info = spark.createDataFrame([("provincia", "28", 1), ("ccaa", "28", 2), ("provincia", "08", 3)],
                                 "nivel string, p string, x bigint")
    votes = spark.createDataFrame([("28", "a"), ("28", "b")], "p string, siglas string")
    assert sorted(r["x"] for r in keep_with_votes(info, votes, ["p"]).collect()) == [1, 2]
    extra = spark.createDataFrame([("28", 9)], "p string, participacion_1 bigint")
    got = sorted((r["nivel"], r["p"], r["participacion_1"])
                 for r in enrich_level(info, extra, ["p"], "provincia").collect())
    assert got == [("ccaa", "28", None), ("provincia", "08", None), ("provincia", "28", 9)]


def test_union_code_catalogue(spark):
    a = spark.createDataFrame([("1", "8", "19", "1", "1")], "codigo_ccaa string, codigo_provincia string, "
                              "codigo_municipio string, codigo_distrito string, codigo_seccion string")
    b = spark.createDataFrame([("01", "08", "019", "01", "0001"), ("01", "08", "019", "01", "0002")],
                              "codigo_ccaa string, codigo_provincia string, codigo_municipio string, "
                              "codigo_distrito string, codigo_seccion string")
    assert union_code_catalogue([a, b]).count() == 2


def test_scrub_abstention_policies(spark):
    rows = [(100, 60, -3), (100, 90, 20), (None, 10, 5), (100, None, None), (50, 10, 40)]
    df = spark.createDataFrame(rows, "censo_ine bigint, votos_validos bigint, abstenciones bigint")

    def run(policy):
        return [r["abstenciones"] for r in scrub_abstention(df, policy).collect()]

    assert run("none") == [-3, 20, 5, None, 40]
    assert run("negative") == [None, 20, 5, None, 40]
    assert run("strict") == [None, None, None, None, 40]
    assert run("clamp") == [0, 20, 5, None, 40]
    with pytest.raises(ValueError):
        scrub_abstention(df, "other")
