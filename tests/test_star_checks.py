"""Star checks, labels, worst rows, constituency growth and name matching on small rows."""

from __future__ import annotations

import datetime as dt

from escrutinio.functions.dates import date_parts, year_from_code
from escrutinio.operators.relational import worst_per_group
from escrutinio.plans.elections import election_labels
from escrutinio.plans.quality import  summarize_incidents
from escrutinio.plans.territories import derive_constituency_map, join_by_place_name


def counts(report):
    return {r["rule"]: r["violations"] for r in report.collect()}


def test_summarize_incidents_appends_manual_rows(spark):
    schema = "rule string, tipo_eleccion string, anno string, mes string, n_casos bigint"
    auto = spark.createDataFrame([("a", "G", "2019", "04", 3), ("b", "G", "2019", "04", 10),
                                  ("a", "L", "2019", "05", 1)], schema)
    manual = spark.createDataFrame([("a", "G", "2019", "04", 3)], schema)
    got = {r["rule"]: (r["grupos"], r["elecciones"], r["casos"], r["rank"])
           for r in summarize_incidents(auto, manual).collect()}
    assert got == {"a": (3, 2, 7, 2), "b": (1, 1, 10, 1), None: (4, 2, 17, 0)}


def test_date_parts_and_years_from_codes(spark):
    df = spark.createDataFrame([(dt.date(2019, 4, 28), "CA2011"), (None, "pv_86.xlsx"), (None, "ar_03"),
                                (None, "sin año"), (None, None)], "d date, code string")
    y, m, d = date_parts("d")
    rows = df.select(y, m, d, year_from_code("code")).collect()
    assert [tuple(r) for r in rows] == [("2019", "04", "28", "2011"), (None, None, None, "1986"),
                                        (None, None, None, "2003"), (None, None, None, None),
                                        (None, None, None, None)]


def test_election_labels(spark):
    el = spark.createDataFrame([("A", "2020", "12"), ("G", "2019", "99"), ("X", "2001", "99")],
                               "tipo_eleccion string, year string, codigo_ccaa string")
    got = [(r["descripcion"], r["ambito"], r["slug"]) for r in election_labels(el).collect()]
    assert got == [("Elecciones Autonómicas Galicia 2020", "Autonómico", "elecciones-autonomicas-2020"),
                   ("Elecciones Generales 2019", "Nacional", "elecciones-generales-2019"),
                   (None, None, None)]


def test_worst_per_group_breaks_ties_by_codes(spark):
    df = spark.createDataFrame([("e1", "02", 5), ("e1", "01", 5), ("e1", "03", 1), ("e2", "01", None),
                                ("e2", "09", 2)], "e string, code string, score bigint")
    got = {r["e"]: r["code"] for r in worst_per_group(df, ["e"], "score", ["code"]).collect()}
    assert got == {"e1": "01", "e2": "09"}


def test_derive_constituency_map_appends_only_new_triples(spark):
    schema = "codigo_provincia string, codigo_municipio string, codigo_circunscripcion string"
    existing = spark.createDataFrame([("7", "1", "071"), ("07", "999", "071")], schema)
    observed = spark.createDataFrame([("07", "001", "071"), ("07", "002", "072"), ("07", "002", "072"),
                                      ("07", "003", None)], schema)
    got = sorted(tuple(r) for r in derive_constituency_map(observed, existing).collect())
    assert got == [("07", "001", "071", "existing"), ("07", "002", "072", "observed")]


def test_join_by_place_name_reports_ambiguous_names(spark):
    gaz = spark.createDataFrame([("28", "079", "Madrid"), ("28", "127", "Rozas de Madrid, Las"),
                                 ("33", "001", "Villar"), ("33", "002", "Villar")],
                                "codigo_provincia string, codigo_municipio string, municipio string")
    rows = spark.createDataFrame([("28", "LAS ROZAS DE MADRID"), ("28", "madrid"), ("33", "Villar"),
                                  ("08", "Madrid"), ("28", None)], "codigo_provincia string, municipio string")
    got = [(r["municipio"], r["codigo_municipio"], r["name_match"])
           for r in join_by_place_name(rows, gaz).orderBy("codigo_provincia", "municipio").collect()]
    assert got == [("Madrid", None, "unmatched"), (None, None, "unmatched"),
                   ("LAS ROZAS DE MADRID", "127", "matched"), ("madrid", "079", "matched"),
                   ("Villar", None, "ambiguous")]
