"""Seats in facts, seats recalculated from votes, named territories, gap checks and the full release.

All votes, parties and places in the small rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from escrutinio.plans import named_territories, reference_gaps, seats, territories

from .conftest import data_root

VOTES = ("tipo_eleccion string, anno string, mes string, nivel string, codigo_ccaa string, codigo_provincia string, "
         "codigo_municipio string, siglas string, denominacion string, votos bigint")
SHEETS = ("sheet string, tipo_eleccion string, year string, mes string, codigo_ccaa string, codigo_provincia string, "
          "codigo_circunscripcion string, codigo_municipio string, siglas string, denominacion string, "
          "nrepresentantes bigint, representantes bigint")


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_named_territories_form_a_tree(spark, sample):
    root = data_root(sample)
    table = named_territories.named_territories(spark, root).cache()
    rows = {r["id"]: r for r in table.collect()}
    assert len(rows) == table.count()
    up = {"seccion": {"distrito"}, "distrito": {"municipio"}, "municipio": {"circunscripcion", "provincia"},
          "circunscripcion": {"provincia", "ccaa"}, "provincia": {"ccaa"}}
    for r in rows.values():
        if r["parent_id"] is not None:
            assert rows[r["parent_id"]]["tipo"] in up[r["tipo"]] and rows[r["parent_id"]]["codigo_ccaa"] == r["codigo_ccaa"]
    known = territories.territories_table(spark, root)
    assert known.join(table, territories.TERRITORY_COLUMNS, "left_anti").isEmpty()


def test_place_names_are_kept_as_written(spark, tmp_path):
    spark.createDataFrame([("4", None, "Zeta"), ("04", None, "Alta, La"), ("4", "7", None), ("04", "8", " Two "), ("04", "8", None),
                           ("04", "999", "abroad")], "codigo_provincia string, codigo_municipio string, nombre string"
                          ).write.parquet(f"{tmp_path}/place_names.parquet")
    got = {tuple(r) for r in named_territories.place_names(spark, str(tmp_path)).collect()}
    assert got == {("04", "999", "Alta, La"), ("04", "007", "04007"), ("04", "008", " Two ")}


def test_gap_counts_match_their_list(spark):
    root = data_root("sf0.001")
    listed = Counter(r["rule"] for r in reference_gaps.reference_gaps(spark, root).collect())
    counted = {r["rule"]: r["violations"] for r in reference_gaps.reference_gap_checks(spark, root).collect()}
    assert counted == {rule: listed[rule] for rule in reference_gaps.RULES}
