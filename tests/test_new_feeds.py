"""Election-night files, stations with named municipalities, vote swings and incidents.

All results and place names in the small rows are made up for the tests.
"""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from escrutinio.plans import  quality
from escrutinio.plans.swing import share_changes

from .conftest import data_root


def save(spark, root, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_swing_counts_parties_of_either_election(spark):
    place = ("01", "01", "001")
    turnout = spark.createDataFrame([("G", "2015", "12", *place, 100), ("G", "2016", "06", *place, 200), ("L", "2016", "01", *place, 5)],
                                    "tipo_eleccion string, anno string, mes string, codigo_ccaa string, codigo_provincia string, "
                                    "codigo_municipio string, votos_validos bigint")
    votes = spark.createDataFrame([("G", "2015", "12", *place, "a", None, 50), ("G", "2016", "06", *place, "a", None, 50),
                                   ("G", "2015", "12", *place, "old", "o", 10), ("G", "2016", "06", *place, "new", "n", 20)],
                                  "tipo_eleccion string, anno string, mes string, codigo_ccaa string, codigo_provincia string, "
                                  "codigo_municipio string, siglas string, denominacion string, votos bigint")
    got = {(r["anno"], r["siglas"], r["share"], r["previous_share"], r["swing"]) for r in share_changes(votes, turnout).collect()}
    assert got == {("2016", "a", 0.25, 0.5, -0.25), ("2016", "old", 0.0, 0.1, -0.1), ("2016", "new", 0.1, 0.0, 0.1)}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_incident_summary_adds_up(spark, sample):
    root = data_root(sample)
    rows = {r["rule"]: r for r in quality.incident_summary(spark, root).collect()}
    total = rows.pop("total")
    assert total["puesto"] is None and sorted(r["puesto"] for r in rows.values()) == list(range(1, len(rows) + 1))
    assert total["n_grupos"] == sum(r["n_grupos"] for r in rows.values())
    assert total["n_casos"] == sum(r["n_casos"] for r in rows.values())
    by_hand = duckdb.sql(f"SELECT count(*) FROM '{root}/curation_log.parquet' WHERE rule <> 'party_override'").fetchall()[0][0]
    assert total["n_grupos"] == by_hand + quality.incident_detection(spark, root).agg(F.count("*")).first()[0]
