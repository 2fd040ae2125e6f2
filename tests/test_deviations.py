"""Distances of stations from their municipality, against a statement that compares every party."""

from __future__ import annotations

import pytest

from escrutinio.plans import deviations, reference_sql

from .conftest import data_root, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_distances_equal_the_statement(spark, sample):
    root = data_root(sample)
    columns, rows = rows_of_duckdb(root, reference_sql.DEVIATING_STATIONS_SQL)
    found = deviations.deviating_stations(spark, root)
    assert found.columns == columns
    expected = {row[:-1]: row[-1] for row in rows}
    got = {row[:-1]: row[-1] for row in rows_of_spark(found)}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 2e-6 for k in got)


def test_station_rows_are_shuffled_once(spark):
    found = deviations.deviating_stations(spark, data_root("sf0.001"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1
