"""Jobs write what they leave out, and stop with a full list; small rows are made up for the test."""

from __future__ import annotations

import pytest

from escrutinio.plans import elections

from .conftest import data_root


def test_elections_and_unreadable_dates_are_written(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path)
    elections.write_elections_dimension(spark, root, out)
    table, review = (spark.read.parquet(f"{out}/{name}") for name in ("elecciones", "revision_fechas"))
    assert table.exceptAll(elections.elections_dimension(spark, root)).isEmpty() and table.count()
    assert review.count() == elections.spanish_date_parse(spark, root).where("fecha_parsed IS NULL").count() > 0
