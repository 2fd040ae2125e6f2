"""The national feed job publishes its outputs, and running it again replaces them."""

from __future__ import annotations

from escrutinio.plans import national

from .conftest import data_root


def test_national_feed_is_published_twice_with_the_same_rows(spark, tmp_path):
    root = data_root("sf0.001")
    for _ in range(2):
        paths = national.write_national_feed(spark, root, str(tmp_path))
    info = spark.read.option("basePath", paths["info"]).parquet(paths["info"])
    assert info.count() == national.turnout_rollup(spark, root).count()
    votes = spark.read.parquet(paths["votos"])
    assert votes.where("siglas IS NULL AND denominacion IS NULL").isEmpty()
    assert votes.count() == national.votes_rollup(spark, root).where("siglas IS NOT NULL OR denominacion IS NOT NULL").count()
    apart = spark.read.parquet(paths["sin_partido"])
    assert not apart.isEmpty() and apart.where("siglas IS NOT NULL OR denominacion IS NOT NULL").isEmpty()
