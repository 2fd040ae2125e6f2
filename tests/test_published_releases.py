"""Releases stay whole when a job stops, damage is found, and changes between releases are listed.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from escrutinio.plans import changes, national

from .conftest import data_root

KEYS = {"votes": ["election", "place"], "places": ["place"]}
PARTS = {"votes": "election"}


def tables(spark, extra=0):
    votes = spark.range(60).select((F.col("id") % 3).alias("election"), F.col("id").alias("place"), (F.col("id") + extra).alias("votes"),
                                   F.when(F.col("id") > 5, F.lit("x")).alias("note"))
    return {"votes": votes, "places": votes.select("place", F.lit(None).cast("string").alias("name")), "nothing": votes.where("false")}


def test_changes_between_moments_follow_their_laws(spark):
    root = data_root("sf0.01")
    there = changes.release_changes(spark, root).cache()
    swap = F.expr("CASE cambio WHEN 'added' THEN 'removed' WHEN 'removed' THEN 'added' ELSE cambio END")
    back = changes.release_changes(spark, root, changes.NEW_RELEASE, changes.OLD_RELEASE).select(
        *changes.FACT, swap.alias("cambio"), F.col("votos_despues").alias("votos_antes"), F.col("votos_antes").alias("votos_despues"))
    assert there.count() and there.exceptAll(back).isEmpty() and back.exceptAll(there).isEmpty()
    assert changes.release_changes(spark, root, changes.NEW_RELEASE, changes.NEW_RELEASE).isEmpty()
    # From nothing to all rows, every fact is added.
    everything = changes.release_changes(spark, root, "1900-01-01 00:00:00", "2100-01-01 00:00:00")
    facts = national.votes_rollup(spark, root)
    assert everything.select(*changes.FACT, F.col("votos_despues").alias("votos")).exceptAll(facts).isEmpty()
    assert everything.where("cambio <> 'added'").isEmpty() and everything.count() == facts.count()
