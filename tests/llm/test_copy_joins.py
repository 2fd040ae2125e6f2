"""Joins of near-copy removal hold as many rows as there are texts, so none may pass through the driver."""

from __future__ import annotations

from escrutinio.llm import simhash


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_links_of_fingerprints_are_not_broadcast(spark):
    prints = spark.createDataFrame([(0b0,), (0b11,), (0b1111,), (1 << 40,)], "fingerprint long")
    links = simhash.links(prints)
    assert "BroadcastExchange" not in planned(links)
    roots = {r["node"]: r["root"] for r in simhash.connected(links).collect()}
    assert roots == {0b11: 0, 0b1111: 0, 1 << 40: 0}


def test_components_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, None)], "doc_id long, text string")
    found = simhash.components(docs)
    assert "BroadcastExchange" not in planned(found)
    assert {r["id"]: r["component"] for r in found.collect()} == {1: 1, 2: 1, 3: 3}


def test_removal_of_copies_is_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, None), (3, None)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs)
    assert "BroadcastExchange" not in planned(kept)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
