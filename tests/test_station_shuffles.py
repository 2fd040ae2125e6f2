"""Station rows cross the network once, in parts that grow in number with the feed."""

from __future__ import annotations

import pytest

from escrutinio.plans import national as N
from escrutinio.plans import changes, quality, swing
from tests.conftest import data_root


@pytest.mark.parametrize("grouped", [N.station_votes, N.station_figures])
def test_cleaned_rows_are_grouped_where_they_are(spark, grouped):
    rows = N.clean_station_rows(N.read_station_feed(spark, data_root("sf0.001")))
    assert grouped(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_parts_grow_with_the_feed(spark, monkeypatch):
    raw = N.read_station_feed(spark, data_root("sf0.001"))
    expected = sorted(map(str, N.station_votes(N.clean_station_rows(raw)).collect()))
    monkeypatch.setattr(N, "ROWS_PER_TASK", raw.count() // 5)
    votes = N.station_votes(N.clean_station_rows(raw.union(raw)))
    assert votes.rdd.getNumPartitions() >= 10
    assert sorted(map(str, votes.collect())) == expected


def test_repeated_keys_are_counted_in_parts_that_grow_with_the_feed(spark, monkeypatch):
    root = data_root("sf0.001")
    expected = sorted(map(str, quality.duplicate_key_check(spark, root).collect()))
    monkeypatch.setattr(N, "ROWS_PER_TASK", N.read_station_feed(spark, root).count() // 20)
    counts = quality.duplicate_key_check(spark, root)
    assert sorted(map(str, counts.collect())) == expected
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert ", 21), REPARTITION_BY_NUM" in plan or ", 20), REPARTITION_BY_NUM" in plan


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_section_facts_are_not_moved_again_for_the_levels_above(spark):
    root = data_root("sf0.001")
    assert exchanges(N.votes_rollup(spark, root).where("nivel = 'seccion'")) == 1
    assert exchanges(N.turnout_rollup(spark, root).where("nivel = 'seccion'")) == 1


def test_station_totals_need_no_join(spark):
    assert exchanges(N.station_group_totals(spark, data_root("sf0.001"))) == 1


def test_stored_facts_are_the_facts_of_one_pass(spark):
    rows = N.clean_station_rows(N.read_station_feed(spark, data_root("sf0.001")))
    turnout, votes = N.stored_facts(rows)
    for stored, facts in ((turnout, N.turnout_facts(N.station_figures(rows))), (votes, N.vote_facts(N.station_votes(rows)))):
        assert exchanges(stored) == 0
        assert stored.columns == facts.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, facts.collect()))


def reads_the_feed(df):
    return any("station_results" in file for file in df.inputFiles())


def test_releases_are_compared_in_parts_that_grow_with_the_feed(spark, monkeypatch):
    root = data_root("sf0.001")
    expected = sorted(map(str, changes.release_changes(spark, root).collect()))
    monkeypatch.setattr(N, "ROWS_PER_TASK", N.read_station_feed(spark, root).count() // 20)
    compared = changes.release_changes(spark, root)
    assert compared.rdd.getNumPartitions() >= 20
    assert sorted(map(str, compared.collect())) == expected


def test_vote_swing_stores_the_facts_of_one_pass(spark):
    assert not reads_the_feed(swing.vote_swing(spark, data_root("sf0.001")))
