"""Feed profiles: the shared plan under each profile's rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from escrutinio.plans import national, regional
from escrutinio.plans.profiles import PROFILES, FeedProfile, OverseasRule, run_feed, station_feed

from .conftest import data_root


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_feed_has_a_profile():
    assert len(PROFILES) == 21
    with pytest.raises(ValueError):
        FeedProfile("x", "01", "stations", abstention="sometimes")


@pytest.mark.parametrize("feed", ["feed_aragon", "feed_provisional"])
def test_feeds_that_are_read_elsewhere_say_where(feed):
    with pytest.raises(ValueError, match="escrutinio."):
        run_feed(None, "", feed)


def test_national_profile_reproduces_the_national_feed(spark):
    root = data_root("sf0.001")
    out = run_feed(spark, root, "feed_congress")
    expected = national.turnout_rollup(spark, root)
    assert same_rows(out.info.select(*expected.columns), expected)
    votes = national.votes_rollup(spark, root)
    assert same_rows(out.votos.select(*votes.columns), votes)


def test_workbook_profile_without_overseas_codes_matches_the_workbook_feed(spark):
    root = data_root("sf0.001")
    profile = FeedProfile("plain_workbook", "99", "workbook", OverseasRule(), "strict")
    assert same_rows(run_feed(spark, root, profile).info, regional.run_regional_workbook_feed(spark, root))


def test_json_profile_matches_the_json_feed(spark):
    root = data_root("sf0.001")
    assert same_rows(run_feed(spark, root, "feed_andalucia").info, regional.run_json_feed(spark, root))


def test_overseas_codes_and_strict_policy_on_station_rows(spark):
    cols = ("tipo_eleccion string, anno string, mes string, codigo_ccaa string, codigo_provincia string, "
            "codigo_municipio string, codigo_distrito string, codigo_seccion string, codigo_mesa string, "
            "municipio string, censo_ine bigint, votos_candidaturas bigint, votos_blancos bigint, "
            "votos_nulos bigint, siglas string, denominacion string, votos bigint")
    rows = spark.createDataFrame([
        ("A", "2019", "05", "06", "39", "001", "01", "0001", "A", "x", 100, 50, 5, 5, "p", "party p", 30),
        ("A", "2019", "05", "06", "39", "001", "01", "0001", "A", "x", 100, 50, 5, 5, "q", "party q", 20),
        # An overseas municipality under this feed's rule, and a station whose votes exceed its electorate.
        ("A", "2019", "05", "06", "39", "999", "99", "0999", "A", "x", 40, 10, 0, 0, "p", "party p", 10),
        ("A", "2019", "05", "06", "39", "002", "01", "0001", "A", "x", 10, 20, 0, 0, "p", "party p", 20),
    ], cols)
    out = station_feed(rows, PROFILES["feed_cantabria"])
    prov = out.info.where("nivel = 'provincia'").first()
    assert (prov["censo_ine"], prov["votos_validos"], prov["abstenciones"]) == (110, 75, 30)
    bad = out.info.where("nivel = 'municipio' and codigo_municipio = '002'").first()
    assert bad["abstenciones"] is None
    assert out.info.where(F.col("nivel").isin("seccion", "municipio") & (F.col("codigo_municipio") == "999")).isEmpty()
    assert out.votos.where("nivel = 'ccaa'").agg(F.sum("votos")).first()[0] == 70


def test_clamp_policy_floors_stations_before_summing(spark):
    rows = spark.createDataFrame([
        ("A", "2019", "05", "05", "35", "001", "01", "0001", "A", "x", 10, 20, 0, 0, "p", "p", 20),
        ("A", "2019", "05", "05", "35", "001", "01", "0001", "B", "x", 100, 50, 0, 0, "p", "p", 50),
    ], "tipo_eleccion string, anno string, mes string, codigo_ccaa string, codigo_provincia string, "
       "codigo_municipio string, codigo_distrito string, codigo_seccion string, codigo_mesa string, "
       "municipio string, censo_ine bigint, votos_candidaturas bigint, votos_blancos bigint, "
       "votos_nulos bigint, siglas string, denominacion string, votos bigint")
    clamp = FeedProfile("clamped", "05", "stations", OverseasRule(from_code="990"), "clamp")
    negative = FeedProfile("plain", "05", "stations", OverseasRule(from_code="990"), "negative")
    got_clamp = station_feed(rows, clamp).info.where("nivel = 'seccion'").first()["abstenciones"]
    got_negative = station_feed(rows, negative).info.where("nivel = 'seccion'").first()["abstenciones"]
    assert (got_clamp, got_negative) == (50, 40)
