"""Leaders of election night: any order of files, late corrections and restarts give the batch result.

The station rows are made up for the test.
"""

from __future__ import annotations

import random

import pytest

from escrutinio.streaming import leaders

COLUMNS = ["codigo_ccaa", "codigo_provincia", "codigo_municipio", "codigo_distrito", "codigo_seccion", "codigo_mesa", "siglas", "denominacion", "votos"]
SCHEMA = ", ".join(f"{c} string" for c in ["source_file", *COLUMNS, "censo", "total_votantes", "abstencion", "votos_blanco", "votos_nulos"])
LEVELS = {"seccion": 5, "municipio": 3, "provincia": 2, "ccaa": 1}
TOPS = ["99", "99", "999", "99", "9999"]


def station_rows():
    pick, rows = random.Random(9), []
    for _ in range(400):
        place = (pick.choice(["01", "2", "77"]), pick.choice(["04", "5"]), pick.choice(["1", "002"]), "01", pick.choice(["1", "0002"]), pick.choice("AB"))
        label = pick.choice([("A", "Alpha"), (" a", "alpha "), ("B", None), (None, "Gamma"), (None, None), ("D", "Delta")])
        rows.append((*place, *label, pick.choice([None, "0", "5", "7", "12", "x"])))
    return rows


def by_force(rows):
    regions = {"01": "11", "02": "12"}
    best, stations = {}, set()
    for ccaa, province, town, district, section, table, s, d, votes in rows:
        region = regions.get(ccaa.zfill(2))
        if region is None or (s is None and d is None):
            continue
        station = (region, province.zfill(2), town.zfill(3), district, section.zfill(4), table)
        stations.add(station)
        if votes is not None and votes.isdigit():
            party = (station, s and s.strip().lower(), d and d.strip().lower())
            best[party] = max(int(votes), best.get(party, 0))
    result = {}
    for level, kept in LEVELS.items():
        for place in {s[:kept] for s in stations}:
            totals = {}
            for (station, s, d), votes in best.items():
                if station[:kept] == place:
                    totals[s, d] = totals.get((s, d), 0) + votes
            order = sorted(totals, key=lambda p: (-totals[p], p[0] is None, p[0] or "", p[1] is None, p[1] or ""))
            lead = (None, None, None)
            if order and totals[order[0]] > 0:
                lead = (*order[0], totals[order[0]] - (totals[order[1]] if len(order) > 1 else 0))
            result[(level, *place, *TOPS[kept:])] = (sum(s[:kept] == place for s in stations), sum(totals.values()), *lead)
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_files_in_any_order_with_restarts(spark, tmp_path, seed):
    rows = station_rows()
    spark.createDataFrame([("01", "11"), ("2", "12")], "codigo_ccaa string, codigo_ccaa_ine string").write.parquet(f"{tmp_path}/region_codes.parquet")
    shuffled = rows + rows[:50]
    random.Random(seed).shuffle(shuffled)
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    for first in range(0, len(shuffled), 150):  # each call is a restart with one more file
        part = [("f", *r, "1", "1", None, "0", "0") for r in shuffled[first:first + 150]]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        leaders.follow_stations(spark, landing, str(tmp_path), work, files_per_trigger=1)
    leaders.follow_stations(spark, landing, str(tmp_path), work)  # nothing new
    found = {tuple(r)[:6]: tuple(r)[6:] for r in leaders.leaders(spark.read.parquet(f"{work}/differences")).collect()}
    assert found == by_force(rows)
    assert spark.read.parquet(f"{work}/unknown_region").count() == sum(r[0] == "77" for r in shuffled)
