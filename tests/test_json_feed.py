"""JSON responses: parsing, latest fetch per URL and overseas subtraction on hand-made bodies."""

from __future__ import annotations

import datetime as dt
import json

from escrutinio.plans.regional import json_turnout, json_votes, response_counts, usable_responses


def body(muni, censo, votantes, blancos, nulos, votos):
    # Made-up service response for the test.
    return json.dumps({"idescrutinio": {"eleccion": {"clave": "A2022", "valor": "x"},
                                        "provincia": {"clave": "04", "valor": "x"},
                                        "municipio": {"clave": muni, "valor": "x"}},
                       "censo": censo, "votantes": votantes, "blancos": blancos, "nulos": nulos,
                       "votos": [{"conjunto": f"{s} - Party {s}", "numvotos": n} for s, n in votos]})


def test_json_feed_subtracts_overseas_and_keeps_unknown_municipalities(spark):
    t = dt.datetime(2022, 6, 19, 22, 0)
    rows = [
        (1, "u1", t, 200, body("001", 100, 60, 2, 3, [("AA", 30), ("BB", 25)])),
        # A later fetch of the same URL wins.
        (2, "u1", t + dt.timedelta(minutes=5), 200, body("001", 100, 70, 2, 3, [("AA", 40), ("BB", 25)])),
        (3, "u2", t, 200, body(None, 50, 20, 1, 1, [("AA", 18)])),
        (4, "u3", t, 200, body("901", 30, 10, 0, 1, [("AA", 9)])),
        (5, "u4", t, 503, "<html>unavailable</html>"),
        (6, "u5", t, 200, body("002", 40, 30, 1, 1, [("AA", 28)])[:25]),
    ]
    responses = spark.createDataFrame(rows, "response_id bigint, url string, fetched_at timestamp, "
                                            "http_status int, body string")
    counts = response_counts(responses).first()
    assert (counts["usable"], counts["skipped"]) == (4, 2)
    usable = usable_responses(responses)
    info = {(r["nivel"], r["codigo_municipio"]): (r["censo_ine"], r["votos_validos"], r["abstenciones"])
            for r in json_turnout(usable).collect()}
    assert info[("municipio", "001")] == (100, 67, 30)
    assert info[("municipio", None)] == (50, 19, 30)
    assert ("municipio", "901") not in info
    assert info[("provincia", "999")] == (150, 86, 60)
    assert info[("ccaa", "999")] == (150, 86, 60)
    votes = {(r["nivel"], r["codigo_municipio"], r["siglas"]): r["votos"] for r in json_votes(usable).collect()}
    assert votes[("provincia", "999", "AA")] == 58
    assert votes[("municipio", None, "AA")] == 18
