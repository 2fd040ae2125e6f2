"""The ordered vote download and the winners of territories; the small rows are made up for the test."""

from __future__ import annotations

import math

from escrutinio.plans import winners

TEXTS = ["anno", "mes", "tipo_eleccion", "codigo_ccaa", "codigo_provincia", "codigo_municipio", "codigo_distrito", "codigo_seccion", "nivel"]


def test_winners_leads_and_disproportion(spark):
    place = ("G", "2019", "04", "provincia", "01", "04", "999", "99", "9999")
    other = (*place[:5], "05", *place[6:])
    alone = (*place[:5], "06", *place[6:])
    rows = [(*place, "b", "x", 40, 3), (*place, "a", None, 40, 1), (*place, "a", "z", 40, 0), (*place, "c", "c", 0, 0),
            (*other, None, "n", 30, 0), (*other, "q", "q", 10, 0), (*alone, "q", "q", 5, 2)]
    schema = ", ".join(f"{c} string" for c in [*winners.TERRITORY, "siglas", "denominacion"]) + ", votos bigint, representantes bigint"
    found = {r["codigo_provincia"]: r for r in winners.winners(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r["siglas"], r["denominacion"], round(r["ventaja"], 9)) for k, r in found.items()} == {
        "04": ("a", "z", 0.0), "05": (None, "n", 0.5), "06": ("q", "q", 1.0)}
    assert math.isclose(found["04"]["partidos_efectivos"], 3) and math.isclose(found["05"]["partidos_efectivos"], 1 / (0.75 ** 2 + 0.25 ** 2))
    gaps = [1 / 3 - 3 / 4, 1 / 3 - 1 / 4, 1 / 3]
    assert math.isclose(found["04"]["desproporcion"], math.sqrt(sum(g * g for g in gaps) / 2))
    assert found["05"]["desproporcion"] is None and found["06"]["desproporcion"] == 0
