"""Three-tier label matching of seat rows to vote parties."""

from __future__ import annotations

from escrutinio.plans.seats import cascade_match

SCOPE = "tipo_eleccion string, anno string, mes string, codigo_provincia string, "


def test_cascade_match_tiers(spark):
    parties = spark.createDataFrame([
        ("G", "2019", "04", "28", "pp", "partido popular"),
        ("G", "2019", "04", "28", "psoe", "partido socialista"),
        ("G", "2019", "04", "28", "vox", "vox"),
        ("G", "2019", "04", "28", "cs", "ciudadanos"),
        ("G", "2019", "04", "28", "cs", "ciudadanos de cataluña"),
        ("G", "2019", "04", "28", None, "sin siglas"),
    ], SCOPE + "siglas string, denominacion string")
    seats = spark.createDataFrame([
        ("G", "2019", "04", "28", "pp", "partido popular", 1),        # both labels
        ("G", "2019", "04", "28", "psoe-x", "partido socialista", 1),  # name only
        ("G", "2019", "04", "28", "vox", "vox españa", 1),             # acronym only
        ("G", "2019", "04", "28", "cs", "cs otra", 2),                 # acronym is ambiguous
        ("G", "2019", "04", "28", "nada", "nadie", 3),                 # no match, positive seats
        ("G", "2019", "04", "28", "pp", "partido popular", 2),
    ], SCOPE + "siglas string, denominacion string, representantes bigint")
    totals, unmatched = cascade_match(seats, parties)
    got = {(r["siglas"], r["denominacion"]): r["representantes"] for r in totals.collect()}
    assert got == {("pp", "partido popular"): 3, ("psoe", "partido socialista"): 1, ("vox", "vox"): 1}
    assert sorted((r["siglas"], r["representantes"]) for r in unmatched.collect()) == [("cs", 2), ("nada", 3)]


def test_audit_units_reads_only_the_sheet_of_the_unit_level(spark):
    from escrutinio.plans.seats import audit_units
    units = spark.createDataFrame([
        ("G", "2019", "04", "01", "provincia", "28", "28", "999"),
        ("L", "2019", "05", "01", "municipio", "28", "28", "079"),
    ], "tipo_eleccion string, anno string, mes string, codigo_ccaa string, nivel string, "
       "codigo_provincia string, codigo_circunscripcion string, codigo_municipio string")
    summary = spark.createDataFrame([
        ("provincial", "G", "2019", "04", "28", "28", None, 37, 0),
        # A municipal row coded 999 (the province sentinel) must not attach to the province unit.
        ("municipal", "G", "2019", "04", "28", "28", "999", 5, 5),
        ("municipal", "G", "2019", "04", "28", "281", "999", 4, 4),
        ("municipal", "L", "2019", "05", "28", "28", "079", 57, 57),
        # A provincial row must not attach to the municipal unit through the shared constituency code.
        ("provincial", "L", "2019", "05", "28", "28", None, 9, 0),
    ], "sheet string, tipo_eleccion string, year string, mes string, codigo_provincia string, "
       "codigo_circunscripcion string, codigo_municipio string, seats_available bigint, seats_won bigint")
    won = spark.createDataFrame([("G", "2019", "04", "28", "pp", "pp", 37)],
                                SCOPE + "siglas string, denominacion string, representantes bigint")
    got = sorted((r["nivel"], r["seats_available"], r["seats_won"], r["mismatched"])
                 for r in audit_units(units, summary, won).collect())
    assert got == [("municipio", 57, 57, False), ("provincia", 37, 37, False)]
