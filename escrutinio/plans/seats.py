"""Seats: curated seat sheets routed to elections and territories, matched to
parties, audited per allocation unit and propagated up the territory tree.

Seats are never computed from votes; they come from curated sheets. A
provincial sheet lists seats per province or constituency, a municipal
sheet per municipality. Every step is a join or an aggregate keyed by
election and territory; the lookups built from the vote data (distinct label
pairs per election and province) are reduced before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import pad_code
from ..functions.text import normalize_label
from ..operators.rollup import CCAA, MUNICIPIO, PROVINCIA
from ..session import materialize
from ..tables import read_table
from . import national as N
from . import territories as T

ELECTION = N.ELECTION
LABELS = N.LABELS
UNIT = ["sheet", "tipo_eleccion", "year", "mes", "codigo_provincia", "codigo_circunscripcion", "codigo_municipio"]
UNIT_KEY = ELECTION + ["nivel", "codigo_provincia", "codigo_circunscripcion", "codigo_municipio"]
# Election types whose seats are allocated per province or constituency, and per municipality.
PROVINCIAL_TYPES = ["G", "A"]
MUNICIPAL_TYPES = ["L"]


def clean_seat_sheets(raw: DataFrame) -> DataFrame:
    """Seat-sheet rows with codes padded, labels normalised and exact repeats removed."""
    return raw.select(
        F.trim("sheet").alias("sheet"), F.trim("tipo_eleccion").alias("tipo_eleccion"),
        F.trim("year").alias("year"), F.trim("mes").alias("mes"),
        pad_code("codigo_ccaa", 2).alias("codigo_ccaa"),
        pad_code("codigo_provincia", 2).alias("codigo_provincia"),
        F.trim("codigo_circunscripcion").alias("codigo_circunscripcion"),
        pad_code("codigo_municipio", 3).alias("codigo_municipio"),
        normalize_label("siglas").alias("siglas"), normalize_label("denominacion").alias("denominacion"),
        F.col("nrepresentantes").cast("bigint").alias("nrepresentantes"),
        F.col("representantes").cast("bigint").alias("representantes")).dropDuplicates()


def read_seat_sheets(spark: SparkSession, root: str) -> DataFrame:
    return clean_seat_sheets(read_table(spark, root, "seat_sheets"))


def summarize_sheets(sheets: DataFrame) -> DataFrame:
    """Per sheet unit: seats available (largest positive value), seats won, conflicts."""
    pos = F.when(F.col("nrepresentantes") > 0, F.col("nrepresentantes"))
    return sheets.groupBy(*UNIT).agg(
        F.max(pos).cast("bigint").alias("seats_available"),
        F.sum("representantes").cast("bigint").alias("seats_won"),
        (F.count_distinct(pos) > 1).alias("conflicting"))


def seat_sheet_summary(spark: SparkSession, root: str) -> DataFrame:
    """Seats available and seats won per unit of the curated sheets."""
    return summarize_sheets(read_seat_sheets(spark, root))


def observed_territories(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Territories with resident rows per election: provinces, constituencies, municipalities."""
    res = rows.where(~F.col("overseas")).select(*ELECTION, "codigo_ccaa", "codigo_provincia",
                                                "codigo_municipio").distinct()
    munis = T.assign_constituency(res, mapping)
    prov = munis.select(*ELECTION, "codigo_ccaa", F.lit("provincia").alias("nivel"), "codigo_provincia",
                        F.col("codigo_provincia").alias("codigo_territorio"))
    circ = munis.where(F.col("mapped")).select(
        *ELECTION, "codigo_ccaa", F.lit("circunscripcion").alias("nivel"), "codigo_provincia",
        F.col("codigo_circunscripcion").alias("codigo_territorio"))
    muni = munis.select(*ELECTION, "codigo_ccaa", F.lit("municipio").alias("nivel"), "codigo_provincia",
                        F.col("codigo_municipio").alias("codigo_territorio"))
    return prov.unionByName(circ).unionByName(muni).distinct()


def route_sheets(sheets: DataFrame) -> DataFrame:
    """Sheet rows with the level and territory code they refer to."""
    provincial = F.col("sheet") == "provincial"
    is_circ = provincial & (F.length("codigo_circunscripcion") >= 3)
    nivel = (F.when(is_circ, F.lit("circunscripcion")).when(provincial, F.lit("provincia"))
             .when(F.col("sheet") == "municipal", F.lit("municipio")))
    code = (F.when(is_circ, F.col("codigo_circunscripcion")).when(provincial, F.col("codigo_provincia"))
            .otherwise(F.col("codigo_municipio")))
    return sheets.select(F.col("tipo_eleccion"), F.col("year").alias("anno"), "mes", nivel.alias("nivel"),
                         "codigo_provincia", code.alias("codigo_territorio"), *LABELS,
                         "nrepresentantes", "representantes")


def resolve_sheets(sheets: DataFrame, observed: DataFrame) -> DataFrame:
    """Sheet rows whose election and territory occur in the vote data.

    European elections allocate seats nationally, so their seats won count as
    null. A row is kept when it carries seats available or seats won.
    """
    routed = route_sheets(sheets)
    keys = ELECTION + ["nivel", "codigo_provincia", "codigo_territorio"]
    resolved = routed.join(observed.select(*keys).distinct(), keys, "left_semi")
    won = F.when(F.col("tipo_eleccion") != "E", F.col("representantes"))
    return resolved.withColumn("representantes", won).where("nrepresentantes IS NOT NULL OR representantes IS NOT NULL")


def _station_rows(spark: SparkSession, root: str) -> DataFrame:
    return N.clean_station_rows(N.read_station_feed(spark, root))


def _mapping(spark: SparkSession, root: str) -> DataFrame:
    return T.municipality_mapping(T.read_constituency_map(spark, root))


def seat_sheet_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Seat-sheet rows routed to elections and territories observed in the vote data."""
    rows = _station_rows(spark, root)
    return resolve_sheets(read_seat_sheets(spark, root), observed_territories(rows, _mapping(spark, root)))


def vote_parties(votes: DataFrame) -> DataFrame:
    """Distinct label pairs with resident votes per election and province."""
    return votes.where(~F.col("overseas")).select(*ELECTION, "codigo_provincia", *LABELS).distinct()


def cascade_match(seats: DataFrame, parties: DataFrame,
                  scope: tuple[str, ...] = (*ELECTION, "codigo_provincia")) -> tuple[DataFrame, DataFrame]:
    """Match seat rows to vote parties: both labels, then name, then acronym.

    A tier counts only when it yields exactly one party in the ``scope``, by
    default the election and province. Returns (seats per matched party,
    unmatched rows with seats).
    """
    scope = list(scope)
    p = parties.select(*scope, *LABELS)
    by_both = p.select(*scope, "siglas", "denominacion",
                       F.col("siglas").alias("m1_s"), F.col("denominacion").alias("m1_d"))

    def unique_by(col: str, tag: str) -> DataFrame:
        return (p.where(F.col(col).isNotNull()).groupBy(*scope, col)
                .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*LABELS)).alias("m"))
                .where(F.col("n") == 1)
                .select(*scope, col, F.col("m.siglas").alias(f"{tag}_s"), F.col("m.denominacion").alias(f"{tag}_d")))

    m = (seats.join(by_both, scope + LABELS, "left")
         .join(unique_by("denominacion", "m2"), scope + ["denominacion"], "left")
         .join(unique_by("siglas", "m3"), scope + ["siglas"], "left"))
    tier1 = F.col("m1_s").isNotNull() | F.col("m1_d").isNotNull()
    tier2 = F.col("m2_s").isNotNull() | F.col("m2_d").isNotNull()
    ms = F.when(tier1, F.col("m1_s")).when(tier2, F.col("m2_s")).otherwise(F.col("m3_s"))
    md = F.when(tier1, F.col("m1_d")).when(tier2, F.col("m2_d")).otherwise(F.col("m3_d"))
    matched_any = tier1 | tier2 | F.col("m3_s").isNotNull() | F.col("m3_d").isNotNull()
    m = m.select(*scope, "siglas", "denominacion", "representantes", ms.alias("ms"), md.alias("md"),
                 matched_any.alias("matched"))
    totals = (m.where(F.col("matched"))
              .groupBy(*scope, F.col("ms").alias("siglas"), F.col("md").alias("denominacion"))
              .agg(F.sum("representantes").cast("bigint").alias("representantes")))
    unmatched = m.where(~F.col("matched") & (F.col("representantes") > 0)).select(
        *scope, *LABELS, "representantes")
    return totals, unmatched


def province_seat_rows(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else _station_rows(spark, root)
    resolved = resolve_sheets(read_seat_sheets(spark, root), observed_territories(rows, _mapping(spark, root)))
    return resolved.where((F.col("nivel") == "provincia") & (F.col("tipo_eleccion") != "E")
                          & F.col("representantes").isNotNull())


def cascade_seat_match(spark: SparkSession, root: str) -> DataFrame:
    """Seats won per election, province and matched vote party."""
    rows = _station_rows(spark, root)
    totals, _ = cascade_match(province_seat_rows(spark, root, rows), vote_parties(N.station_votes(rows)))
    return totals.select(*ELECTION, "codigo_provincia", *LABELS, "representantes")


def unmatched_seat_rows(spark: SparkSession, root: str) -> DataFrame:
    """Warning list: sheet rows with positive seats that match no vote party."""
    rows = _station_rows(spark, root)
    _, unmatched = cascade_match(province_seat_rows(spark, root, rows), vote_parties(N.station_votes(rows)))
    return unmatched


def write_cascade_warnings(spark: SparkSession, root: str, out: str) -> str:
    """Write the unmatched sheet rows with positive seats as a CSV review list."""
    unmatched_seat_rows(spark, root).write.mode("overwrite").option("header", True).csv(out)
    return out


def allocation_units(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Where seats are allocated per election (with the unit's region code).

    G and A: the constituencies of the election and province when any of its
    municipalities maps to one, else the province itself. L: municipalities.
    Other types have no units.
    """
    res = rows.where(~F.col("overseas")).select(*ELECTION, "codigo_ccaa", "codigo_provincia",
                                                "codigo_municipio").distinct()
    munis = T.assign_constituency(res, mapping)
    prov_scope = munis.where(F.col("tipo_eleccion").isin(*PROVINCIAL_TYPES))
    has_circ = prov_scope.groupBy(*ELECTION, "codigo_ccaa", "codigo_provincia").agg(
        F.bool_or("mapped").alias("has_circ"))
    circ_units = prov_scope.where(F.col("mapped")).select(
        *ELECTION, "codigo_ccaa", F.lit("circunscripcion").alias("nivel"), "codigo_provincia",
        "codigo_circunscripcion", F.lit("999").alias("codigo_municipio"))
    prov_units = has_circ.where(~F.col("has_circ")).select(
        *ELECTION, "codigo_ccaa", F.lit("provincia").alias("nivel"), "codigo_provincia",
        F.col("codigo_provincia").alias("codigo_circunscripcion"), F.lit("999").alias("codigo_municipio"))
    muni_units = munis.where(F.col("tipo_eleccion").isin(*MUNICIPAL_TYPES)).select(
        *ELECTION, "codigo_ccaa", F.lit("municipio").alias("nivel"), "codigo_provincia",
        "codigo_circunscripcion", "codigo_municipio")
    return circ_units.unionByName(prov_units).unionByName(muni_units).distinct()


def seat_allocation_units(spark: SparkSession, root: str) -> DataFrame:
    """The territories where seats are allocated for each election in the vote data."""
    return allocation_units(_station_rows(spark, root), _mapping(spark, root)).select(*UNIT_KEY)


def audit_units(units: DataFrame, summary: DataFrame, province_seats: DataFrame) -> DataFrame:
    """Seats available and won per unit with the three audit flags."""
    s = summary.select(
        "sheet", F.col("tipo_eleccion"), F.col("year").alias("anno"), "mes", "codigo_provincia",
        F.col("codigo_circunscripcion").alias("s_circ"), F.col("codigo_municipio").alias("s_muni"),
        "seats_available", F.col("seats_won").alias("sheet_won"))
    prov_sheet = s.where((F.col("sheet") == "provincial") & F.col("s_muni").isNull()).select(
        *ELECTION, "codigo_provincia", F.col("s_circ").alias("codigo_circunscripcion"),
        F.col("seats_available").alias("avail_p"))
    muni_sheet = s.where(F.col("sheet") == "municipal").select(
        *ELECTION, "codigo_provincia", F.col("s_muni").alias("codigo_municipio"),
        F.col("seats_available").alias("avail_m"), F.col("sheet_won").alias("won_m"))
    won_p = province_seats.groupBy(*ELECTION, "codigo_provincia").agg(
        F.sum("representantes").alias("won_p"))
    # Each unit looks up only the sheet of its own level: the lookup key is null for other levels.
    is_muni = F.col("nivel") == "municipio"
    keyed = units.withColumn("__circ", F.when(~is_muni, F.col("codigo_circunscripcion"))).withColumn(
        "__muni", F.when(is_muni, F.col("codigo_municipio")))
    u = (keyed.join(prov_sheet.withColumnRenamed("codigo_circunscripcion", "__circ"),
                    ELECTION + ["codigo_provincia", "__circ"], "left")
         .join(muni_sheet.withColumnRenamed("codigo_municipio", "__muni"),
               ELECTION + ["codigo_provincia", "__muni"], "left")
         .join(won_p, ELECTION + ["codigo_provincia"], "left"))
    avail = F.when(is_muni, F.col("avail_m")).otherwise(F.col("avail_p"))
    won = F.coalesce(F.when(is_muni, F.col("won_m")).when(F.col("nivel") == "provincia", F.col("won_p")),
                     F.lit(0))
    out = u.select(*[c for c in units.columns], avail.cast("bigint").alias("seats_available"),
                   won.cast("bigint").alias("seats_won"))
    invalid = F.col("seats_available").isNull() | (F.col("seats_available") <= 0)
    return out.select(
        *out.columns, invalid.alias("invalid_available"), (F.col("seats_won") <= 0).alias("absent_won"),
        (~invalid & (F.col("seats_available") != F.col("seats_won"))).alias("mismatched"))


def town_labels(rows: DataFrame) -> DataFrame:
    """Label pairs per election and municipality: the part of the station feed that seats need.

    ``resident`` tells whether any row is a resident one, ``overseas`` whether no
    station gives the pair resident votes.
    """
    stations = rows.groupBy(*N.STATION, *LABELS).agg(F.bool_or("overseas").alias("away"), F.bool_and("overseas").alias("all_away"))
    return stations.groupBy(*ELECTION, "codigo_ccaa", "codigo_provincia", "codigo_municipio", *LABELS).agg(
        F.bool_or(~F.col("all_away")).alias("resident"), F.bool_and("away").alias("overseas"))


def _audit(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Audited units, seats per matched party, and the label pairs of each municipality; the station feed is read once."""
    labels = materialize(town_labels(_station_rows(spark, root)))
    rows = labels.where("resident").withColumn("overseas", F.lit(False))
    mapping = _mapping(spark, root)
    sheets = read_seat_sheets(spark, root)
    units = allocation_units(rows, mapping)
    resolved = resolve_sheets(sheets, observed_territories(rows, mapping))
    prov_rows = resolved.where((F.col("nivel") == "provincia") & (F.col("tipo_eleccion") != "E")
                               & F.col("representantes").isNotNull())
    totals, _ = cascade_match(prov_rows, vote_parties(labels))
    audit = audit_units(units, summarize_sheets(sheets), totals)
    return audit, totals, labels


def seat_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of seats per allocation unit: invalid, absent and mismatched."""
    audit, _, _ = _audit(spark, root)
    return audit.select(*UNIT_KEY, "seats_available", "seats_won", "invalid_available", "absent_won",
                        "mismatched")


def pending_seat_lists(spark: SparkSession, root: str) -> DataFrame:
    """Work lists of seat-sheet entries still missing or wrong, in one table.

    ``lista`` is nrepresentantes_prov / nrepresentantes_muni (units with no
    positive seats-available entry) or representantes_prov /
    representantes_muni (every vote party of a unit whose seats won are
    missing, not positive, or differ from the seats available).
    """
    audit, _, labels = _audit(spark, root)
    side = F.when(F.col("nivel") == "municipio", F.lit("muni")).otherwise(F.lit("prov"))
    nrep = audit.where(F.col("invalid_available")).select(
        F.concat(F.lit("nrepresentantes_"), side).alias("lista"), *UNIT_KEY,
        F.lit(None).cast("string").alias("siglas"), F.lit(None).cast("string").alias("denominacion"),
        "seats_available", "seats_won")
    bad_won = audit.where(F.col("absent_won") | F.col("mismatched"))
    res_votes = labels.where(~F.col("overseas"))
    parties_prov = res_votes.select(*ELECTION, "codigo_provincia", *LABELS).distinct()
    parties_muni = res_votes.select(*ELECTION, "codigo_provincia", "codigo_municipio", *LABELS).distinct()
    rep_prov = bad_won.where(F.col("nivel") != "municipio").join(
        parties_prov, ELECTION + ["codigo_provincia"]).select(
        F.lit("representantes_prov").alias("lista"), *UNIT_KEY, *LABELS, "seats_available", "seats_won")
    rep_muni = bad_won.where(F.col("nivel") == "municipio").join(
        parties_muni, ELECTION + ["codigo_provincia", "codigo_municipio"]).select(
        F.lit("representantes_muni").alias("lista"), *UNIT_KEY, *LABELS, "seats_available", "seats_won")
    return nrep.unionByName(rep_prov).unionByName(rep_muni)


class MissingVoteRow(RuntimeError):
    """An ancestor received seats for a party it has no vote row for."""


def unit_territory_key(units: DataFrame) -> DataFrame:
    """The territory-tree key (tipo, codigo_completo, codigo_circunscripcion) of each unit."""
    is_muni = F.col("nivel") == "municipio"
    completo = F.concat("codigo_ccaa", "codigo_provincia", F.when(is_muni, F.col("codigo_municipio"))
                        .otherwise(F.lit("999")), F.lit("99"), F.lit("9999"))
    circ = F.when(F.col("nivel") == "provincia", F.lit("99")).otherwise(F.col("codigo_circunscripcion"))
    return units.withColumn("tipo", F.col("nivel")).withColumn("codigo_completo", completo).withColumn(
        "unit_circ", circ)


def propagate_seats(audit: DataFrame, unit_party_seats: DataFrame, closure: DataFrame,
                    turnout: DataFrame, votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copy unit seat totals to every complete ancestor, per unit and per party.

    An ancestor is complete when it has a turnout row and every allocation
    unit below it passes the audit. Its seats available become the sum over
    its units, and each party's seats the sum of its positive unit seats.
    Raises ``MissingVoteRow`` when such an ancestor has no vote row for a
    party that won seats below it.
    """
    keyed = unit_territory_key(audit)
    ok = ~(F.col("invalid_available") | F.col("absent_won") | F.col("mismatched"))
    c = closure.select(F.col("tipo").alias("__t"), F.col("codigo_completo").alias("__cc"),
                       F.col("codigo_circunscripcion").alias("__circ"), "ancestor_tipo",
                       "ancestor_codigo_completo")
    anc = keyed.join(c, (keyed["tipo"] == c["__t"]) & (keyed["codigo_completo"] == c["__cc"])
                     & (keyed["unit_circ"] == c["__circ"])).select(
        *ELECTION, "codigo_provincia", "codigo_circunscripcion", "codigo_municipio", "nivel",
        "seats_available", ok.alias("ok"), "ancestor_tipo", "ancestor_codigo_completo")
    with_turnout = turnout.select(*ELECTION, F.col("nivel").alias("ancestor_tipo"), F.concat(
        *N.CODES).alias("ancestor_codigo_completo")).distinct()
    complete = anc.groupBy(*ELECTION, "ancestor_tipo", "ancestor_codigo_completo").agg(
        F.bool_and("ok").alias("complete"),
        F.sum("seats_available").cast("bigint").alias("nrepresentantes")).where(F.col("complete"))
    complete = complete.join(with_turnout, ELECTION + ["ancestor_tipo", "ancestor_codigo_completo"], "left_semi")
    unit_keys = ["codigo_provincia", "codigo_circunscripcion", "codigo_municipio", "nivel"]
    party = unit_party_seats.where(F.col("representantes") > 0).join(
        anc.select(*ELECTION, *unit_keys, "ancestor_tipo", "ancestor_codigo_completo"), ELECTION + unit_keys)
    party = party.join(complete.select(*ELECTION, "ancestor_tipo", "ancestor_codigo_completo"),
                       ELECTION + ["ancestor_tipo", "ancestor_codigo_completo"], "left_semi")
    party_totals = party.groupBy(*ELECTION, "ancestor_tipo", "ancestor_codigo_completo", *LABELS).agg(
        F.sum("representantes").cast("bigint").alias("representantes"))
    vote_keys = votes.select(*ELECTION, F.col("nivel").alias("ancestor_tipo"),
                             F.concat(*N.CODES).alias("ancestor_codigo_completo"), *LABELS).distinct()
    from ..operators.relational import null_safe_join
    missing = null_safe_join(party_totals, vote_keys, ELECTION + ["ancestor_tipo", "ancestor_codigo_completo"]
                             + LABELS, "left_anti").limit(10).collect()
    if missing:
        raise MissingVoteRow("ancestors without a vote row for a party with seats: " + "; ".join(
            f"{r['tipo_eleccion']}{r['anno']}{r['mes']} {r['ancestor_tipo']} {r['ancestor_codigo_completo']} "
            f"{r['siglas']}/{r['denominacion']}" for r in missing))
    return complete.drop("complete"), party_totals


def unit_party_seats(audit_totals: DataFrame, sheets: DataFrame, units: DataFrame) -> DataFrame:
    """Seats won per allocation unit and party: province units from the label match,
    municipal units from the municipal sheet."""
    prov = units.where(F.col("nivel") == "provincia").join(audit_totals, ELECTION + ["codigo_provincia"]).select(
        *ELECTION, "codigo_provincia", "codigo_circunscripcion", "codigo_municipio", "nivel", *LABELS,
        "representantes")
    muni_sheet = sheets.where((F.col("sheet") == "municipal") & F.col("representantes").isNotNull()).select(
        "tipo_eleccion", F.col("year").alias("anno"), "mes", "codigo_provincia", "codigo_municipio", *LABELS,
        "representantes").groupBy(*ELECTION, "codigo_provincia", "codigo_municipio", *LABELS).agg(
        F.sum("representantes").alias("representantes"))
    muni = units.where(F.col("nivel") == "municipio").join(
        muni_sheet, ELECTION + ["codigo_provincia", "codigo_municipio"]).select(
        *ELECTION, "codigo_provincia", "codigo_circunscripcion", "codigo_municipio", "nivel", *LABELS,
        "representantes")
    return prov.unionByName(muni)


def seat_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Seat totals copied to complete ancestors: one row per ancestor (party null)
    with seats available, plus one row per ancestor and party with seats won."""
    audit, totals, _ = _audit(spark, root)
    rows = _station_rows(spark, root)
    sheets = read_seat_sheets(spark, root)
    units = audit.select(*UNIT_KEY)
    territories = T.build_territories(rows.where(~F.col("overseas")).select(*N.CODES).distinct(), T.read_constituency_map(spark, root))
    # Seats are given to municipalities and above, so the levels below stay out.
    closure = materialize(T.ancestor_closure_of(T.parent_edges(materialize(territories.where(~F.col("tipo").isin("distrito", "seccion"))))))
    levels = (MUNICIPIO, PROVINCIA, CCAA)
    turnout, votes = N.stored_facts(rows, levels, levels)
    complete, party = propagate_seats(audit, unit_party_seats(totals, sheets, units), closure, turnout, votes)
    return (complete.select(*ELECTION, "ancestor_tipo", "ancestor_codigo_completo",
                            F.lit(None).cast("string").alias("siglas"),
                            F.lit(None).cast("string").alias("denominacion"),
                            F.col("nrepresentantes").alias("seats"))
            .unionByName(party.select(*ELECTION, "ancestor_tipo", "ancestor_codigo_completo", *LABELS,
                                      F.col("representantes").alias("seats"))))
