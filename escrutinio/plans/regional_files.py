"""Regional results delivered as text tables, each region with headers and codes of its own.

A landing area has one folder per feed, named as its profile (``feed_aragon``...). All
files are loaded together, whatever their encoding, delimiter and columns: headers
become one vocabulary, and what a region leaves out is found elsewhere in the row.

* The year stands in a column, in the election's code or in the path.
* Codes are columns of their own or parts of a packed station or municipality code.
* Turnout, votes and turnout counts of the day share a table or have one each; a
  station's rows of all tables meet in one aggregate.
* A municipality without stations enters at its own level. Where both are delivered, its
  stations count and its summary does not.

The profile then says who voted overseas and how strictly abstention is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import CODE_WIDTHS, pad_code
from ..functions.numbers import parse_int, parse_locale_number, truncate_to_long
from ..functions.text import normalize_label
from ..operators.reshape import scrub_abstention, snake_case
from ..operators.rollup import rollup_levels
from ..sinks.files import write_parquet_table
from ..sources.layouts import load_landing
from .profiles import PROFILES

#: Feeds that arrive as text tables.
FEEDS = tuple(name for name, profile in PROFILES.items() if profile.layout == "text_tables")
#: Province of regions that have one only and leave its code out.
ONLY_PROVINCE = {"17": "26"}

#: Headers that the regions use for each column, in lower case without accents.
HEADERS = {
    "year": ["anyo", "any", "ano", "anio_electoral"],
    "codigo_eleccion": ["cod_elec"],
    "codigo_provincia": ["cod_provincia", "codi_provincia", "cod_prov", "c_prov"],
    "codigo_municipio": ["cod_municipio", "municipio_codigo", "codi_municipi", "c_mun"],
    "codigo_distrito": ["cod_distrito", "distrito", "districte"],
    "codigo_seccion": ["seccion", "seccio", "secci"],
    "codigo_mesa": ["mesa"],
    "estacion": ["cod_mesa", "codigo_de_mesa"],
    "censo_ine": ["censo", "cens", "electores_e", "electores_m"],
    "votantes": ["votants", "votos_emitidos"],
    "votos_validos": ["validos", "validos_e", "validos_m", "vots_valids"],
    "abstenciones": ["abstencion_e", "abstencion_m", "abstencio"],
    "votos_blancos": ["blanco", "blancos", "votos_blanco", "votos_en_blanco", "blancos_e", "blancos_m", "vots_en_blanc", "v_blanc"],
    "votos_nulos": ["nulos", "nulos_e", "nulos_m", "vots_nuls", "v_nuls"],
    "participacion_1": ["primer_avance", "participacio_13_00"],
    "participacion_2": ["segundo_avance", "participacio_18_00"],
    "numero_avance": [],
    "siglas": ["partido", "nombre_par", "candidato_siglas", "sigles_candidatura", "siglas_partido"],
    "denominacion": ["candidato_desc", "candidatos_desc", "desc_candidatura", "nom_candidatura", "denominacion_partido"],
    "votos": ["no_votos", "votos_e", "votos_m", "vots", "v_cand"],
}
STANDARD = {header: column for column, headers in HEADERS.items() for header in headers}

COUNTS = ["censo_ine", "votantes", "votos_validos", "abstenciones", "votos_blancos", "votos_nulos", "participacion_1", "participacion_2"]
MEASURES = [c for c in COUNTS if c != "votantes"]
PLACE = ["year", *CODE_WIDTHS]


@dataclass
class RegionalFiles:
    """Turnout and vote facts of residents, turnout of overseas voters per province, and what the load set apart."""
    info: DataFrame
    votos: DataFrame
    overseas: DataFrame
    broken: DataFrame
    files: DataFrame


def standard_name(header: str) -> str:
    """The common name of a delivered header."""
    name = snake_case(header)
    return STANDARD.get(name, name)


def _by_region(choices: dict[str, Column], otherwise: Column) -> Column:
    """The column that belongs to the row's region."""
    chosen = otherwise
    for region, column in choices.items():
        chosen = F.when(F.col("codigo_ccaa") == region, column).otherwise(chosen)
    return chosen


def station_rows(rows: DataFrame) -> DataFrame:
    """Loaded rows with region, year, full codes, typed counts and whether they are of overseas voters."""
    filled = {c: F.when(F.trim(c) != "", F.trim(c)) for c in HEADERS}
    packed = F.translate(filled["estacion"], " ", "")  # province 2, municipality 3, district 2, section 3, station 1

    def part(start: int, length: int) -> Column:
        return F.when(F.length(packed) == 11, F.substring(packed, start, length))

    municipality = filled["codigo_municipio"]
    with_province = F.when(F.length(municipality) > 3, pad_code(municipality, 5))
    feed = F.regexp_extract("path", r"/(feed_[a-z_]+)/", 1)
    region = F.lit(None).cast("string")
    for name in FEEDS:
        region = F.when(feed == name, PROFILES[name].region).otherwise(region)
    in_path = F.regexp_extract("path", r"/feed_[a-z_]+/(?:.*?[^0-9A-Za-z])??((?:19|20)[0-9]{2})(?![0-9A-Za-z])", 1)
    year = F.coalesce(filled["year"], F.regexp_extract(filled["codigo_eleccion"], "([0-9]{4})", 1), in_path)
    coded = rows.withColumn("codigo_ccaa", region).select(
        year.alias("year"), "codigo_ccaa",
        F.coalesce(pad_code(filled["codigo_provincia"], 2), F.substring(with_province, 1, 2), F.substring(packed, 1, 2),
                   _by_region({r: F.lit(p) for r, p in ONLY_PROVINCE.items()}, F.lit(None))).alias("codigo_provincia"),
        F.coalesce(F.substring(with_province, 3, 3), pad_code(municipality, 3), part(3, 3)).alias("codigo_municipio"),
        F.coalesce(pad_code(filled["codigo_distrito"], 2), part(6, 2)).alias("codigo_distrito"),
        pad_code(F.coalesce(filled["codigo_seccion"], part(8, 3)), 4).alias("codigo_seccion"),
        F.coalesce(filled["codigo_mesa"], F.right(packed, F.lit(1))).alias("codigo_mesa"),
        *[F.coalesce(parse_int(filled[c]), truncate_to_long(parse_locale_number(filled[c]))).alias(c) for c in [*COUNTS, "numero_avance", "votos"]],
        normalize_label(filled["siglas"]).alias("siglas"),
        normalize_label(F.coalesce(filled["denominacion"], filled["siglas"])).alias("denominacion"))
    rules = {PROFILES[f].region: PROFILES[f].overseas.column(available=set(coded.columns)) for f in FEEDS}
    return coded.withColumn("overseas", _by_region(rules, F.lit(False)))


def without_summaries(facts: DataFrame) -> DataFrame:
    """``facts`` without rows of whole municipalities whose stations are there too; ``entry`` is the level that a row enters at."""
    municipality = ["year", "codigo_ccaa", "codigo_provincia", "codigo_municipio"]
    is_summary = F.col("codigo_mesa").isNull() & F.col("codigo_seccion").isNull()
    counted = facts.where(~is_summary).select(*municipality).distinct()
    return (facts.where(~is_summary).unionByName(facts.where(is_summary).join(counted, municipality, "left_anti"))
            .withColumn("entry", F.col("codigo_seccion").isNull().cast("int")))


def station_turnout(rows: DataFrame) -> DataFrame:
    """One row per station, from all tables that know it; measures that a region leaves out follow from the others."""
    is_count = F.col("numero_avance").isNotNull()
    known = {c: F.when(~is_count, F.col(c)) for c in COUNTS}
    for n in (1, 2):
        known[f"participacion_{n}"] = F.when(F.col("numero_avance") == n, F.col("votantes")).otherwise(F.col(f"participacion_{n}"))
    stations = rows.groupBy(*PLACE, "codigo_mesa", "overseas").agg(*[F.max(column).alias(c) for c, column in known.items()])
    return stations.where("censo_ine IS NOT NULL OR votos_validos IS NOT NULL OR votantes IS NOT NULL").withColumns({
        "votos_validos": F.coalesce("votos_validos", F.col("votantes") - F.col("votos_nulos")),
        "abstenciones": F.coalesce("abstenciones", F.col("censo_ine") - F.col("votantes"))}).drop("votantes")


def checked_abstention(facts: DataFrame) -> DataFrame:
    """Abstention under the policy of each row's region."""
    policies = {PROFILES[f].region: PROFILES[f].abstention for f in FEEDS}
    for policy in sorted(set(policies.values())):
        facts = scrub_abstention(facts.withColumn(policy, F.col("abstenciones")), policy, abst=policy)
    checked = _by_region({region: F.col(policy) for region, policy in policies.items()}, F.col("abstenciones"))
    return facts.withColumn("abstenciones", checked).drop(*set(policies.values()))


def load_regional_files(spark: SparkSession, landing: str, pattern: str = "*.csv") -> RegionalFiles:
    """Facts of all regions whose text tables lie under ``landing``, at every territorial level.

    Turnout counts of the day stay null where a region has none.
    """
    load = load_landing(spark, landing, list(HEADERS), pattern, standard_name)
    rows = station_rows(load.rows)
    turnout = station_turnout(rows)
    residents = without_summaries(turnout.where("NOT overseas"))
    info = rollup_levels(residents, ["year"], MEASURES, null_as_zero=False, entry_rank="entry").drop("entry")
    votes = (rows.where("votos IS NOT NULL AND NOT overseas")
             .groupBy(*PLACE, "codigo_mesa", "siglas", "denominacion").agg(F.sum("votos").alias("votos")))
    votos = rollup_levels(without_summaries(votes), ["year", "siglas", "denominacion"], ["votos"], entry_rank="entry").drop("entry")
    overseas = turnout.where("overseas").groupBy("year", "codigo_ccaa", "codigo_provincia").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return RegionalFiles(checked_abstention(info), votos, overseas, load.broken, load.files)


def write_regional_files(spark: SparkSession, landing: str, out: str, pattern: str = "*.csv") -> str:
    """Load the regions' text tables and write their facts, broken records and the report of files."""
    load = load_regional_files(spark, landing, pattern)
    for name in ("info", "votos", "overseas", "broken", "files"):
        write_parquet_table(getattr(load, name), f"{out}/{name}")
    return out
