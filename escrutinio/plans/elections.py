"""Election calendar: date parsing, the elections dimension and coverage reports.

The calendar is a scraped list of (type, region, date in Spanish words).
Elections are typed and coded, the suspended 2020-04-05 polls are dropped
and ids number the elections by date, then type, then region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_spanish_date
from ..operators.relational import dense_ids
from ..sinks.files import write_parquet_table
from ..tables import read_table

# Election types by their calendar name (lower case, accents removed).
ELECTION_TYPES = {"generales": "G", "autonomicas": "A", "municipales": "L", "europeas": "E"}

# INE codes of the autonomous regions, by the names calendars use for them
# (lower case, accents removed); nationwide polls carry 99.
REGION_CODES = {
    "andalucia": "01", "aragon": "02", "asturias": "03", "principado de asturias": "03",
    "baleares": "04", "illes balears": "04", "islas baleares": "04",
    "canarias": "05", "cantabria": "06", "castilla y leon": "07",
    "castilla-la mancha": "08", "castilla la mancha": "08",
    "catalunya": "09", "cataluna": "09",
    "comunitat valenciana": "10", "comunidad valenciana": "10", "valencia": "10",
    "extremadura": "11", "galicia": "12",
    "comunidad de madrid": "13", "madrid": "13",
    "region de murcia": "14", "murcia": "14",
    "navarra": "15", "comunidad foral de navarra": "15",
    "pais vasco": "16", "euskadi": "16",
    "la rioja": "17", "rioja": "17", "ceuta": "18", "melilla": "19",
    "nacional": "99",
}

# Polls that were called and then suspended; they never took place.
SUSPENDED_DATES = ["2020-04-05"]

ELECTION_KEY = ["tipo_eleccion", "year", "mes", "codigo_ccaa", "numero_vuelta"]


def _fold(c) -> F.Column:
    """Lower case, accents removed, blanks collapsed: the key for name lookups."""
    x = F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    return F.translate(x, "áéíóúàèìòùäëïöüñç", "aeiouaeiouaeiounc")


def _lookup(mapping: dict[str, str], c) -> F.Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def read_calendar(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "election_calendar")


def parse_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar rows with the date parsed (null when it is not a date)."""
    return calendar.select("tipo_eleccion", "ccaa", "fecha",
                           parse_spanish_date("fecha").alias("fecha_parsed"))


def spanish_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar row with its date read from Spanish words."""
    return parse_calendar(read_calendar(spark, root))


def build_elections(calendar: DataFrame) -> DataFrame:
    """The elections dimension from a calendar; rows without a readable date are left out."""
    parsed = parse_calendar(calendar)
    typed = parsed.where(F.col("fecha_parsed").isNotNull()).select(
        _lookup(ELECTION_TYPES, _fold(F.col("tipo_eleccion"))).alias("tipo_eleccion"),
        _lookup(REGION_CODES, _fold(F.col("ccaa"))).alias("codigo_ccaa"),
        F.col("fecha_parsed").alias("fecha"))
    typed = typed.where(~F.col("fecha").isin([F.lit(d).cast("date") for d in SUSPENDED_DATES]))
    typed = typed.dropDuplicates(["tipo_eleccion", "codigo_ccaa", "fecha"])
    numbered = dense_ids(typed, ["fecha", "tipo_eleccion", "codigo_ccaa"])
    return numbered.select(
        "id", "tipo_eleccion",
        F.date_format("fecha", "yyyy").alias("year"),
        F.date_format("fecha", "MM").alias("mes"),
        F.date_format("fecha", "dd").alias("dia"),
        "codigo_ccaa", "fecha",
        F.lit(1).cast("smallint").alias("numero_vuelta"))


def elections_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Elections typed, coded and numbered by date."""
    return build_elections(read_calendar(spark, root))


def unreadable_dates(calendar: DataFrame) -> DataFrame:
    """Calendar rows that give no date, such as elections not called yet."""
    return parse_calendar(calendar).where("fecha_parsed IS NULL").drop("fecha_parsed")


def write_elections_dimension(spark: SparkSession, root: str, out: str) -> str:
    """Write the dimension (``elecciones``) and the calendar rows without a readable date (``revision_fechas``)."""
    calendar = read_calendar(spark, root)
    write_parquet_table(unreadable_dates(calendar), f"{out}/revision_fechas")
    write_parquet_table(build_elections(calendar), f"{out}/elecciones")
    return out


def latest_per_region(elections: DataFrame, tipo: str = "A") -> DataFrame:
    """The most recent election of one type per region (highest id)."""
    return (elections.where(F.col("tipo_eleccion") == tipo).groupBy("codigo_ccaa")
            .agg(F.max_by(F.struct("id", "fecha"), "id").alias("e"))
            .select("codigo_ccaa", F.col("e.id").alias("eleccion_id"), F.col("e.fecha").alias("fecha")))


def latest_election_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Each region's latest regional election, to attach undated provisional results."""
    return latest_per_region(elections_dimension(spark, root))


def coverage_grid(elections: DataFrame) -> DataFrame:
    """Scope (type, region) by calendar year with the number of elections, zeros included.

    The calendar's years are a short bounded list; it is collected and every
    scope is expanded over it, then the counts are joined back.
    """
    years = [r["year"] for r in elections.select("year").distinct().orderBy("year").collect()]
    counts = elections.groupBy("tipo_eleccion", "codigo_ccaa", "year").agg(
        F.count(F.lit(1)).alias("n_elections"))
    scopes = elections.select("tipo_eleccion", "codigo_ccaa").distinct().withColumn(
        "year", F.explode(F.array(*[F.lit(y) for y in years])) if years else F.lit(None).cast("string"))
    return scopes.join(counts, ["tipo_eleccion", "codigo_ccaa", "year"], "left").select(
        "tipo_eleccion", "codigo_ccaa", "year",
        F.coalesce("n_elections", F.lit(0)).cast("bigint").alias("n_elections"))


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Where an election exists, by scope and year, in long form."""
    return coverage_grid(elections_dimension(spark, root))


def coverage_matrix_wide(grid: DataFrame) -> DataFrame:
    """The coverage grid with one column per year, for presentation."""
    years = [r["year"] for r in grid.select("year").distinct().orderBy("year").collect()]
    return grid.groupBy("tipo_eleccion", "codigo_ccaa").pivot("year", years).agg(F.sum("n_elections"))


def build_election_sources(elections: DataFrame, sources: DataFrame,
                           provisional: DataFrame | None = None) -> DataFrame:
    """Provenance per election from a list of sources per (type, region).

    ``sources`` has (tipo_eleccion, codigo_ccaa, fuente, url_fuente,
    observaciones). Elections listed in ``provisional`` (column
    ``eleccion_id``) are marked as election-night provisional results.
    ``missing_source`` flags elections the list does not document.
    """
    joined = elections.select(F.col("id").alias("eleccion_id"), "tipo_eleccion", "codigo_ccaa").join(
        sources, ["tipo_eleccion", "codigo_ccaa"], "left")
    if provisional is not None:
        prov = provisional.select("eleccion_id").distinct().withColumn("__prov", F.lit(True))
        joined = joined.join(prov, "eleccion_id", "left")
    else:
        joined = joined.withColumn("__prov", F.lit(None).cast("boolean"))
    is_prov = F.coalesce(F.col("__prov"), F.lit(False))
    return joined.select(
        "eleccion_id",
        F.when(is_prov, F.lit("Datos provisionales")).otherwise(F.col("fuente")).alias("fuente"),
        F.when(is_prov, F.lit("-")).otherwise(F.col("url_fuente")).alias("url_fuente"),
        F.when(is_prov, F.lit("Resultados provisionales recogidos la noche electoral."))
        .otherwise(F.col("observaciones")).alias("observaciones"),
        is_prov.alias("provisional"),
        (~is_prov & (F.col("fuente").isNull() | F.col("url_fuente").isNull())).alias("missing_source"))


def apply_patches(df: DataFrame, patches: DataFrame, keys: list[str]) -> DataFrame:
    """Overwrite fields of, or delete, listed rows.

    ``patches`` holds the natural ``keys`` of the rows to change, an
    ``action`` column (``update`` or ``delete``) and, for updates, the new
    values in columns named like the target columns (null = keep). Patches
    are matched on natural keys, never on positions or generated ids. A row
    named by more than one patch is an error, since the result would depend
    on the order of the list.
    """
    dup = patches.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise RuntimeError(f"patch list names a row twice: {dup[0].asDict()}")
    value_cols = [c for c in patches.columns if c not in keys and c != "action" and c in df.columns]
    p = patches.select(*keys, F.col("action").alias("__action"),
                       *[F.col(c).alias(f"__new_{c}") for c in value_cols])
    joined = df.join(p, keys, "left")
    kept = joined.where(F.coalesce(F.col("__action"), F.lit("keep")) != "delete")
    out = kept.select(*[
        (F.when(F.col("__action") == "update", F.coalesce(F.col(f"__new_{c}"), F.col(c))).otherwise(F.col(c))
         if c in value_cols else F.col(c)).alias(c)
        for c in df.columns])
    return out


def calendar_patches(calendar: DataFrame) -> DataFrame:
    """Patches of the calendar: suspended polls are deleted.

    Patches name rows by their natural key (type, region, date text) as delivered.
    """
    return calendar.where(parse_spanish_date("fecha").isin(
        [F.lit(d).cast("date") for d in SUSPENDED_DATES])).select(
        "tipo_eleccion", "ccaa", "fecha", F.lit("delete").alias("action")).distinct()


def patch_rows(spark: SparkSession, root: str) -> DataFrame:
    """The calendar with its curated patches applied (suspended polls removed)."""
    calendar = read_calendar(spark, root).dropDuplicates()
    return apply_patches(calendar, calendar_patches(calendar), ["tipo_eleccion", "ccaa", "fecha"])


# Display names of the regions, by INE code, for labels.
REGION_NAMES = {
    "01": "Andalucía", "02": "Aragón", "03": "Asturias", "04": "Baleares", "05": "Canarias",
    "06": "Cantabria", "07": "Castilla y León", "08": "Castilla-La Mancha", "09": "Catalunya",
    "10": "Comunitat Valenciana", "11": "Extremadura", "12": "Galicia", "13": "Madrid", "14": "Murcia",
    "15": "Navarra", "16": "País Vasco", "17": "La Rioja", "18": "Ceuta", "19": "Melilla",
}

# Label templates per election type: description (region and year filled in),
# scope, and slug (year filled in). Slugs leave out region and month, so two
# elections of one type and year share a slug.
ELECTION_LABELS = {
    "G": ("Elecciones Generales {year}", "Nacional", "elecciones-generales-{year}"),
    "A": ("Elecciones Autonómicas {region} {year}", "Autonómico", "elecciones-autonomicas-{year}"),
    "L": ("Elecciones Locales {year}", "Nacional", "elecciones-locales-{year}"),
    "E": ("Elecciones Europeas {year}", "Nacional", "elecciones-europeas-{year}"),
}


def election_labels(elections: DataFrame, region: F.Column | None = None) -> DataFrame:
    """The elections dimension with region name, description, scope and slug per election type.

    ``region`` names the region where another source than the fixed list does. A
    regional election without a region name has no description.
    """
    region = _lookup(REGION_NAMES, F.col("codigo_ccaa")) if region is None else region

    def fill(template: str) -> F.Column:
        parts = template.replace("{region}", "\u0000r\u0000").replace("{year}", "\u0000y\u0000").split("\u0000")
        cols = [region if p == "r" else F.col("year") if p == "y" else F.lit(p)
                for p in parts if p != ""]
        return F.concat(*cols)

    t = F.col("tipo_eleccion")
    desc = scope = slug = None
    for code, (d, s, g) in ELECTION_LABELS.items():
        cond = t == code
        desc = F.when(cond, fill(d)) if desc is None else desc.when(cond, fill(d))
        scope = F.when(cond, F.lit(s)) if scope is None else scope.when(cond, F.lit(s))
        slug = F.when(cond, fill(g)) if slug is None else slug.when(cond, fill(g))
    return elections.select("*", region.alias("ccaa"), desc.alias("descripcion"), scope.alias("ambito"),
                            slug.alias("slug"))
