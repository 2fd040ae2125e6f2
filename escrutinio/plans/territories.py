"""Territory hierarchy derived from the station codes observed in a feed.

Six kinds of territory (region, province, constituency, municipality,
district, section) share one code layout; a level that does not apply holds
its sentinel. Municipalities belong to a constituency when the constituency
map assigns one, otherwise the province code stands in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import pad_code
from ..operators.relational import dense_ids
from ..operators.rollup import MUNICIPIO
from ..tables import read_table
from . import national as N

TERRITORY_COLUMNS = ["tipo", "codigo_ccaa", "codigo_provincia", "codigo_circunscripcion",
                     "codigo_municipio", "codigo_distrito", "codigo_seccion"]
# Territory kinds from the top of the tree down; the rank orders ids.
KINDS = ["ccaa", "provincia", "circunscripcion", "municipio", "distrito", "seccion"]
# Mapping rows for these municipality codes are placeholders, not municipalities.
IGNORED_MAPPING_MUNICIPALITIES = ["999", "990"]


def read_constituency_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "constituency_map")


def constituency_definitions(cmap: DataFrame) -> DataFrame:
    """Rows that define a constituency (no municipality, with its name)."""
    return cmap.where(F.col("codigo_municipio").isNull()).select(
        pad_code("codigo_ccaa", 2).alias("codigo_ccaa"),
        pad_code("codigo_provincia", 2).alias("codigo_provincia"),
        F.trim("codigo_circunscripcion").alias("codigo_circunscripcion"),
        "nombre").dropDuplicates(["codigo_ccaa", "codigo_provincia", "codigo_circunscripcion"])


def municipality_mapping(cmap: DataFrame) -> DataFrame:
    """Municipality to constituency; the smallest code wins when several apply."""
    rows = cmap.where(F.col("codigo_municipio").isNotNull()).select(
        pad_code("codigo_provincia", 2).alias("codigo_provincia"),
        pad_code("codigo_municipio", 3).alias("codigo_municipio"),
        F.trim("codigo_circunscripcion").alias("codigo_circunscripcion"))
    rows = rows.where(~F.col("codigo_municipio").isin(IGNORED_MAPPING_MUNICIPALITIES))
    return rows.groupBy("codigo_provincia", "codigo_municipio").agg(
        F.min("codigo_circunscripcion").alias("codigo_circunscripcion"))


def assign_constituency(municipalities: DataFrame, mapping: DataFrame) -> DataFrame:
    """Give each municipality its mapped constituency, else its province code."""
    m = mapping.withColumnRenamed("codigo_circunscripcion", "__circ")
    joined = municipalities.join(m, ["codigo_provincia", "codigo_municipio"], "left")
    return joined.withColumn("mapped", F.col("__circ").isNotNull()).withColumn(
        "codigo_circunscripcion", F.coalesce(F.col("__circ"), F.col("codigo_provincia"))).drop("__circ")


def observed_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct resident code sets (region to section) of the station feed."""
    rows = N.clean_station_rows(N.read_station_feed(spark, root))
    return rows.where(~F.col("overseas")).select(*N.CODES).distinct()


def constituency_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each observed municipality with its constituency and whether the map assigned it."""
    munis = observed_codes(spark, root).select("codigo_ccaa", "codigo_provincia", "codigo_municipio").distinct()
    out = assign_constituency(munis, municipality_mapping(read_constituency_map(spark, root)))
    return out.select("codigo_ccaa", "codigo_provincia", "codigo_municipio", "codigo_circunscripcion", "mapped")


def build_territories(codes: DataFrame, cmap: DataFrame) -> DataFrame:
    """All territories (without ids) from observed section codes and the constituency map."""
    sections = assign_constituency(codes, municipality_mapping(cmap))
    s = F.lit
    lvl_rows = [
        sections.select(s("seccion").alias("tipo"), "codigo_ccaa", "codigo_provincia", "codigo_circunscripcion",
                        "codigo_municipio", "codigo_distrito", "codigo_seccion"),
        sections.select(s("distrito").alias("tipo"), "codigo_ccaa", "codigo_provincia", "codigo_circunscripcion",
                        "codigo_municipio", "codigo_distrito", s("9999").alias("codigo_seccion")),
        sections.select(s("municipio").alias("tipo"), "codigo_ccaa", "codigo_provincia", "codigo_circunscripcion",
                        "codigo_municipio", s("99").alias("codigo_distrito"), s("9999").alias("codigo_seccion")),
        sections.select(s("provincia").alias("tipo"), "codigo_ccaa", "codigo_provincia",
                        s("99").alias("codigo_circunscripcion"), s("999").alias("codigo_municipio"),
                        s("99").alias("codigo_distrito"), s("9999").alias("codigo_seccion")),
        sections.select(s("ccaa").alias("tipo"), "codigo_ccaa", s("99").alias("codigo_provincia"),
                        s("99").alias("codigo_circunscripcion"), s("999").alias("codigo_municipio"),
                        s("99").alias("codigo_distrito"), s("9999").alias("codigo_seccion")),
    ]
    defs = constituency_definitions(cmap).select(
        s("circunscripcion").alias("tipo"), "codigo_ccaa", "codigo_provincia", "codigo_circunscripcion",
        s("999").alias("codigo_municipio"), s("99").alias("codigo_distrito"), s("9999").alias("codigo_seccion"))
    allt = lvl_rows[0]
    for extra in lvl_rows[1:] + [defs]:
        allt = allt.unionByName(extra)
    return allt.distinct().withColumn("codigo_completo", F.concat(
        "codigo_ccaa", "codigo_provincia", "codigo_municipio", "codigo_distrito", "codigo_seccion"))


def _kind_rank() -> F.Column:
    pairs = []
    for i, k in enumerate(KINDS):
        pairs += [F.lit(k), F.lit(i)]
    return F.create_map(*pairs)[F.col("tipo")]


def with_territory_ids(territories: DataFrame) -> DataFrame:
    """Number territories from the top of the tree down, then by code."""
    return dense_ids(territories, [_kind_rank(), "codigo_completo", "codigo_circunscripcion"],
                     reuse_input=True)


def territories_table(spark: SparkSession, root: str) -> DataFrame:
    return build_territories(observed_codes(spark, root), read_constituency_map(spark, root))


def territories_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Regions to sections plus constituencies, with sentinel codes and ids."""
    return with_territory_ids(territories_table(spark, root)).select("id", *TERRITORY_COLUMNS, "codigo_completo")


def parent_codes(territories: DataFrame) -> DataFrame:
    """Each territory with the kind and codes of its parent."""
    t = F.col("tipo")
    mapped = F.col("codigo_circunscripcion") != F.col("codigo_provincia")
    ptipo = (F.when(t == "seccion", F.lit("distrito"))
             .when(t == "distrito", F.lit("municipio"))
             .when((t == "municipio") & mapped, F.lit("circunscripcion"))
             .when(t == "municipio", F.lit("provincia"))
             .when((t == "circunscripcion") & (F.col("codigo_provincia") == "99"), F.lit("ccaa"))
             .when(t == "circunscripcion", F.lit("provincia"))
             .when(t == "provincia", F.lit("ccaa")))
    pprov = F.when(ptipo == "ccaa", F.lit("99")).when(ptipo.isNotNull(), F.col("codigo_provincia"))
    pcirc = (F.when(ptipo.isin("distrito", "municipio", "circunscripcion"), F.col("codigo_circunscripcion"))
             .when(ptipo.isin("provincia", "ccaa"), F.lit("99")))
    pmuni = (F.when(ptipo.isin("distrito", "municipio"), F.col("codigo_municipio"))
             .when(ptipo.isNotNull(), F.lit("999")))
    pdist = (F.when(ptipo == "distrito", F.col("codigo_distrito"))
             .when(ptipo.isNotNull(), F.lit("99")))
    return territories.select(
        *TERRITORY_COLUMNS, "codigo_completo",
        ptipo.alias("parent_tipo"), pprov.alias("parent_codigo_provincia"),
        pcirc.alias("parent_codigo_circunscripcion"), pmuni.alias("parent_codigo_municipio"),
        pdist.alias("parent_codigo_distrito"))


def territory_parents(spark: SparkSession, root: str) -> DataFrame:
    """Every territory with the kind and codes of its parent (null for regions)."""
    return parent_codes(territories_table(spark, root)).drop("codigo_completo")


def parent_edges(territories: DataFrame) -> DataFrame:
    """(child, parent) edges keyed by kind, full code and constituency."""
    p = parent_codes(territories).where(F.col("parent_tipo").isNotNull())
    return p.select(
        "tipo", "codigo_completo", "codigo_circunscripcion",
        F.col("parent_tipo").alias("ancestor_tipo"),
        F.concat("codigo_ccaa", "parent_codigo_provincia", "parent_codigo_municipio",
                 "parent_codigo_distrito", F.lit("9999")).alias("ancestor_codigo_completo"),
        F.col("parent_codigo_circunscripcion").alias("ancestor_codigo_circunscripcion"))


NODE = ["tipo", "codigo_completo", "codigo_circunscripcion"]
ANCESTOR = ["ancestor_tipo", "ancestor_codigo_completo", "ancestor_codigo_circunscripcion"]


def ancestor_closure_of(edges: DataFrame, max_depth: int = 16) -> DataFrame:
    """All (node, proper ancestor, depth) pairs by repeated parent steps.

    Each step joins the current frontier to the parent edges. A tree has
    no cycles, so a frontier still non-empty after ``max_depth`` steps means
    the parent links loop, and the job stops rather than run forever.
    """
    from ..session import checkpoint_dir
    checkpoint_dir(edges.sparkSession)
    # Every step reads the edges again; cut their lineage once so a step does
    # not recompute the territories from the raw feed.
    edges = edges.checkpoint(eager=True)
    step = edges.select(*[F.col(a).alias(f"__p_{n}") for a, n in zip(NODE, ANCESTOR)],
                        *[F.col(a).alias(f"__n_{a}") for a in ANCESTOR])
    frontier = edges.withColumn("depth", F.lit(1))
    result = frontier
    for depth in range(2, max_depth + 2):
        nxt = frontier.join(step, [frontier[a] == step[f"__p_{a}"] for a in ANCESTOR]).select(
            *NODE, *[F.col(f"__n_{a}").alias(a) for a in ANCESTOR], F.lit(depth).alias("depth"))
        if nxt.isEmpty():
            return result.select(*NODE, *ANCESTOR, F.col("depth").cast("int"))
        if depth > max_depth:
            raise RuntimeError(f"territory parents loop or exceed {max_depth} levels")
        result = result.unionByName(nxt)
        frontier = nxt
    return result


def ancestor_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every territory paired with each of its proper ancestors and the distance."""
    return ancestor_closure_of(parent_edges(territories_table(spark, root)))


def constituency_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Resident turnout per constituency, from the municipalities mapped to one."""
    stations = N.station_figures(N.clean_station_rows(N.read_station_feed(spark, root)))
    munis = N.turnout_facts(stations, levels=(MUNICIPIO,))
    mapping = municipality_mapping(read_constituency_map(spark, root))
    joined = munis.join(mapping, ["codigo_provincia", "codigo_municipio"], "inner")
    out = joined.groupBy(*N.ELECTION, "codigo_ccaa", "codigo_provincia", "codigo_circunscripcion").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in N.MEASURES])
    return out.withColumn("abstenciones", F.when(F.col("abstenciones") >= 0, F.col("abstenciones")))


def derive_constituency_map(observed: DataFrame, existing: DataFrame) -> DataFrame:
    """Add (province, municipality, constituency) triples found in a feed to a mapping.

    ``observed`` and ``existing`` hold codigo_provincia, codigo_municipio and
    codigo_circunscripcion; codes are padded and placeholder municipalities
    (999, 990) and rows without a constituency left out. Existing rows come
    first; only new triples are appended.
    """
    def norm(df: DataFrame) -> DataFrame:
        return df.select(pad_code("codigo_provincia", 2).alias("codigo_provincia"),
                         pad_code("codigo_municipio", 3).alias("codigo_municipio"),
                         F.trim("codigo_circunscripcion").alias("codigo_circunscripcion")).where(
            F.col("codigo_municipio").isNotNull() & F.col("codigo_circunscripcion").isNotNull()
            & ~F.col("codigo_municipio").isin(IGNORED_MAPPING_MUNICIPALITIES))

    old = norm(existing).distinct()
    new = norm(observed).distinct().join(old, ["codigo_provincia", "codigo_municipio", "codigo_circunscripcion"],
                                         "left_anti")
    return old.withColumn("origen", F.lit("existing")).unionByName(new.withColumn("origen", F.lit("observed")))


def join_by_place_name(df: DataFrame, gazetteer: DataFrame, name_col: str = "municipio") -> DataFrame:
    """Recover municipality codes from names, within the row's province.

    ``gazetteer`` holds codigo_provincia, codigo_municipio and a name column
    ``municipio``. Names are compared in canonical form, case and accents
    folded. A name that two municipalities of one province share is
    ambiguous: the row gets no code and ``name_match`` says so, rather than
    being copied once per candidate.
    """
    from ..functions.text import canonical_place_name

    def key(c) -> F.Column:
        folded = F.lower(canonical_place_name(c))
        return F.translate(folded, "áéíóúàèìòùäëïöüç", "aeiouaeiouaeiouc")

    g = gazetteer.select(pad_code("codigo_provincia", 2).alias("__prov"),
                         pad_code("codigo_municipio", 3).alias("__code"), key(F.col("municipio")).alias("__key"))
    per_name = g.groupBy("__prov", "__key").agg(
        F.min("__code").alias("__code"), F.count_distinct("__code").alias("__n"))
    left = df.withColumn("__key", key(F.col(name_col))).withColumn("__prov", pad_code("codigo_provincia", 2))
    joined = left.join(per_name, ["__prov", "__key"], "left")
    status = (F.when(F.col("__n").isNull(), F.lit("unmatched"))
              .when(F.col("__n") > 1, F.lit("ambiguous")).otherwise(F.lit("matched")))
    return joined.withColumn("codigo_municipio", F.when(F.col("__n") == 1, F.col("__code"))).withColumn(
        "name_match", status).drop("__prov", "__key", "__code", "__n")
