"""The territory table as published: official names, parent ids, and municipalities that no station reports.

Names come from the list of official place names, the region table and the
constituency map, exactly as they are written there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import pad_code
from ..session import materialize
from ..sinks.files import write_parquet_table
from ..tables import read_text_table
from . import territories as T

CODES = T.TERRITORY_COLUMNS[1:]
NO_MUNICIPALITY = "999"


def place_names(spark: SparkSession, root: str) -> DataFrame:
    """One name per province (its municipality is 999) and municipality; one listed without a name gets its codes."""
    listed = read_text_table(spark, root, "place_names").select(
        pad_code("codigo_provincia", 2).alias("codigo_provincia"),
        pad_code("codigo_municipio", 3).alias("codigo_municipio"), "nombre")
    named = (listed.where(F.coalesce(F.col("codigo_municipio") != NO_MUNICIPALITY, F.lit(True)))
             .groupBy("codigo_provincia", F.coalesce("codigo_municipio", F.lit(NO_MUNICIPALITY)).alias("codigo_municipio"))
             .agg(F.min("nombre").alias("nombre")))
    codes = F.when(F.col("codigo_municipio") != NO_MUNICIPALITY, F.concat("codigo_provincia", "codigo_municipio"))
    return named.withColumn("nombre", F.coalesce("nombre", codes))


def territory_names(spark: SparkSession, root: str) -> DataFrame:
    """Name per kind and codes, null codes where the kind does not need them."""
    def level(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("tipo"), *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                                                      for c in CODES[:4]], "nombre")
    regions = read_text_table(spark, root, "region_codes").groupBy(
        pad_code("codigo_ccaa_ine", 2).alias("codigo_ccaa")).agg(F.min("ccaa").alias("nombre"))
    constituencies = (T.read_constituency_map(spark, root).where("codigo_municipio IS NULL").groupBy(
        pad_code("codigo_ccaa", 2).alias("codigo_ccaa"), pad_code("codigo_provincia", 2).alias("codigo_provincia"),
        F.trim("codigo_circunscripcion").alias("codigo_circunscripcion")).agg(F.min("nombre").alias("nombre")))
    places = place_names(spark, root)
    return (level(regions, "ccaa").unionByName(level(constituencies, "circunscripcion"))
            .unionByName(level(places.where(F.col("codigo_municipio") == NO_MUNICIPALITY).drop("codigo_municipio"), "provincia"))
            .unionByName(level(places.where(F.col("codigo_municipio") != NO_MUNICIPALITY), "municipio")))


def unreported_municipalities(observed: DataFrame, places: DataFrame, mapping: DataFrame) -> DataFrame:
    """Listed municipalities of observed provinces that are not among the observed territories."""
    here = ["codigo_provincia", "codigo_municipio"]
    provinces = observed.where("tipo = 'provincia'").groupBy("codigo_provincia").agg(F.min("codigo_ccaa").alias("codigo_ccaa"))
    new = (places.where(F.col("codigo_municipio") != NO_MUNICIPALITY).select(*here)
           .join(observed.where("tipo = 'municipio'").select(*here), here, "left_anti").join(provinces, "codigo_provincia"))
    return T.assign_constituency(new, mapping).select(
        F.lit("municipio").alias("tipo"), *CODES[:4], F.lit("99").alias("codigo_distrito"), F.lit("9999").alias("codigo_seccion"))


def named_territories(spark: SparkSession, root: str) -> DataFrame:
    """Territories with ids, the ids of their parents and their official names."""
    observed = materialize(T.territories_table(spark, root))
    extra = unreported_municipalities(observed, place_names(spark, root),
                                      T.municipality_mapping(T.read_constituency_map(spark, root)))
    full_code = F.concat("codigo_ccaa", "codigo_provincia", "codigo_municipio", "codigo_distrito", "codigo_seccion")
    territories = T.with_territory_ids(observed.unionByName(extra.withColumn("codigo_completo", full_code)))

    parents = T.parent_codes(territories).where("parent_tipo IS NOT NULL").select(
        *T.TERRITORY_COLUMNS, F.struct("parent_tipo", "codigo_ccaa", "parent_codigo_provincia", "parent_codigo_circunscripcion",
                                       "parent_codigo_municipio", "parent_codigo_distrito", F.lit("9999")).alias("parent"))
    # Sections have no children, so they are left out of the lookup.
    ids = territories.where("tipo <> 'seccion'").select(F.col("id").alias("parent_id"), F.struct(*T.TERRITORY_COLUMNS).alias("parent"))
    linked = parents.join(ids, parents["parent"] == ids["parent"]).select(*T.TERRITORY_COLUMNS, "parent_id")

    needed = {"ccaa": CODES[:1], "provincia": CODES[1:2], "circunscripcion": CODES[:3], "municipio": [CODES[1], CODES[3]]}
    named = territories.where(F.col("tipo").isin(*needed))
    names = territory_names(spark, root)
    frames = [named.where(F.col("tipo") == kind).join(names.where(F.col("tipo") == kind).select(*keys, "nombre"), keys, "left")
              for kind, keys in needed.items()]
    out = territories.where(~F.col("tipo").isin(*needed)).withColumn("nombre", F.lit(None).cast("string"))
    for frame in frames:
        out = out.unionByName(frame)
    return out.join(linked, T.TERRITORY_COLUMNS, "left").select(
        "id", "parent_id", *T.TERRITORY_COLUMNS, "codigo_completo", "nombre")


def write_named_territories(spark: SparkSession, root: str, out: str) -> str:
    """Write the territory table, replacing it."""
    return write_parquet_table(named_territories(spark, root), out)
