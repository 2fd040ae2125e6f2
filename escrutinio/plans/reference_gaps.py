"""Gaps in the curated dimensions, found before facts are bound to them.

Each rule lists keys of the feeds that a dimension cannot place, or dimension
rows that break the table's own rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import CODE_WIDTHS, pad_code
from ..operators.relational import null_safe_join
from ..session import materialize
from ..sinks.files import write_parquet_table
from ..tables import read_text_table
from . import elections as E
from . import national as N
from . import parties as P
from . import regional as R
from . import territories as T

RULES = ["national_election", "regional_election", "workbook_territory", "vote_party", "election_source", "code_width",
         "constituency_code"]


def _broken(keys: DataFrame, rule: str) -> DataFrame:
    """``(rule, key)``: each row of ``keys`` as readable text, nulls included."""
    return keys.select(F.lit(rule).alias("rule"), F.to_json(F.struct(*keys.columns), {"ignoreNullFields": "false"}).alias("key"))


def wrong_width() -> Column:
    """Whether a territory has a code that is not as wide as its kind of code should be."""
    return reduce(lambda a, b: a | b, [F.length(c) != width for c, width in CODE_WIDTHS.items()])


def wrong_constituency() -> Column:
    """Whether a territory lacks a constituency that it should have, or has one that it should not."""
    code = F.col("codigo_circunscripcion")
    return F.when(F.col("tipo").isin("ccaa", "provincia"), ~code.eqNullSafe("99")).otherwise(code.isNull() | (code == "99"))


def reference_gaps(spark: SparkSession, root: str) -> DataFrame:
    """``(rule, key)`` for every key that breaks a rule."""
    rows = N.clean_station_rows(N.read_station_feed(spark, root)).where(~F.col("overseas"))
    seen = materialize(rows.select(*N.ELECTION, *N.LABELS).distinct())
    elections = materialize(E.elections_dimension(spark, root))
    territories = materialize(T.territories_table(spark, root))
    national = elections.where("codigo_ccaa = '99'").select("tipo_eleccion", F.col("year").alias("anno"), "mes")
    regional = elections.where((F.col("tipo_eleccion") == "A") & (F.col("codigo_ccaa") == R.JSON_REGION)).select("year")
    catalogue = P.read_catalogue(spark, root)
    parties = P.build_parties(catalogue, P.build_party_families(catalogue, P.read_colours(spark, root))).select(*N.LABELS)
    responses = R.run_json_feed(spark, root).select("eleccion_clave").distinct()
    workbooks = R.run_regional_workbook_feed(spark, root).select(F.col("nivel").alias("tipo"), *N.CODES).distinct()
    sources = read_text_table(spark, root, "region_codes").where("fuente IS NOT NULL").select(
        pad_code("codigo_ccaa_ine", 2).alias("codigo_ccaa"))
    found = {
        "national_election": seen.select(*N.ELECTION).distinct().join(national, N.ELECTION, "left_anti"),
        "regional_election": responses.join(regional, F.right("eleccion_clave", F.lit(4)) == regional["year"], "left_anti"),
        "workbook_territory": null_safe_join(workbooks, territories.select("tipo", *N.CODES), ["tipo", *N.CODES], "left_anti"),
        "vote_party": null_safe_join(seen.select(*N.LABELS).distinct().where("siglas IS NOT NULL OR denominacion IS NOT NULL"),
                                     parties, N.LABELS, "left_anti"),
        "election_source": elections.join(sources, "codigo_ccaa", "left_anti"),
        "code_width": territories.where(wrong_width()),
        "constituency_code": territories.where(wrong_constituency()),
    }
    return reduce(DataFrame.unionByName, [_broken(found[rule], rule) for rule in RULES])


def reference_gap_checks(spark: SparkSession, root: str) -> DataFrame:
    """Number of violations per rule, rules without any included."""
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    counts = reference_gaps(spark, root).groupBy("rule").agg(F.count("*").alias("violations"))
    return rules.join(counts, "rule", "left").select("rule", F.coalesce("violations", F.lit(0)).alias("violations"))


def write_reference_gaps(spark: SparkSession, root: str, out: str) -> str:
    """Write every offending key with its rule to a review list."""
    return write_parquet_table(reference_gaps(spark, root), out)
