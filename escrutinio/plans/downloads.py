"""The vote download: every national vote fact with names and colours, in reading order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import dense_ids, null_safe_join
from ..sinks.files import write_csv
from . import national as N
from . import parties as P
from .named_territories import named_territories
from .seat_facts import votes_with_seats


def party_display(spark: SparkSession, root: str) -> DataFrame:
    """Family, bloc and colour of each catalogue party's label pair."""
    catalogue = P.read_catalogue(spark, root)
    families = P.build_party_families(catalogue, P.read_colours(spark, root))
    return P.catalogue_parties(catalogue).select(*N.LABELS, F.col("recode").alias("partido_recode")).join(
        families.select("partido_recode", "bloque", "color"), "partido_recode")


def ordered_votes_download(spark: SparkSession, root: str) -> DataFrame:
    """National vote facts with place name, family, colour and line number."""
    names = named_territories(spark, root).groupBy(F.col("tipo").alias("nivel"), *N.CODES).agg(F.min("nombre").alias("nombre"))
    facts = votes_with_seats(spark, root).join(names, ["nivel", *N.CODES], "left")
    shown = null_safe_join(facts, party_display(spark, root), N.LABELS)
    order = [*[F.col(c).asc_nulls_last() for c in ("anno", "mes", "tipo_eleccion", *N.CODES, "nivel")],
             F.col("votos").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in N.LABELS]]
    return dense_ids(shown, order, "linea").select(
        "linea", *N.ELECTION, "nivel", *N.CODES, "nombre", *N.LABELS, "partido_recode", "bloque", "color", "votos", "representantes")


def write_ordered_votes(spark: SparkSession, root: str, out: str) -> str:
    """Write the download as text files with a header; read by name, they give the lines in order."""
    lines = ordered_votes_download(spark, root)
    return write_csv(lines.repartitionByRange("linea").sortWithinPartitions("linea"), out)
