"""Change of vote shares between elections of one type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.rollup import MUNICIPIO
from . import national as N

PLACE = ["codigo_ccaa", "codigo_provincia", "codigo_municipio"]


def share_changes(votes: DataFrame, turnout: DataFrame) -> DataFrame:
    """Share of each label pair per municipality and election, against the election before.

    ``votes`` and ``turnout`` hold municipality facts. Every row counts for its
    own election and, as the previous result, for the one that follows; so one
    aggregate compares both, and parties that stood only once have share 0.
    """
    elections = turnout.select(*N.ELECTION).distinct()  # a few per year
    following = F.lead(F.struct("anno", "mes")).over(Window.partitionBy("tipo_eleccion").orderBy("anno", "mes"))
    calendar = elections.withColumn("following", following)

    def compared(facts: DataFrame, keys: list[str], measure: str) -> DataFrame:
        value = F.col(measure)
        nothing = F.lit(None).cast("bigint")
        own = F.struct("anno", "mes", value.alias("now"), nothing.alias("before"))
        later = F.struct(F.col("following.anno").alias("anno"), F.col("following.mes").alias("mes"), nothing.alias("now"), value.alias("before"))
        return (facts.join(calendar, N.ELECTION).select("tipo_eleccion", *keys, F.explode(F.array(own, later)).alias("e"))
                .where("e.anno IS NOT NULL").groupBy("tipo_eleccion", "e.anno", "e.mes", *keys)
                .agg(F.sum("e.now").alias(f"{measure}_now"), F.sum("e.before").alias(f"{measure}_before")))

    valid = compared(turnout, PLACE, "votos_validos").where("votos_validos_now > 0 AND votos_validos_before > 0")
    both = compared(votes, PLACE + N.LABELS, "votos").join(valid, N.ELECTION + PLACE)
    share = F.coalesce(F.col("votos_now") / F.col("votos_validos_now"), F.lit(0.0))
    previous = F.coalesce(F.col("votos_before") / F.col("votos_validos_before"), F.lit(0.0))
    return both.select(*N.ELECTION, *PLACE, *N.LABELS, share.alias("share"), previous.alias("previous_share"),
                       (share - previous).alias("swing"))


def vote_swing(spark: SparkSession, root: str) -> DataFrame:
    """Change of each party's vote share per municipality since the election before."""
    rows = N.clean_station_rows(N.read_station_feed(spark, root))
    turnout, votes = N.stored_facts(rows, levels=(MUNICIPIO,), vote_levels=(MUNICIPIO,))
    return share_changes(votes.where("siglas IS NOT NULL OR denominacion IS NOT NULL"), turnout)
