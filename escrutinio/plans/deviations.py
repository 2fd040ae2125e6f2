"""Stations whose party votes differ from the rest of their municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import national as N

TOWN = [*N.ELECTION, "codigo_ccaa", "codigo_provincia", "codigo_municipio"]


def distances(votes: DataFrame) -> DataFrame:
    """Half the summed differences between a station's party shares and those of all other stations of its town.

    The others' votes are the town's less the station's own, so no station meets
    another. Parties without a row in the station differ by their whole share: the
    town's sum over all parties less that over the station's.

    A station and a town are one row each, with their parties in a list, and meet in
    the only join. So both read the same shuffled station rows, and no votes are moved again.
    """
    votes = votes.select(*N.STATION, F.struct(*N.LABELS).alias("party"), F.coalesce("votos", F.lit(0)).alias("votos"))
    towns = votes.groupBy(*TOWN, "party").agg(F.sum("votos").alias("votos")).groupBy(*TOWN).agg(
        F.map_from_entries(F.collect_list(F.struct("party", "votos"))).alias("town_votes"),
        F.sum("votos").alias("town"), F.sum(F.abs("votos")).alias("town_size"))
    # Stations that lack a part of their code count for their town only.
    stations = votes.groupBy(*N.STATION).agg(
        F.collect_list(F.struct("party", "votos")).alias("parties"), F.sum("votos").alias("station"),
        F.bool_and(F.concat(*N.STATION).isNotNull()).alias("coded")).where("coded AND station > 0")
    both = stations.join(towns, TOWN).where("town > station").withColumn("others", F.col("town") - F.col("station")).withColumn(
        "parties", F.transform("parties", lambda p: F.struct(
            p["votos"].alias("own"), F.element_at("town_votes", p["party"]).alias("all"))))

    def total(difference) -> F.Column:
        return F.aggregate("parties", F.lit(0.0), lambda sum_, p: sum_ + difference(p))

    own = total(lambda p: F.abs(p["own"] / F.col("station") - (p["all"] - p["own"]) / F.col("others")))
    absent = F.col("town_size") - total(lambda p: F.abs(p["all"]))
    return both.select(*N.STATION, F.col("station").alias("votos"), ((own + absent / F.col("others")) / 2).alias("distancia"))


def deviating_stations(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every resident station from the rest of its municipality."""
    return distances(N.station_clean(spark, root).where("NOT overseas AND (siglas IS NOT NULL OR denominacion IS NOT NULL)"))
