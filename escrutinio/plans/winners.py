"""Who won each territory, how split its vote is, and how far its seats are from its votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import null_safe_join
from . import national as N
from .downloads import party_display
from .seat_facts import votes_with_seats

TERRITORY = [*N.ELECTION, "nivel", *N.CODES]


def winners(votes: DataFrame) -> DataFrame:
    """One row per territory with its winner, the lead as a share, the effective number of parties and the seats' disproportion."""
    here = Window.partitionBy(*TERRITORY)
    order = here.orderBy(F.desc("votos"), *[F.col(c).asc_nulls_last() for c in N.LABELS])
    share = F.col("votos") / F.sum("votos").over(here)
    seats = F.sum("representantes").over(here)
    shares = (votes.where("votos > 0").withColumns({"share": share, "rank": F.row_number().over(order),
                                                    "seat_share": F.when(seats > 0, F.col("representantes") / seats)})
              .withColumn("winner", F.when(F.col("rank") == 1, F.struct(*N.LABELS))))
    gap = F.sum((F.col("share") - F.col("seat_share")) ** 2)
    return shares.groupBy(*TERRITORY).agg(
        F.max("winner").alias("winner"),
        F.sum(F.when(F.col("rank") == 1, F.col("share")).when(F.col("rank") == 2, -F.col("share"))).alias("ventaja"),
        (1 / F.sum(F.col("share") ** 2)).alias("partidos_efectivos"), F.sqrt(gap / 2).alias("desproporcion")).select(
        *TERRITORY, "winner.*", "ventaja", "partidos_efectivos", "desproporcion")


def territory_winners(spark: SparkSession, root: str) -> DataFrame:
    """Winner of every territory in national elections with its colour and lead."""
    coloured = null_safe_join(winners(votes_with_seats(spark, root)), party_display(spark, root), N.LABELS)
    return coloured.select(*TERRITORY, *N.LABELS, "color", "ventaja", "partidos_efectivos", "desproporcion")
