"""The catalogue party written most like each vote label that matches none.

The distance between two label pairs is the edit distance of their acronyms plus that
of their names. A spelling with few errors keeps most pairs of neighbouring letters:
one error spoils two at most. So of any five different pairs of a label, a party within
two errors holds one. The five that fewest parties hold are looked up in an index of
the parties' letter pairs, and the parties found are compared in full. Labels without
a party that near are compared with the whole catalogue, which is small and curated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from . import parties as P

#: Errors up to which the index finds every party.
NEAR = 2
PAIR = 2


def letter_pairs(c: str) -> Column:
    """Different pairs of neighbouring characters of a text, marked with the column's name."""
    found = F.transform(F.sequence(F.lit(1), F.length(c) - 1), lambda i: F.concat(F.lit(f"{c}:"), F.substring(c, i, F.lit(PAIR))))
    return F.when(F.length(c) >= PAIR, F.array_distinct(found)).otherwise(F.array().cast("array<string>"))


def _with_distance(pairs: DataFrame) -> DataFrame:
    """Nearest party of each label among ``pairs`` of both; ties go to the smallest id."""
    parts = [F.coalesce(F.levenshtein(c, f"party_{c}"), F.lit(0)) for c in P.LABELS]
    return pairs.groupBy("label").agg(F.min(F.struct((parts[0] + parts[1]).cast("bigint").alias("distancia"), "partido_id")).alias("best"))


def suggest_parties(labels: DataFrame, parties: DataFrame) -> DataFrame:
    """``labels`` (siglas, denominacion and others) with the nearest of ``parties`` and its distance, null if there are none."""
    grams = F.concat(*map(letter_pairs, P.LABELS))
    labels = materialize(labels.withColumn("label", F.monotonically_increasing_id()))
    parties = materialize(parties.select(F.col("id").alias("partido_id"), *[F.col(c).alias(f"party_{c}") for c in P.LABELS],
                                         F.concat(*map(letter_pairs, P.LABELS)).alias("grams")))
    texts = labels.select("label", *P.LABELS)
    names = parties.drop("grams")

    index = parties.select("partido_id", F.explode("grams").alias("gram"))
    held = index.groupBy("gram").agg(F.count("*").alias("parties"))
    needed = PAIR * NEAR + 1
    rarest = Window.partitionBy("label").orderBy(F.coalesce("parties", F.lit(0)), "gram")
    asked = (labels.select("label", grams.alias("grams")).where(F.size("grams") >= needed)
             .select("label", F.explode("grams").alias("gram")).join(held, "gram", "left")
             .withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= needed))
    candidates = asked.join(index, "gram").select("label", "partido_id").distinct()
    near = materialize(_with_distance(candidates.join(texts, "label").join(names, "partido_id")).where(F.col("best.distancia") <= NEAR))
    far = _with_distance(texts.join(near, "label", "left_anti").crossJoin(names))
    best = near.unionByName(far).select("label", "best.*").join(names, "partido_id")
    return labels.join(best, "label", "left").drop("label")


def party_label_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Every vote label without a catalogue party, its votes, and the party written most like it."""
    unmatched = (P.unmatched_labels(spark, root).where("siglas IS NOT NULL OR denominacion IS NOT NULL")
                 .groupBy(*P.LABELS).agg(F.sum("votos").alias("votos")))
    return suggest_parties(unmatched, P.parties_dimension(spark, root)).select(
        *P.LABELS, "votos", "partido_id", F.col("party_siglas").alias("siglas_sugeridas"),
        F.col("party_denominacion").alias("denominacion_sugerida"), "distancia")
