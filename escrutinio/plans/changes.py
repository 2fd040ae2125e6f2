"""What changed between two states of the vote facts.

Facts are compared by their keys, null being equal to null. Elections that can't have
changed are left out before anything is summed or compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.releases import list_releases, read_release, release_folder
from . import national as N

OLD_RELEASE, NEW_RELEASE = "2019-06-05 00:00:00", "2019-06-12 00:00:00"
FACT = [*N.ELECTION, "nivel", *N.CODES, *N.LABELS]


def changed_facts(old: DataFrame, new: DataFrame, key: list[str], parts: int, measure: str = "votos") -> DataFrame:
    """Facts that only one side holds or whose ``measure`` differs, with both values; ``key`` is unique in each.

    They are compared in ``parts`` tasks, whose number should grow with the facts.
    """
    before, after = F.col(measure).cast("bigint"), F.lit(None).cast("bigint")
    both = old.select(*key, F.lit(1).alias("old"), F.lit(0).alias("new"), before.alias("votos_antes"), after.alias("votos_despues")).unionByName(
        new.select(*key, F.lit(0).alias("old"), F.lit(1).alias("new"), after.alias("votos_antes"), before.alias("votos_despues")))
    joined = both.repartition(parts, *key).groupBy(*key).agg(*[F.max(c).alias(c) for c in ("old", "new", "votos_antes", "votos_despues")])
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").when(
        ~F.col("votos_antes").eqNullSafe(F.col("votos_despues")), "changed")
    return joined.withColumn("cambio", change).where("cambio IS NOT NULL").select(*key, "cambio", "votos_antes", "votos_despues")


def release_changes(spark: SparkSession, root: str, before: str = OLD_RELEASE, after: str = NEW_RELEASE) -> DataFrame:
    """Vote facts added, removed or changed between the station rows landed before two moments (UTC)."""
    raw = N.read_station_feed(spark, root)
    old, new = (F.lit(f"{moment}+00:00").cast(raw.schema["loaded_at"].dataType) for moment in (before, after))
    landed = F.col("loaded_at")
    # Only elections with rows landed between the moments can differ.
    touched = raw.where((landed >= F.least(old, new)) & (landed < F.greatest(old, new))).select(
        *[F.trim(c).alias(f"changed_{c}") for c in N.ELECTION]).distinct()
    same = [F.trim(c) == F.col(f"changed_{c}") for c in N.ELECTION]
    rows = raw.join(touched, same[0] & same[1] & same[2], "left_semi")

    def facts(moment: F.Column) -> DataFrame:
        return N.vote_facts(N.station_votes(N.clean_station_rows(rows.where(landed < moment))))

    return changed_facts(facts(old), facts(new), FACT, raw.count() // N.ROWS_PER_TASK + 1)


def published_changes(spark: SparkSession, folder: str, old: int | None = None, new: int | None = None) -> DataFrame:
    """Vote facts that differ between two published releases, by default the newest two.

    Ids may differ between releases, so facts are compared by election date, territory
    codes and party labels. If all dimensions have the same fingerprints, elections
    whose facts have the same ones, too, are not read.
    """
    if new is None:
        new = list_releases(spark, folder).agg(F.max("number")).first()[0]
    old = new - 1 if old is None else old
    marks = [spark.read.parquet(f"{release_folder(spark, folder, number)}/fingerprints") for number in (old, new)]
    differ = marks[0].exceptAll(marks[1]).union(marks[1].exceptAll(marks[0])).select("table", "part").distinct()
    same_dimensions = differ.where("part IS NULL").isEmpty()
    sizes = marks[0].union(marks[1]).where("table = 'votos_territoriales'").agg(F.coalesce(F.sum("n_rows"), F.lit(0)))
    changed = differ.where("table = 'votos_territoriales'").select(F.col("part").cast("bigint").alias("eleccion_id"))

    def facts(number: int) -> DataFrame:
        votes, elections, places, parties = (read_release(spark, folder, t, number) for t in (
            "votos_territoriales", "elecciones", "territorios", "partidos"))
        if same_dimensions:
            votes = votes.join(F.broadcast(changed), "eleccion_id", "left_semi")  # one row for each election at most
        return (votes.join(elections.select(F.col("id").alias("eleccion_id"), "tipo_eleccion", "fecha"), "eleccion_id")
                .join(places.select(F.col("id").alias("territorio_id"), F.col("tipo").alias("nivel"), *N.CODES), "territorio_id")
                .join(parties.select(F.col("id").alias("partido_id"), *N.LABELS), "partido_id"))

    return changed_facts(facts(old), facts(new), ["tipo_eleccion", "fecha", "nivel", *N.CODES, *N.LABELS],
                         sizes.first()[0] // N.ROWS_PER_TASK + 1)
