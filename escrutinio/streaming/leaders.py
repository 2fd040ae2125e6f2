"""Election night: who leads in every territory while stations report.

Station files are read as a stream. The state of a station holds the largest count seen
for each party. When a file raises a count or brings a new party or station, only the
difference is written to a log, one folder for each micro-batch. A territory's figures
are the sums of its differences, so late and corrected files reach every level, and
repeated ones change nothing.

A restart goes on after the last finished batch; a batch that runs again finds the
state before it and replaces its own folder. One working folder holds one election
night, and the state ends with it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.codes import pad_code
from ..operators.rollup import rollup_levels
from ..plans import national as N
from ..plans.election_night import typed_provisional_rows
from ..plans.exports import scratch_folder
from ..plans.hierarchy import region_crosswalk, remap_codes
from .provisional import log_writer

STATION = [*N.CODES, "codigo_mesa"]
DIFFERENCES = ", ".join(f"{c} string" for c in [*STATION, *N.LABELS]) + ", votos bigint, mesas bigint"


def station_differences(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows add to a station: one row for itself if it is new, and one for each party with a larger count."""
    known = {(siglas, name): votes for siglas, name, votes in json.loads(state.get[0])} if state.exists else {}
    found = dict(known)
    for batch in batches:
        for siglas, name, votes in zip(*(batch[c] for c in (*N.LABELS, "votos"))):
            if votes is not None:
                found[siglas, name] = max(int(votes), found.get((siglas, name), int(votes)))
    rows = [] if state.exists else [(*key, None, None, None, 1)]
    rows += [(*key, *party, votes - known.get(party, 0), 0) for party, votes in found.items() if known.get(party) != votes]
    state.update((json.dumps([(*party, votes) for party, votes in found.items()]),))
    yield pd.DataFrame(rows, columns=[*STATION, *N.LABELS, "votos", "mesas"]).astype({"votos": "Int64", "mesas": "Int64"})


def follow_stations(spark: SparkSession, landing: str, root: str, work: str, files_per_trigger: int = 100) -> None:
    """Process the station files that landed since the last call; ``root`` holds the region codes.

    ``work`` gets the log of differences (``differences``), the rows whose region is
    unknown (``unknown_region``) and the progress of both.
    """
    # A pattern instead of an exact name lets the stream start from a single file too.
    schema = spark.read.parquet(landing).schema
    crosswalk = region_crosswalk(spark, root)

    def rows() -> DataFrame:
        files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
        texts = files.select(*[F.col(c).cast("string").alias(c) for c in files.columns])
        return texts.withColumns({"ministry": F.col("codigo_ccaa"), "codigo_ccaa": pad_code("codigo_ccaa", 2)})

    mapped = typed_provisional_rows(remap_codes(rows(), "codigo_ccaa", crosswalk, "codigo_ccaa_ine"))
    # Counts travel as text, so that null ones do not turn the others into floating-point numbers.
    counts = mapped.where("codigo_ccaa IS NOT NULL").select(*STATION, *N.LABELS, F.col("votos").cast("string").alias("votos"))
    differences = counts.groupBy(*STATION).applyInPandasWithState(
        station_differences, DIFFERENCES, "votes string", "update", GroupStateTimeout.NoTimeout)
    (differences.writeStream.outputMode("update").option("checkpointLocation", f"{work}/progress")
     .foreachBatch(log_writer(f"{work}/differences")).trigger(availableNow=True).start().awaitTermination())
    unknown = remap_codes(rows(), "codigo_ccaa", crosswalk, "codigo_ccaa_ine").where("codigo_ccaa IS NULL").drop("codigo_ccaa")
    (unknown.withColumnRenamed("ministry", "codigo_ccaa").writeStream.option("checkpointLocation", f"{work}/progress_unknown")
     .trigger(availableNow=True).start(f"{work}/unknown_region", format="parquet").awaitTermination())


def leaders(differences: DataFrame) -> DataFrame:
    """Stations, votes, leading party and its lead in every territory, from the log of differences."""
    place = ["nivel", *N.CODES]
    totals = rollup_levels(differences, [], ["mesas", "votos"])
    parties = rollup_levels(differences.where("mesas = 0"), N.LABELS, ["votos"])
    order = Window.partitionBy(*place).orderBy(F.desc("votos"), *[F.col(c).asc_nulls_last() for c in N.LABELS])
    first = (parties.withColumn("next", F.lead("votos").over(order)).withColumn("rank", F.row_number().over(order))
             .where("rank = 1 AND votos > 0")
             .select(*place, *N.LABELS, (F.col("votos") - F.coalesce("next", F.lit(0))).alias("ventaja")))
    return totals.join(first, place, "left").select(*place, "mesas", "votos", *N.LABELS, "ventaja")


def election_night_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Leading party of every territory after all landed station files."""
    work = scratch_folder(spark, "leaders")
    follow_stations(spark, f"{root}/provisional_stations*", root, work)
    return leaders(spark.read.parquet(f"{work}/differences"))
