"""Shards of near-equal size, with rows of one key side by side.

Each row gets a position in the order of keys: the upper bits come from the key, so
that rows of one key are neighbours, the lower bits from the row itself, so that a
key of any size can be cut. A sample drawn in proportion to size gives the
boundaries that divide this order into many ranges of about equal size. Each range
is sorted for itself, and running sums over the ranges' totals say where in the whole
every row begins. A range that reaches past the end of a shard is overfull and is
divided there; all others lie in one shard as a whole. Small keys are not cut: a key of
up to ``WHOLE_KEY`` of a shard goes to the shard that holds its middle, and rows of
larger keys go one by one. So a shard differs from the mean by the larger of such a key
and the largest row, at most.

Only the boundaries and totals of the ranges, whose number is a parameter, pass
through the driver. The numbered rows are written to the shared checkpoint folder
first, so a lost executor can't change the order.

Odd input: a null key is a key of its own. Sizes must be positive. Repeated rows are
placed one by one. With fewer rows than shards some shards stay empty; an empty table
gives no rows. Other columns pass through inside ``row``, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import read_table

SHARDS = 8
#: Bits of a position that tell rows of one key apart.
ROW_BITS = 24
KEY_MASK = ~((1 << ROW_BITS) - 1)
#: Sampled keys for each range.
SAMPLES = 50
#: Keys up to this share of a shard's mean size stay in one shard.
WHOLE_KEY = 0.01


def _boundaries(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Positions that cut ``rows`` into ranges of about equal size, from a sample drawn in proportion to size."""
    expected = F.col("size") * (ranges * SAMPLES / total)
    # A row larger than one sample step is always drawn and counts as often as it should be drawn.
    chance = F.pmod(F.xxhash64("position", "row_number", F.lit("sample")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    sample = (rows.where(chance < expected).select("position", F.greatest(expected, F.lit(1.0)).alias("weight"))
              .toPandas().sort_values("position"))
    if sample.empty:
        return np.empty(0, np.int64)
    reached = np.cumsum(sample["weight"].to_numpy())
    cuts = np.unique(sample["position"].to_numpy()[np.searchsorted(reached, np.arange(1, ranges) * reached[-1] / ranges)])
    _, which, counts = np.unique(cuts & KEY_MASK, return_inverse=True, return_counts=True)
    # Boundaries fall between keys, but for keys that fill ranges of their own.
    return np.unique(np.where(counts[which] > 1, cuts, cuts & KEY_MASK))


def assign_shards(rows: DataFrame, key: Column, size: Column, shards: int = SHARDS, ranges: int | None = None) -> DataFrame:
    """``(row, size, shard, slot)``: each row of ``rows`` as a struct with its size, shard from 0 and place in it from 0.

    ``ranges`` is the number of pieces that are sorted apart, by default one for each
    shuffle partition and four for each shard at least.
    """
    spark = rows.sparkSession
    ranges = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * shards)
    numbered = rows.select(F.struct("*").alias("row"), size.cast("bigint").alias("size"), F.xxhash64(key).alias("key"),
                           F.monotonically_increasing_id().alias("row_number"))
    key_bits = F.col("key").bitwiseAND(F.lit(KEY_MASK))
    numbered = materialize(numbered.withColumn("position", key_bits.bitwiseOR(F.xxhash64("row_number").bitwiseAND(F.lit(~KEY_MASK))))
                           .withColumn("key", key_bits))
    total = numbered.agg(F.sum("size")).first()[0] or 0
    cuts = _boundaries(numbered, total, ranges) if total else np.empty(0, np.int64)

    @F.pandas_udf("int")
    def range_of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(np.searchsorted(cuts, part.to_numpy(), side="right").astype(np.int32))

    ranged = numbered.withColumn("range", range_of("position"))
    totals = {r["range"]: (r["size"], r["n"]) for r in
              ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    before, starts = (0, 0), []
    for number in range(len(cuts) + 1):
        starts.append((number, *before))
        before = tuple(a + b for a, b in zip(before, totals.get(number, (0, 0))))
    starts = F.broadcast(spark.createDataFrame(starts, "range int, size_before bigint, rows_before bigint"))

    inside, alike = Window.partitionBy("range").orderBy("position", "row_number"), Window.partitionBy("range", "key")
    begins = F.col("size_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (ranged.join(starts, "range")
              .withColumn("begins", begins).withColumn("place", F.col("rows_before") + F.row_number().over(inside))
              .withColumn("key_size", F.sum("size").over(alike)).withColumn("key_begins", F.min("begins").over(alike)))
    twice_middle = F.when(F.col("key_size") <= WHOLE_KEY * total / shards, F.expr("2 * key_begins + key_size")).otherwise(F.expr("2 * begins + size"))
    shard = F.expr(f"cast(cast(twice_middle as decimal(30,0)) * {shards} div {max(2 * total, 1)} as int)")
    placed = materialize(placed.withColumn("twice_middle", twice_middle).select("row", "size", "place", shard.alias("shard")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return (placed.join(F.broadcast(first), "shard")
            .select("row", "size", "shard", (F.col("place") - F.col("first")).alias("slot")))


def write_shards(rows: DataFrame, folder: str, key: Column, size: Column, shards: int = SHARDS) -> None:
    """Write ``rows`` to one folder for each shard, ``folder/shard=N``, whose files in order of name follow the slots.

    A folder that exists already is an error.
    """
    placed = assign_shards(rows, key, size, shards)
    pieces = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), shards)
    (placed.repartitionByRange(pieces, "shard", "slot").sortWithinPartitions("shard", "slot")
     .select("shard", "slot", "row").write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of documents with near-equal bytes; documents of equal text are neighbours."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select("doc_id", F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"),
                                                       (F.octet_length(text) + 1).cast("bigint").alias("bytes"))
    return (assign_shards(docs, F.col("key"), F.col("bytes"))
            .select("row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
