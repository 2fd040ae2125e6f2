"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Two fingerprints that differ in at most ``max_bits`` bits are linked,
and documents that links connect form one component.

Links are found through two tables, one per half of the fingerprint. If two
fingerprints differ in at most 2r bits, either their upper halves differ in at
most r bits or their lower halves in at most r - 1. So each fingerprint looks up
every value within that small Hamming ball of its halves, and the complete
distance of each match is verified.

A half that very many different fingerprints share would pair them all. Such
crowded values are left out of the lookup; the fingerprints that asked for them
are linked through midpoints instead: two fingerprints within 2r bits have a
common point within r bits of both, and all fingerprints around one point are
within 2r bits of each other, so a link to the smallest is enough.

Odd input: a null or blank text has fingerprint zero and is linked like any
other. A null id gets the component of its text, never names one, and its
component is null if no document with an id is in it. Repeated rows give
repeated results. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import read_table
from .row_keys import row_key

HASH_SEED = 42
HALF_BITS = 32
#: Different fingerprints that may share one half before midpoints link them.
CROWDED = 64
#: Sorts and merges both sides of a join. Spark's size estimates don't see that rows were
#: multiplied by the lookup values, so it would send such a side through the driver to every task.
MERGED = "merge"


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: a bit is 1 if it is set in over half of the shingle hashes."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` per row; the fingerprint's 64 bits are held in a signed long."""
    @F.pandas_udf("long")
    def simhash(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(prints.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fingerprint"))


def _ball(bits: int, radius: int, shift: int = 0) -> list[int]:
    """Signed 64-bit masks that flip at most ``radius`` of ``bits`` bits, from bit ``shift`` up."""
    masks = [sum(1 << (shift + b) for b in chosen)
             for size in range(radius + 1) for chosen in combinations(range(bits), size)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _halves(prints: DataFrame, upper_radius: int, lower_radius: int) -> DataFrame:
    """Per fingerprint, the values within the given radius of its halves."""
    upper = F.shiftrightunsigned("fingerprint", HALF_BITS)
    lower = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1))

    def around(half, number, radius):
        if radius < 0:
            return F.array().cast("array<struct<half:int,value:bigint,flips:bigint>>")
        return F.transform(F.lit(_ball(HALF_BITS, radius)).cast("array<bigint>"),
                           lambda m: F.struct(F.lit(number).alias("half"), half.bitwiseXOR(m).alias("value"),
                                              m.alias("flips")))
    return prints.select("fingerprint", F.inline(F.concat(
        around(upper, 0, upper_radius), around(lower, 1, lower_radius))))


def links(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``(a, b)`` that connect all different fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct fingerprints; ``max_bits`` is even. Fingerprints
    that share a crowded half are connected through other members.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    radius = max_bits // 2
    table = _halves(prints, 0, 0).drop("flips")
    sizes = table.groupBy("half", "value").agg(F.count("*").alias("members"))
    hits = materialize(_halves(prints, radius, radius - 1).join(sizes.hint(MERGED), ["half", "value"])
                       .where("members > 1 OR flips <> 0"))
    verified = (hits.where(F.col("members") <= crowded)
                .join(table.withColumnRenamed("fingerprint", "other").hint(MERGED), ["half", "value"])
                .where(F.col("other") != F.col("fingerprint"))
                .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
                .select(F.least("fingerprint", "other").alias("a"), F.greatest("fingerprint", "other").alias("b")))
    around = (hits.where(F.col("members") > crowded).select("fingerprint").distinct()
              .select("fingerprint", F.explode(F.lit(_ball(64, radius)).cast("array<bigint>")).alias("mask"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point")))
    smallest = around.groupBy("point").agg(F.min("fingerprint").alias("a"))
    midpoints = around.join(smallest.hint(MERGED), "point").where("fingerprint <> a").select("a", F.col("fingerprint").alias("b"))
    return verified.unionByName(midpoints).distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``pairs`` ``(a, b)``: root is the component's smallest node.

    Alternates two steps until nothing changes: each node passes its larger
    neighbours, then its smaller ones, on to the smallest neighbour. Long chains
    shrink by a factor each time. Every step is written to the checkpoint folder.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` as (node, neighbour), reattached to the smallest of each neighbourhood."""
        smallest = (edges.groupBy("node").agg(F.min("near").alias("low"))
                    .select("node", F.least("node", "low").alias("low")))
        moved = edges.join(smallest.hint(MERGED), "node")
        if larger:
            moved = moved.where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        else:
            moved = (moved.select(F.col("near").alias("node"), F.col("low").alias("near"))
                     .unionByName(smallest.select("node", F.col("low").alias("near"))))
        return moved.where("node <> near").distinct()

    edges = materialize(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
                        .where("node <> near").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        edges = materialize(star(star(both, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("near").alias("root"))
        before = now


def components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component)`` per row; component is the smallest id reachable by links."""
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    texts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected(links(texts.select("fingerprint"), max_bits))
    members = texts.join(roots.hint(MERGED), texts["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = members.groupBy("root").agg(F.min("first").alias("component"))
    labels = members.join(named.hint(MERGED), "root").select("fingerprint", "component")
    return prints.join(labels.hint(MERGED), "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document left of each component: that with the smallest id.

    Rows that repeat an id leave one row. Rows without an id count as rows with
    the same id if their texts are equal, and come after all ids.
    """
    key_col = "key" + "_" * max(map(len, docs.columns))  # a name that no column has
    keyed = docs.withColumn(key_col, row_key(F.col(id_col), F.col(text_col)))
    found = materialize(components(keyed, key_col, text_col, shingle_words, max_bits))
    dropped = found.where("id <> component").select(F.col("id").alias("dropped")).distinct()
    kept = keyed.join(dropped.hint(MERGED), keyed[key_col] == dropped["dropped"], "left_anti")
    repeated = found.groupBy("id").count().where("count > 1").select(F.col("id").alias("repeated")).hint(MERGED)
    if repeated.isEmpty():
        return kept.drop(key_col)
    same = kept[key_col] == repeated["repeated"]
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates([key_col])).drop(key_col)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document: 3-word shingles, links up to 2 bits."""
    found = components(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
