"""Compression of vectors to one short code per part, by exact integer arithmetic.

Each component x becomes the integer floor(scale * x). A vector is cut into equal
parts, and each part is replaced by the number of the nearest entry in its position's
codebook. Codebooks start with the parts of the vectors with the smallest ids; each
round replaces every entry by the floored mean of the parts nearest to it.

Parts and entries are padded with zeros to a power of two and go through a
Walsh-Hadamard transform, which keeps squared distances up to that power as factor
and gathers most of them in the first coefficients. Squared differences add up in
order of sequency (sign changes of the transform's rows). An entry is out as soon as
its sum passes the whole distance of an entry that is known to be near. All of this
is integer arithmetic, so results don't depend on the order or place of the work.

Codebooks are a few thousand numbers and go to every task; vectors stay where they
are read. Tasks send back sums for each entry only.

Odd input: vectors that are null or hold null or non-finite components are dropped.
Shorter vectors than the longest are filled up with zeros, as is the last part.
Components of any size count exactly; an error too large for a long is null. Among
equal ids the smaller vector comes first, null ids come last. With fewer vectors than
entries the codebook is smaller; an empty table gives no rows. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, frexp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import read_table

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Sums leave the tasks in pieces of so many bits, so that adding them up can't overflow.
PIECE_BITS = 32
LONG = 1 << 63
#: Sums by label go to every task up to so many labels; beyond that, rows are joined by label.
BROADCAST_LABELS = 100_000


def whole_numbers(values: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) of finite numbers: 64-bit integers, or Python's where sums of them might overflow."""
    if not values.size or np.abs(values).max() < (1 << 40) / scale:
        return np.floor(values * scale).astype(np.int64)
    # Numbers from 2^53 up are whole themselves.
    exact = [floor(v * scale) if frexp(v)[1] < 54 else int(v) * scale for v in values.ravel().tolist()]
    return np.array(exact, dtype=object).reshape(values.shape)


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """Transform of the last axis, zero-padded to a power of two, with coefficients in order of sequency."""
    size = 1 << (values.shape[-1] - 1).bit_length()
    padded = np.zeros((*values.shape[:-1], size), dtype=values.dtype)
    padded[..., :values.shape[-1]] = values
    return _butterflies(padded)[..., _sequency_order(size)]


def _butterflies(values: np.ndarray) -> np.ndarray:
    shape, half = values.shape, 1
    while half < shape[-1]:
        pairs = values.reshape(*shape[:-1], -1, 2, half)
        values = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(shape)
        half *= 2
    return values


def _sequency_order(size: int) -> np.ndarray:
    rows = _butterflies(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1), kind="stable")


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each part (the lowest of equals), and the squared distance."""
    largest = int(max(np.abs(parts).max(), np.abs(entries).max()))
    if 4 * largest ** 2 * (2 * parts.shape[1]) ** 3 >= LONG:
        parts, entries = parts.astype(object), entries.astype(object)
    parts, entries = walsh_hadamard(parts), walsh_hadamard(entries)
    sums = (parts[:, :1] - entries[:, 0]) ** 2
    guess = sums.argmin(axis=1)
    enough = ((parts - entries[guess]) ** 2).sum(axis=1)
    part, entry = np.nonzero(sums <= enough[:, None])
    sums = sums[part, entry]
    for place in range(1, parts.shape[1]):
        sums = sums + (parts[part, place] - entries[entry, place]) ** 2
        near = sums <= enough[part]
        part, entry, sums = part[near], entry[near], sums[near]
    # Entries of a part stand in ascending order; a stable sort keeps the lowest of equals first.
    order = np.argsort(sums, kind="stable")
    order = order[np.argsort(part[order], kind="stable")]
    best = order[np.flatnonzero(np.diff(part[order], prepend=-1))]
    return entry[best], sums[best] // parts.shape[1]


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    return vectors.where(F.forall(vector_col, lambda x: F.abs(x) < float("inf")))  # null if any component is


def _cut(vectors: pd.Series, parts: int, width: int, scale: int) -> np.ndarray:
    """Whole-number parts of each vector: (vectors, parts, width)."""
    filled = np.zeros((len(vectors), parts * width))
    for row, vector in zip(filled, vectors):
        row[:len(vector)] = vector
    return whole_numbers(filled, scale).reshape(-1, parts, width)


def _entry_sums(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Sum of the parts nearest to each entry, and their count behind it: (parts, entries, width + 1)."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((parts, entries, width + 1), dtype=object)
        for batch in batches:
            cut = _cut(batch["vector"], parts, width, scale)
            counted = np.concatenate([cut, np.ones_like(cut[..., :1])], axis=2)
            for position in range(parts if len(cut) else 0):
                sums = np.zeros((entries, width + 1), dtype=cut.dtype)
                np.add.at(sums, nearest_entries(cut[:, position], codebooks[position])[0], counted[:, position])
                totals[position] += sums
        yield pd.DataFrame([(place, piece, (1 if total > 0 else -1) * (abs(total) >> piece & (1 << PIECE_BITS) - 1))
                            for place, total in enumerate(map(int, totals.ravel()))
                            for piece in range(0, total.bit_length(), PIECE_BITS)], columns=["place", "piece", "amount"])

    sums = np.zeros(parts * entries * (width + 1), dtype=object)
    found = vectors.select(F.col("vector")).mapInPandas(add_up, "place bigint, piece int, amount bigint")
    for row in found.groupBy("place", "piece").agg(F.sum("amount").alias("amount")).collect():  # as many as the codebooks' numbers
        sums[row["place"]] += row["amount"] << row["piece"]
    return sums.reshape(parts, entries, width + 1)


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Whole-number codebooks (parts, entries, width) for vectors that are all usable."""
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    width = max(-(-longest // parts), 1)
    codebooks = _cut(pd.Series([r["vector"] for r in first], dtype=object), parts, width, scale).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        sums = _entry_sums(vectors, codebooks, scale)
        counts = sums[..., -1:]
        codebooks = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)
        if np.abs(codebooks).max() < LONG:
            codebooks = codebooks.astype(np.int64)
    return codebooks


def encode(vector: Column, codebooks: np.ndarray, scale: int = SCALE) -> Column:
    """Struct of ``code`` (one byte for each part) and ``error`` (squared distance of all parts) for a usable vector."""
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("a code holds one byte for each part: at most 256 entries")

    @F.pandas_udf("code binary, error bigint")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = _cut(batch, parts, width, scale)
            found = [nearest_entries(cut[:, p], codebooks[p]) for p in range(parts)] if len(cut) else []
            codes = np.array([codes for codes, _ in found], dtype=np.uint8).T
            errors = sum(far.astype(object) for _, far in found) if found else []
            yield pd.DataFrame({"code": pd.Series([c.tobytes() for c in codes], dtype=object),
                                "error": pd.Series([e if e < LONG else None for e in errors], dtype=object)})

    return nearest(vector)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all usable embeddings with their errors, and the errors of all vectors of the same label together."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"))
    codebooks = learn_codebooks(vectors)
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    coded = materialize(vectors.select("vec_id", "label", encode(F.col("embedding"), codebooks).alias("found"))
                        .select("vec_id", "label", F.lower(F.hex("found.code")).alias("code"), "found.error"))
    errors = materialize(coded.groupBy(F.col("label").alias("of_label"))
                         .agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("bigint").alias("label_error")))
    if errors.count() <= BROADCAST_LABELS:
        errors = F.broadcast(errors)
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")))
