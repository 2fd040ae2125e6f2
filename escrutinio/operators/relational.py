"""Generic relational steps: ids, first row per key, unions, top-k."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDINAL = "__ordinal"


def with_table_order(df: DataFrame, name: str = ORDINAL) -> DataFrame:
    """Attach the position of each row in its table, as (file, row index).

    Curated tables give meaning to row order ("the first row wins"); the
    file path and the row index inside the Parquet file state that order
    explicitly, independent of how the scan is split into tasks.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("f"),
                                        F.col("_metadata.row_index").alias("i")))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                  values: list[str] | None = None) -> DataFrame:
    """Keep the first row per key under ``order`` (smallest first).

    Done as an aggregate (``min_by`` on the order) rather than a window, so a
    hot key is reduced map-side instead of landing whole in one task.
    """
    values = values if values is not None else [c for c in df.columns if c not in keys]
    ord_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(v) for v in values]), ord_struct).alias("__r"))
    return picked.select(*keys, *[F.col(f"__r.{v}").alias(v) for v in values])


def dense_ids(df: DataFrame, order: list[str | Column], id_col: str = "id",
              start: int | Column = 1, reuse_input: bool = False) -> DataFrame:
    """Number rows ``start .. start+n-1`` by a total ``order``.

    The rows are range-partitioned and sorted once, numbered inside their
    partition and written to the checkpoint folder. Everything else reads those
    written rows, so counts and numbers always belong to the same partitions.
    Only one count per partition is combined in one place.

    Range partitioning samples its input in a separate job. With
    ``reuse_input`` the input is first written to the checkpoint folder, so
    an expensive upstream plan runs once instead of once per job.
    """
    from ..session import materialize
    if reuse_input:
        df = materialize(df)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # The upper bits of this number are the partition, the lower 33 the row inside it.
    numbered = materialize(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
                           .withColumn("__n", F.monotonically_increasing_id()))
    part = F.shiftright("__n", 33)
    counts = numbered.groupBy(part.alias("__p")).agg(F.count("*").alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("__p", F.coalesce(before, F.lit(0)).alias("__off"))
    row = F.col("__n").bitwiseAND(F.lit((1 << 33) - 1))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered.withColumn("__p", part).join(F.broadcast(offsets), "__p")
            .withColumn(id_col, (F.col("__off") + row + start_col).cast("bigint")).drop("__p", "__n", "__off"))


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, filling columns absent from a frame with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def except_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that are not in ``right``."""
    return left.subtract(right)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; keys appear once."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{c}" for c in keys])


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered 1..k.

    Each task keeps its own best ``k`` before the final pick (Spark's
    take-ordered plan), so the driver never sees more than ``k`` rows per task.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def worst_per_group(df: DataFrame, keys: list[str], score: str, tiebreak: list[str]) -> DataFrame:
    """One highest-scoring row per group; ties go to the smallest ``tiebreak`` values.

    An aggregate (``min_by`` on the negated score, then the tie-break
    columns), so each task keeps only its best row per group before the
    shuffle. Rows with a null score never win.
    """
    values = [c for c in df.columns if c not in keys]
    ranked = df.where(F.col(score).isNotNull())
    order = F.struct((-F.col(score)).alias("__s"), *[F.col(c) for c in tiebreak])
    best = ranked.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(v) for v in values]), order).alias("__w"))
    return best.select(*keys, *[F.col(f"__w.{v}").alias(v) for v in values])
