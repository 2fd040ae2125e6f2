"""Roll-ups over a territorial hierarchy.

A fact table stores several territorial levels at once. Input is first summed
to the finest level. These sums are by far the most rows and are final, so they
stay where they are. Each higher level is one grouping set of an aggregate over
them; ``grouping`` tells a rolled-up code (which gets its level sentinel) from a
real null code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import SENTINELS


@dataclass(frozen=True)
class Level:
    """One territorial level: its name and the code columns it keeps."""

    name: str
    keys: tuple[str, ...]


TERRITORY_CODES = ("codigo_ccaa", "codigo_provincia", "codigo_municipio",
                   "codigo_distrito", "codigo_seccion")

# The published levels, finest first. The district level is never stored.
SECCION = Level("seccion", TERRITORY_CODES)
MUNICIPIO = Level("municipio", ("codigo_ccaa", "codigo_provincia", "codigo_municipio"))
PROVINCIA = Level("provincia", ("codigo_ccaa", "codigo_provincia"))
CCAA = Level("ccaa", ("codigo_ccaa",))
STANDARD_LEVELS = (SECCION, MUNICIPIO, PROVINCIA, CCAA)
LEVELS_BY_NAME = {lvl.name: lvl for lvl in STANDARD_LEVELS}


def rollup_levels(df: DataFrame, by: list[str], measures: list[str],
                  levels=STANDARD_LEVELS, codes=TERRITORY_CODES,
                  null_as_zero: bool = True, level_col: str = "nivel",
                  sentinels: dict[str, str] | None = None,
                  entry_rank: str | None = None) -> DataFrame:
    """Sum ``measures`` to every level in ``levels``, the finest first.

    ``by`` are keys kept in every grouping set (election, party label...).
    Codes not kept by a level take that level's sentinel. Sums skip nulls;
    with ``null_as_zero`` a group whose values are all null gives 0,
    otherwise it stays null.

    ``entry_rank`` names an integer column telling at which level each input
    row enters (0 = the first level of ``levels``). A group is only emitted
    for levels at or above the coarsest entry level of its rows, so that a
    municipal-only input never produces section rows.
    """
    sentinels = {**SENTINELS, **(sentinels or {})}
    by, finest, higher = list(by), levels[0], levels[1:]
    sums = [F.sum(m).alias(m) for m in measures]
    if entry_rank:
        sums.append(F.max(entry_rank).alias(entry_rank))

    def shaped(rows: DataFrame, level: Column, rank: Column, code) -> DataFrame:
        if entry_rank:
            rows = rows.where(F.col(entry_rank) <= rank)
        values = [F.coalesce(F.col(m), F.lit(0)) if null_as_zero else F.col(m) for m in measures]
        return rows.select(*by, level.alias(level_col), *[code(c).alias(c) for c in codes],
                           *[v.cast("bigint").alias(m) for m, v in zip(measures, values)])

    base = df.groupBy(*by, *finest.keys).agg(*sums)
    own = shaped(base, F.lit(finest.name), F.lit(0),
                 lambda c: F.col(c) if c in finest.keys else F.lit(sentinels.get(c)))
    if not higher:
        return own

    kept = [c for c in codes if any(c in lvl.keys for lvl in higher)]
    flags = [F.grouping(c).alias(f"__g_{c}") for c in kept]
    sets = [[F.col(c) for c in [*by, *lvl.keys]] for lvl in higher]
    rolled = base.groupBy(*by, *kept).agg(*sums).groupingSets(sets, *[F.col(c) for c in [*by, *kept]]).agg(*sums, *flags)

    # Identify the level of each row from which codes were rolled up.
    level, rank = F.lit(None), F.lit(None)
    for number, lvl in reversed(list(enumerate(higher, start=1))):
        fits = reduce(Column.__and__, [F.col(f"__g_{c}") == int(c not in lvl.keys) for c in kept], F.lit(True))
        level, rank = F.when(fits, F.lit(lvl.name)).otherwise(level), F.when(fits, F.lit(number)).otherwise(rank)
    return own.unionByName(shaped(
        rolled, level, rank, lambda c: F.when(F.col(f"__g_{c}") == 1, F.lit(sentinels.get(c))).otherwise(F.col(c))
        if c in kept else F.lit(sentinels.get(c))))


def null_negative(c: str) -> Column:
    """Null a measure that is negative (after roll-up), keeping null as null."""
    return F.when(F.col(c) >= 0, F.col(c))
