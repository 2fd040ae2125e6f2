"""Reshaping steps shared by the feeds.

Feeds differ in layout, not in the work done on them: headers are renamed
to one vocabulary, packed or dash-joined station codes are split into the
territorial codes, literal recodes are applied, measure rows become
columns, a unit's party total is put on each of its rows, lookups fill or
override fields, and abstention is scrubbed under one of four policies.
Every step is a column expression, an aggregate or a join, so it runs inside
Spark's generated code and never moves a table through one place.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import CODE_WIDTHS, pad_code
from .relational import null_safe_join

# ------------------------------------------------------------- headers


def snake_case(name: str) -> str:
    """Header text to a column name: accents dropped, lower case, runs of other characters as '_'."""
    plain = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^0-9a-z]+", "_", plain.lower()).strip("_")


def harmonize_columns(df: DataFrame, aliases: dict[str, list[str]] | None = None,
                      required: list[str] | None = None) -> DataFrame:
    """Rename delivered headers to one vocabulary in a single ``select``.

    Headers are snake-cased and de-accented; a repeated name gets ``_2``,
    ``_3``... For each target in ``aliases`` the first alias present (in the
    order given, after snake-casing) is renamed to the target. Targets and
    ``required`` columns that are absent are added as null strings, so every
    feed of a layout ends with the same columns.
    """
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = snake_case(c) or "column"
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    # Rename by position first: headers that differ only in case are ambiguous by name.
    df = df.toDF(*names)
    present = set(names)
    out: list[Column] = []
    taken: set[str] = set()
    for target, options in (aliases or {}).items():
        hit = next((snake_case(o) for o in options if snake_case(o) in present), None)
        if hit is None:
            out.append(F.lit(None).cast("string").alias(target))
        else:
            out.append(F.col(f"`{hit}`").alias(target))
            taken.add(hit)
    targets = set(aliases or {})
    for name in names:
        if name not in taken and name not in targets:
            out.append(F.col(f"`{name}`"))
    for name in required or []:
        if name not in targets and name not in present:
            out.append(F.lit(None).cast("string").alias(name))
    return df.select(*out)


# ------------------------------------------------------------- codes

# Layouts of packed station codes by length: (column, first character, length).
# Eleven characters: province 2, municipality 3, district 2, section 3, station 1.
# Twelve characters: the same with a four-digit section.
PACKED_CODE_LAYOUTS = {
    11: [("codigo_provincia", 1, 2), ("codigo_municipio", 3, 3), ("codigo_distrito", 6, 2),
         ("codigo_seccion", 8, 3), ("codigo_mesa", 11, 1)],
    12: [("codigo_provincia", 1, 2), ("codigo_municipio", 3, 3), ("codigo_distrito", 6, 2),
         ("codigo_seccion", 8, 4), ("codigo_mesa", 12, 1)],
}


def split_fixed_code(df: DataFrame, col: str,
                     layouts: dict[int, list[tuple[str, int, int]]] | None = None,
                     lost_zero: bool = True) -> DataFrame:
    """Slice a packed code into territorial codes, choosing the layout by length.

    With ``lost_zero`` a code one character shorter than the shortest layout
    has lost the province's leading zero and is padded before slicing. A
    code of no known length gives null parts. Section codes are then padded
    to their published width.
    """
    layouts = layouts or PACKED_CODE_LAYOUTS
    code = F.trim(F.col(col))
    if lost_zero:
        shortest = min(layouts)
        code = F.when(F.length(code) == shortest - 1, F.lpad(code, shortest, "0")).otherwise(code)
    fields: dict[str, Column] = {}
    for length, parts in sorted(layouts.items()):
        for name, start, size in parts:
            piece = F.when(F.length(code) == length, F.substring(code, start, size))
            fields[name] = piece if name not in fields else F.coalesce(fields[name], piece)
    out = df
    for name, expr in fields.items():
        width = CODE_WIDTHS.get(name)
        out = out.withColumn(name, pad_code(expr, width) if width else expr)
    return out


def split_delimited_code(df: DataFrame, col: str, into: list[str], sep: str = "-") -> DataFrame:
    """Split a joined code (``28-079-01-001-A``) into ``into``, padding each known code.

    Missing parts are null rather than an error, so codes of three to five
    parts share one expression.
    """
    parts = F.split(F.trim(F.col(col)), re.escape(sep))
    out = df
    for i, name in enumerate(into):
        piece = F.nullif(F.trim(F.get(parts, i)), F.lit(""))
        width = CODE_WIDTHS.get(name)
        out = out.withColumn(name, pad_code(piece, width) if width else piece)
    return out


# ------------------------------------------------------------- values

KEEP_INPUT = object()


def recode_values(c, mapping: dict[str, str], default=KEEP_INPUT) -> Column:
    """Literal recode: the mapped value, else ``default`` (the input itself, null or a constant)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    src = F.col(c) if isinstance(c, str) else c
    hit = F.try_element_at(F.create_map(*pairs), src)
    if default is KEEP_INPUT:
        return F.coalesce(hit, src)
    if default is None:
        return hit
    return F.coalesce(hit, F.lit(default))


def pivot_measures(df: DataFrame, keys: list[str], name_col: str, value_col: str,
                   measures: list[str], prefix: str = "") -> DataFrame:
    """Measure rows to columns: one row per ``keys`` and one column per listed measure.

    The measure names are given, so Spark plans one conditional aggregate
    instead of first collecting the distinct names. A measure listed twice
    for a key keeps its largest value.
    """
    wide = df.groupBy(*keys).pivot(name_col, measures).agg(F.max(value_col))
    return wide.select(*keys, *[F.col(f"`{m}`").alias(f"{prefix}{m}") for m in measures])


def attach_group_total(df: DataFrame, keys: list[str], value: str = "votos",
                       out: str = "party_total", strict: bool = False) -> DataFrame:
    """Put the group's total of ``value`` on each of its rows.

    Used to derive valid votes from party votes plus blanks, or blanks from
    valid votes less party votes. With ``strict`` one null in the group
    makes the total null. The totals are an aggregate (summed map-side
    before the shuffle) joined back on ``keys``, so a very large group is
    split by the adaptive skew join instead of landing whole in one task.
    """
    total = F.sum(value)
    if strict:
        total = F.when(~F.bool_or(F.col(value).isNull()), total)
    totals = df.groupBy(*keys).agg(total.cast("bigint").alias(out))
    return null_safe_join(df, totals, keys, "left")


def update_from(df: DataFrame, lookup: DataFrame, keys: list[str], columns: list[str],
                prefer: str = "lookup") -> DataFrame:
    """Fill or override ``columns`` of ``df`` from ``lookup`` matched on ``keys``.

    ``prefer="lookup"`` lets a lookup value win; ``prefer="input"`` keeps
    the input's value and only fills its gaps. A key listed twice in the
    lookup would multiply rows, so the lookup is reduced to one row per key
    in an aggregate that stops the job when a key repeats with different
    values.
    """
    distinct_vals = [F.count_distinct(F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))).alias(f"__n_{c}")
                     for c in columns]
    reduced = lookup.groupBy(*keys).agg(*[F.max(c).alias(f"__u_{c}") for c in columns], *distinct_vals)
    clash = reduce(lambda a, b: a | b, [F.col(f"__n_{c}") > 1 for c in columns])
    msg = F.concat(F.lit("lookup key repeats with different values: "),
                   F.concat_ws("/", *[F.col(k).cast("string") for k in keys]))
    # The check sits in a join key, which every lookup row must evaluate.
    first = keys[0]
    reduced = reduced.withColumn(first, F.when(clash, F.raise_error(msg)).otherwise(F.col(first)))
    joined = df.join(reduced.drop(*[f"__n_{c}" for c in columns]), keys, "left")
    for c in columns:
        new, old = F.col(f"__u_{c}"), F.col(c)
        joined = joined.withColumn(c, F.coalesce(new, old) if prefer == "lookup" else F.coalesce(old, new))
    return joined.drop(*[f"__u_{c}" for c in columns])


def keep_with_votes(info: DataFrame, votes: DataFrame, keys: list[str]) -> DataFrame:
    """Turnout rows that have at least one vote row with the same keys."""
    return info.join(votes.select(*keys), keys, "left_semi")


def enrich_level(facts: DataFrame, extra: DataFrame, keys: list[str], level: str,
                 level_col: str = "nivel") -> DataFrame:
    """Attach ``extra`` columns to the rows of one level only; other levels get nulls.

    The level is part of the join condition, so extras given for provinces
    are never copied onto the rows of other levels and are not summed into
    regions.
    """
    e = extra.select(*[F.col(k).alias(f"__e_{k}") for k in keys],
                     *[c for c in extra.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [facts[k].eqNullSafe(e[f"__e_{k}"]) for k in keys])
    cond = cond & (facts[level_col] == F.lit(level))
    return facts.join(e, cond, "left").drop(*[f"__e_{k}" for k in keys])


def union_code_catalogue(frames: list[DataFrame],
                         codes: tuple[str, ...] = ("codigo_ccaa", "codigo_provincia", "codigo_municipio",
                                                   "codigo_distrito", "codigo_seccion")) -> DataFrame:
    """Distinct padded code sets seen in any feed."""
    padded = [f.select(*[pad_code(c, CODE_WIDTHS[c]).alias(c) if c in f.columns
                         else F.lit(None).cast("string").alias(c) for c in codes]) for f in frames]
    return reduce(lambda a, b: a.unionByName(b), padded).distinct()


# ------------------------------------------------------------- abstention

ABSTENTION_POLICIES = ("negative", "strict", "clamp", "none")


def scrub_abstention(df: DataFrame, policy: str, abst: str = "abstenciones", electorate: str = "censo_ine",
                     valid: str = "votos_validos") -> DataFrame:
    """Apply a feed's abstention policy.

    ``negative`` nulls a negative abstention; ``strict`` also nulls it when
    abstention plus valid votes exceed the electorate, or when valid votes
    are known and the electorate is not. Both run after the roll-up.
    ``clamp`` floors each station's abstention at zero before the roll-up,
    keeping nulls. ``none`` leaves it as it is.
    """
    a = F.col(abst)
    if policy == "none":
        return df
    if policy == "clamp":
        return df.withColumn(abst, F.when(a < 0, F.lit(0).cast("bigint")).otherwise(a))
    bad = a < 0
    if policy == "strict":
        bad = bad | ((a + F.col(valid)) > F.col(electorate)) | (F.col(valid).isNotNull() & F.col(electorate).isNull())
    elif policy != "negative":
        raise ValueError(f"unknown abstention policy {policy!r}; use one of {ABSTENTION_POLICIES}")
    return df.withColumn(abst, F.when(~F.coalesce(bad, F.lit(False)), a))
