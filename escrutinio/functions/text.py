"""Label and name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters with the Unicode White_Space property (what a Unicode-aware \s matches).
UNICODE_BLANKS = ("\t\n\u000b\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                  "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def collapse_blanks(c) -> Column:
    """Turn every run of white space into one blank and trim the ends.

    Every white-space character is first mapped to a blank (a character
    translation, no pattern matching); only texts that then hold two blanks
    in a row go through a regular expression.
    """
    spaced = F.translate(_col(c), UNICODE_BLANKS, " " * len(UNICODE_BLANKS))
    collapsed = F.when(spaced.contains("  "), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)
    return F.trim(collapsed)


def normalize_label(c) -> Column:
    """Normalised party label: blanks collapsed, trimmed, lower case; accents stay."""
    return F.lower(collapse_blanks(c))


# Articles that municipality names move to the front ("Rozas, Las" -> "Las Rozas").
PLACE_ARTICLES = ["El", "La", "Los", "Las", "L'", "Els", "Es", "Sa", "Ses"]


def canonical_place_name(c) -> Column:
    """``X, La`` and ``X (La)`` become ``La X``; other names stay. Case is kept."""
    t = collapse_blanks(c)
    alts = "|".join(PLACE_ARTICLES)
    comma = rf"^(.+), ({alts})$"
    paren = rf"^(.+) \(({alts})\)$"

    def joined(pattern: str) -> Column:
        return F.concat(F.regexp_extract(t, pattern, 2), F.lit(" "),
                        F.regexp_extract(t, pattern, 1))

    return (F.when(t.rlike(comma), joined(comma))
            .when(t.rlike(paren), joined(paren))
            .otherwise(t))


def split_party_label(c) -> tuple[Column, Column]:
    """Split ``ACRONYM - Name`` at the first `` - ``.

    Returns (siglas, denominacion), both trimmed. Without a separator the
    acronym is the whole trimmed text and the name the empty string.
    """
    x = _col(c)
    pos = F.locate(" - ", x)
    has = pos > 0
    siglas = F.when(has, F.trim(F.substring(x, F.lit(1), pos - 1))).otherwise(F.trim(x))
    name = F.when(has, F.trim(F.substring(x, pos + 3, F.length(x)))).otherwise(F.lit(""))
    return siglas, F.when(x.isNotNull(), name)
