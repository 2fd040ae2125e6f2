"""Territorial code expressions.

Codes are text: leading zeros matter, and the same code may arrive padded
(``08``) or not (``8``). Padding never truncates: a value already as long as
the width, or longer, is kept whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code widths of the territorial levels, in characters.
CODE_WIDTHS = {
    "codigo_ccaa": 2,
    "codigo_provincia": 2,
    "codigo_municipio": 3,
    "codigo_distrito": 2,
    "codigo_seccion": 4,
}

# Sentinel codes for levels that do not apply to a territory.
SENTINELS = {
    "codigo_provincia": "99",
    "codigo_circunscripcion": "99",
    "codigo_municipio": "999",
    "codigo_distrito": "99",
    "codigo_seccion": "9999",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c, width: int) -> Column:
    """Trim and left-pad with zeros to ``width``; longer values stay whole, null stays null."""
    t = F.trim(_col(c))
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def pad_digits_only(c, width: int) -> Column:
    """Pad only all-digit values (used when auditing codes that may carry letters)."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]+$") & (F.length(t) < width), F.lpad(t, width, "0")).otherwise(t)


def split_packed_municipality(c) -> tuple[Column, Column]:
    """Split a packed five-character province+municipality code.

    The value is trimmed and padded to five characters, repairing a lost
    leading zero (``2001`` is province ``02``, municipality ``001``). Values
    longer than five characters are not a packed code and give null parts.
    """
    padded = pad_code(c, 5)
    ok = F.length(padded) == 5
    prov = F.when(ok, F.substring(padded, 1, 2))
    muni = F.when(ok, F.substring(padded, 3, 3))
    return prov, muni
