"""Number parsing for text columns of raw feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """Parse an integer count; anything that is not an integer becomes null.

    After trimming blanks, an optional sign and ASCII digits are read; a
    decimal point, exponent, other characters or a value beyond the long
    range give null. ``try_cast`` to bigint accepts exactly that, without a
    pattern match per value.
    """
    return F.trim(_col(c)).try_cast("bigint")


# Digits grouped by '.' with an optional ',' decimal part, plain digits, or a comma decimal.
LOCALE_NUMBER_PATTERN = r"^([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?$|^,[0-9]+$"


def parse_locale_number(c) -> Column:
    """Read ``1.234,5`` as 1234.5 and ``12,05`` as 12.05; other text gives null."""
    t = F.trim(_col(c))
    plain = F.translate(F.regexp_replace(t, r"\.", ""), ",", ".")
    return F.when(t.rlike(LOCALE_NUMBER_PATTERN), plain.try_cast("double"))


def truncate_to_long(c) -> Column:
    """Truncate a double toward zero into a long; null stays null."""
    x = _col(c)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("bigint")


def round_half_even(c) -> Column:
    """Round a measure half to even into a long count."""
    return F.bround(_col(c), 0).cast("bigint")
