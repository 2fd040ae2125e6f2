"""Dates written in Spanish words, as in scraped election calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names in calendar order; "setiembre" is an accepted spelling of September.
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
                  "agosto", "septiembre", "octubre", "noviembre", "diciembre"]
MONTH_ALIASES = {"setiembre": 9}

DATE_PATTERN = r"^([0-9]{1,2}) de ([a-z]+) de ([0-9]{4})$"


def _month_map() -> Column:
    pairs = []
    for i, name in enumerate(SPANISH_MONTHS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    for name, i in MONTH_ALIASES.items():
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def parse_spanish_date(c) -> Column:
    """``D de <month> de YYYY`` in any case and with surrounding blanks, to a date.

    Any other text, an unknown month or an impossible day gives null.
    """
    x = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    ok = t.rlike(DATE_PATTERN)
    day = F.regexp_extract(t, DATE_PATTERN, 1).try_cast("int")
    month = F.try_element_at(_month_map(), F.regexp_extract(t, DATE_PATTERN, 2))
    year = F.regexp_extract(t, DATE_PATTERN, 3).try_cast("int")
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(ok & month.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def date_parts(c) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day strings of a date column."""
    x = F.col(c) if isinstance(c, str) else c
    return F.date_format(x, "yyyy"), F.date_format(x, "MM"), F.date_format(x, "dd")


# Two-digit years above this are in the 1900s, the rest in the 2000s.
TWO_DIGIT_YEAR_PIVOT = 78


def year_from_code(c) -> Column:
    """The election year inside a code or file name.

    The first four-digit run from 1900 to 2099 wins (``CA2011`` -> 2011);
    failing that, a two-digit run standing alone (``pv_86.xlsx`` -> 1986,
    ``ar_03`` -> 2003). Anything else gives null.
    """
    x = F.col(c) if isinstance(c, str) else c
    four = F.regexp_extract(x, r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])", 1)
    two = F.regexp_extract(x, r"(?<![0-9])([0-9]{2})(?![0-9])", 1)
    two_year = F.when(two.try_cast("int") > TWO_DIGIT_YEAR_PIVOT, F.concat(F.lit("19"), two)).otherwise(
        F.concat(F.lit("20"), two))
    return F.when(four != "", four).when(two != "", two_year)
