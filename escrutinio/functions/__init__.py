"""Column expressions shared by the cleaning jobs. All run inside the JVM."""

from .codes import pad_code, pad_digits_only, split_packed_municipality
from .numbers import parse_int, parse_locale_number, round_half_even
from .text import (
    canonical_place_name,
    collapse_blanks,
    normalize_label,
    split_party_label,
)
from .dates import parse_spanish_date

__all__ = [
    "pad_code", "pad_digits_only", "split_packed_municipality",
    "parse_int", "parse_locale_number", "round_half_even",
    "canonical_place_name", "collapse_blanks", "normalize_label", "split_party_label",
    "parse_spanish_date",
]
