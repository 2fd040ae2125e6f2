"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from escrutinio.functions import (canonical_place_name, normalize_label, pad_code, parse_int,
                                  parse_locale_number, parse_spanish_date, split_packed_municipality,
                                  split_party_label)
from escrutinio.functions.numbers import truncate_to_long


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_pad_code_never_truncates(spark):
    assert one_col(spark, ["8", "08", " 8 ", "08019", "12A", None, ""], lambda c: pad_code(c, 3)) == \
        ["008", "008", "008", "08019", "12A", None, "000"]


def test_normalize_label(spark):
    got = one_col(spark, ["  Partido   Popular ", "PARTIDO\tpopular", "Unión  Ñ", None],
                  normalize_label)
    assert got == ["partido popular", "partido popular", "unión ñ", None]


def test_parse_int_rejects_non_integers(spark):
    assert one_col(spark, ["12", " 7 ", "-3", "12.7", "1.234", "abc", None], parse_int) == \
        [12, 7, -3, None, None, None, None]


def test_locale_numbers(spark):
    vals = ["1.234,5", "12,05", "2015", "1.234", "12.05", "1,2,3", "", None, ",5"]
    got = one_col(spark, vals, parse_locale_number)
    assert got == [1234.5, 12.05, 2015.0, 1234.0, None, None, None, None, 0.5]
    assert one_col(spark, ["-2,7", "2,7"], lambda c: truncate_to_long(parse_locale_number(c))) == [None, 2]


def test_spanish_dates(spark):
    vals = ["26 de junio de 2016", "  1 DE Setiembre DE 1999 ", "30 de febrero de 2015",
            "Pendiente de convocatoria", None]
    assert one_col(spark, vals, parse_spanish_date) == [dt.date(2016, 6, 26), dt.date(1999, 9, 1),
                                                         None, None, None]


def test_place_names(spark):
    vals = ["Rozas, Las", "Varo (Los)", "Palma, La ", "Madrid", "Oliva, Olivo"]
    assert one_col(spark, vals, canonical_place_name) == ["Las Rozas", "Los Varo", "La Palma",
                                                          "Madrid", "Oliva, Olivo"]


def test_split_party_label(spark):
    df = spark.createDataFrame([("PP - Partido Popular",), ("A - B - C",), ("SOLO",), (None,)], "x string")
    s, d = split_party_label(F.col("x"))
    assert [tuple(r) for r in df.select(s, d).collect()] == [
        ("PP", "Partido Popular"), ("A", "B - C"), ("SOLO", ""), (None, None)]


def test_packed_municipality_codes(spark):
    df = spark.createDataFrame([("2001",), ("02001",), ("123456",)], "x string")
    p, m = split_packed_municipality(F.col("x"))
    assert [tuple(r) for r in df.select(p, m).collect()] == [("02", "001"), ("02", "001"), (None, None)]


def test_collapse_blanks_equals_the_unicode_pattern(spark):
    import random

    from escrutinio.functions.text import UNICODE_BLANKS, collapse_blanks
    rnd = random.Random(7)
    alphabet = list(UNICODE_BLANKS) + [" ", " ", "a", "B", "ñ", "-", "\x1c", "​"]
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(400)]
    values += [None, "", "   ", "　x  y\t"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    pattern = F.trim(F.regexp_replace("x", r"(?U)\s+", " "))
    rows = df.select(collapse_blanks(F.col("x")).alias("a"), pattern.alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


def test_parse_int_equals_the_integer_pattern(spark):
    values = ["12", " 12 ", "+5", "-3", "007", "12.0", "1e3", "0x1F", "", " ", "12 3", "١٢",
              "9223372036854775807", "9223372036854775808", "-9223372036854775808", "--1", "+", None]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    t = F.trim("x")
    pattern = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
    rows = df.select(parse_int(F.col("x")).alias("a"), pattern.alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]
