"""Secrets in texts, by fixed patterns and by character Markov models.

Patterns find assigned passwords and tokens, cloud access keys and long hex
strings. Every other long run of key characters is scored by two Markov models,
one of random strings and one of ordinary identifiers: the sum of the log ratios
of its letter pairs says how much likelier it is as a random string.

The models learn from labelled samples whose labels are known by construction:
digests of words, in hex and base 64, are random strings; words joined as in
source code and paths are identifiers. Everything runs on DataFrame functions.

Odd input: a null text counts as empty and has no spans. Repeated rows give
repeated results; ids are carried along unread. With no words to learn from, no
run is likelier as a random string, so only the patterns find secrets.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in their order: the pattern of a match, and the least length of the secret in it.
PATTERNS = {"assign": (ASSIGN, 6), "access": ("AKIA[A-Z0-9]+", 20), "hex": ("[0-9a-f]{24,}", 24)}
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Runs that the models judge.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: Log ratio from which a run is a secret: e^12 times likelier as a random string.
MIN_RATIO = 12.0
#: Documents and words that the models learn from, at most or about.
SAMPLE_DOCS, SAMPLE_WORDS = 2_000, 5_000
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(string, is_random)``: digests of words of a sample of ``docs``, and identifiers joined from the words."""
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit("[A-Za-z]{2,}"), F.lit(0))
    phrases = (docs.sample(share, seed=1).select(F.array_distinct(words).alias("words"))
               .select("words", F.try_element_at(F.filter("words", lambda w: F.length(w) > 4), F.lit(1)).alias("b"),
                       F.try_element_at("words", F.lit(-1)).alias("c"))
               .select(F.explode("words").alias("a"), "b", "c").where("b IS NOT NULL")
               .orderBy(F.xxhash64("a", "b", "c"), "a", "b", "c").limit(SAMPLE_WORDS))
    a, b, c = F.lower("a"), F.lower("b"), F.lower("c")
    digest = F.sha2("a", 256)
    coded = F.base64(F.unhex(digest))
    identifiers = F.array(F.concat(a, b), F.concat_ws("_", b, a, c), F.concat_ws("-", a, c, b), F.concat_ws("/", c, a, b),
                          F.concat(F.initcap(a), F.initcap(b)), F.concat_ws("_", F.upper(a), F.upper(c)),
                          F.concat(F.lit("/"), a, F.lit("/"), F.length(b).cast("string"), F.lit("_"), c))
    randoms = F.array(digest, coded, F.upper(F.translate(coded, "+/=", "")))
    return phrases.select(F.explode(identifiers).alias("string"), F.lit(False).alias("is_random")).unionByName(
        phrases.select(F.explode(randoms).alias("string"), F.lit(True).alias("is_random")))


def learn_pairs(samples: DataFrame) -> list[float]:
    """Log ratio of each pair of key characters as a transition: random strings against identifiers."""
    pairs = samples.where(F.length("string") > 1).select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substr("string", i, F.lit(2)))).alias("pair"))
    counts = {True: Counter(), False: Counter()}
    for row in pairs.groupBy("is_random", "pair").count().collect():  # a pair for each two characters at most
        counts[row["is_random"]][row["pair"]] = row["count"]

    def chance(label: bool, first: str) -> dict[str, float]:
        seen = {c: counts[label][first + c] + 0.5 for c in KEY_CHARACTERS}
        return {c: n / sum(seen.values()) for c, n in seen.items()}

    ratios = []
    for first in KEY_CHARACTERS:
        random, ordinary = chance(True, first), chance(False, first)
        ratios += [math.log(random[c] / ordinary[c]) for c in KEY_CHARACTERS]
    return ratios


def log_ratio(string: Column, ratios: list[float]) -> Column:
    """Sum of the log ratios of the string's letter pairs; it has two key characters at least."""
    table = F.split(F.lit(" ".join(f"{r:.3f}" for r in ratios)), " ").cast("array<double>")  # folded into a constant

    def place(i):
        return F.instr(F.lit(KEY_CHARACTERS), F.substr(string, i, F.lit(1)))
    return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0),
                       lambda total, i: total + F.element_at(table, (place(i) - 1) * len(KEY_CHARACTERS) + place(i + 1)))


def _spans(text: Column, pattern: str, kind: str, rank: int, is_secret) -> Column:
    """Spans of the matches for which ``is_secret`` holds; positions follow from what lies between matches."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(seen, part):
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")))
        found = F.when(part["match"].isNotNull() & is_secret(part["match"]), F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct(end.alias("at"), found.cast(SPANS).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda seen: seen["spans"])


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``docs`` with an array of secrets ``(start, rank, kind, end)``, by start and kind.

    Positions count code points from 0, ``end`` excluded. Kind ``random`` has the
    runs that the models add; a run goes only if a pattern's span contains it whole.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = [_spans(text, pattern, kind, rank,
                    lambda match, kind=kind, least=least: F.length(F.regexp_extract(match, ASSIGN, 2) if kind == "assign" else match) >= least)
             for rank, (kind, (pattern, least)) in enumerate(PATTERNS.items())]
    likely = _spans(text, CANDIDATE, "random", len(PATTERNS), lambda match: log_ratio(match, ratios) >= MIN_RATIO)
    both = F.struct(F.concat(*known).alias("known"), likely.alias("likely"))
    # A transform over one element names the two lists, so that neither is found again for each span.
    joined = F.transform(F.array(both), lambda f: F.array_sort(F.concat(f["known"], F.filter(
        f["likely"], lambda s: ~F.exists(f["known"], lambda k: (k["start"] <= s["start"]) & (s["end"] <= k["end"]))))))
    return docs.withColumn(spans_col, joined[0])


def mask_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; spans that overlap get one."""
    spans_col = "secrets" + "_" * max(map(len, docs.columns))  # a name that no column has
    found = find_secrets(docs, ratios, text_col, spans_col)
    text = F.col(text_col)
    masked = F.aggregate(
        F.col(spans_col), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda seen, s: F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.when(s["start"] >= seen["at"], F.concat(
            seen["text"], F.substr(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(mask))).otherwise(seen["text"]).alias("text")),
        lambda seen: F.concat(seen["text"], F.substr(text, seen["at"] + 1)))
    return found.withColumn(text_col, F.when(F.size(spans_col) > 0, masked).otherwise(text)).select(*docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, and of which kinds."""
    docs = read_table(spark, root, "documents")
    found = find_secrets(docs.select("doc_id", "text"), learn_pairs(labelled_strings(docs)))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["rank"] < len(PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
