"""URL filters: host rules first, then a weighted vocabulary.

A URL's host and path are held against allow and block rules; the longest rule
that fits decides. Every other URL is judged by its words: one Aho-Corasick pass
finds all vocabulary terms that stand between non-alphanumeric characters. A
strict term rejects the URL alone, soft terms reject it once several different
ones occur.

Odd input: a null URL, or one without ``://``, has an empty host and path, fits
no rule and has no terms, so it is allowed. Very long URLs are read whole. Repeated
rows give repeated results, further columns are ignored, and an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: ``host/path`` prefixes and what they decide for the host and its subdomains.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Terms that reject a URL alone: sexual content, and copies of paid software.
STRICT_TERMS = (
    "porn", "porno", "pornhub", "pornstar", "pornstars", "xxx", "xnxx", "xvideos", "xhamster", "youporn", "redtube", "hentai",
    "camgirl", "camgirls", "sexcam", "sexcams", "sexchat", "sexshop", "blowjob", "blowjobs", "handjob", "cumshot", "cumshots",
    "creampie", "gangbang", "bukkake", "milf", "milfs", "upskirt", "upskirts", "bdsm", "femdom",
    "warez", "keygen", "keygens", "nulled", "serialz", "crackz",
)
#: Terms that reject a URL only together: each also stands in harmless addresses.
SOFT_TERMS = (
    "adult", "sex", "sexy", "erotic", "erotica", "nude", "nudes", "naked", "webcam", "webcams", "escort", "escorts", "dating", "hookup",
    "hookups", "fetish", "casino", "casinos", "betting", "poker", "roulette", "blackjack", "slots", "jackpot", "gambling", "bingo",
    "crack", "cracked", "torrent", "torrents", "pills", "viagra", "cialis", "levitra", "xanax", "tramadol", "payday",
)
#: Different soft terms that reject a URL.
SOFT_LIMIT = 2


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """Longest ``host/path`` rule that fits, or null."""
    longest = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith("." + domain)) & path.startswith(slash + start)
        longest = F.when(fits, rule) if longest is None else longest.when(fits, rule)
    return F.lit(None).cast("string") if longest is None else longest


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for is_strict, terms in ((False, soft), (True, strict)):
        for term in terms:
            found.add_word(term, (is_strict, term))
    found.make_automaton()
    return found


def count_terms(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Different strict and soft terms that stand alone in the URL, percent signs decoded."""
    text = unquote(url or "").lower()
    hits = set()
    if text and (strict or soft):
        for end, (is_strict, term) in _automaton(strict, soft).iter(text):
            start = end - len(term) + 1
            if not text[start - 1:start].isalnum() and not text[end + 1:end + 2].isalnum():
                hits.add((is_strict, term))
    n_strict = sum(is_strict for is_strict, _ in hits)
    return n_strict, len(hits) - n_strict


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] = RULES,
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """``(id, host, path, rule, n_strict, n_soft, verdict)`` per row."""
    @F.pandas_udf("n_strict int, n_soft int")
    def terms(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in parts:
            yield pd.DataFrame([count_terms(u, strict, soft) for u in urls], columns=["n_strict", "n_soft"],
                               dtype="int32")

    judged = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
              .select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                      terms("url").alias("terms"))
              .select("id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"), "terms.*"))
    by_rule = None
    for rule, decision in rules.items():
        fits = F.col("rule") == rule
        by_rule = F.when(fits, decision) if by_rule is None else by_rule.when(fits, decision)
    by_terms = F.when((F.col("n_strict") > 0) | (F.col("n_soft") >= soft_limit), "block").otherwise("allow")
    return judged.withColumn("verdict", by_terms if by_rule is None else F.coalesce(by_rule, by_terms))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(read_table(spark, root, "pages")).withColumnRenamed("id", "page_id")
